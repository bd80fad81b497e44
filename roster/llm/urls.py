"""Allow and block rules for urls, matched by a trie over host labels and path segments.

A rule names a host and a path (``example.net/en/``). It fits that host and
all its subdomains if the url's path starts with the rule's path. Where
several rules fit, the longest decides; of equally long ones the one with the
more specific host, then a block rule.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.llm.common import table

MAX_RULES = 1_000_000
"""The trie of this many rules still fits each worker; longer lists are refused."""

JUDGED = "host string, path string, rule string, verdict string"
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


class Rule(NamedTuple):
    pattern: str  # host, then a path that starts with "/"
    verdict: str  # "allow" or "block"


SITE_RULES = (
    Rule("net/", "block"),
    Rule("example.net/en/", "allow"),
    Rule("example.com/de/", "block"),
    Rule("org/fr/", "allow"),
)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    start = url.find("://") if url is not None else -1
    if start < 0:
        return "", ""
    rest = url[start + 3 :].split("#", 1)[0].split("?", 1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def build_trie(rules: Iterable[Rule]) -> dict:
    """Nested dicts: reversed host labels, then "/" and whole path segments.

    A node's ``""`` entry lists the rules that end there, each with the part
    of its path behind the last slash, which the next segment must start with.
    """
    root: dict = {}
    for rule in rules:
        host, _, path = rule.pattern.partition("/")
        *segments, tail = path.split("/")
        node = root
        for label in [*reversed(host.translate(_LOWER).split(".")), "/", *segments]:
            node = node.setdefault((label,), {})
        node.setdefault("", []).append((tail, rule))
    return root


def longest_match(trie: dict, host: str, path: str) -> Rule | None:
    segments = path.split("/")[1:]
    best, rank = None, (-1, -1, False)
    node = trie
    for depth, label in enumerate(reversed(host.split(".")) if host else (), 1):
        node = node.get((label,))
        if node is None:
            break
        below = node.get(("/",))
        for k in range(len(segments)):
            if below is None:
                break
            for tail, rule in below.get("", ()):
                found = (len(rule.pattern), depth, rule.verdict == "block")
                if segments[k].startswith(tail) and found > rank:
                    best, rank = rule, found
            below = below.get((segments[k],))
    return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    Columns of these names are replaced; all others stay as they are and never
    leave the JVM. A url that no rule fits, a NULL url and one without ``://``
    have a NULL rule and the ``default`` verdict.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules are more than the {MAX_RULES} that are sent to every worker")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf(JUDGED)
    def judge(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for host, path in map(split_url, urls):
            rule = longest_match(trie.value, host, path)
            rows.append((host, path, rule and rule.pattern, rule.verdict if rule else default))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)

    judged = pages.withColumn("_judged", judge(F.col(url)))
    names = ["host", "path", "rule", "verdict"]
    return judged.withColumns({name: F.col(f"_judged.{name}") for name in names}).drop("_judged")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page by the site rules."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")
