"""Main text of web pages, with templates deduced from the pages of the same host.

A page's text lies in slots: nested sections, lists, tables and the like, named
by their tags and classes. For every slot and every block of text of a host, the
pages that have it and how often make an occurrence vector. Those with equal
vectors form an equivalence class; the slots of classes with several members
found on many pages are the host's template, and nesting follows from the
slots' paths.

A text that a template slot holds on every page is fixed and goes, within
articles too, as do menus, adverts, comments and other slots named as such. The
rest is the page's own text. Only where a host has no template does it count
whether the page marks an article: then the text is what lies within it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.llm.common import table
from roster.session import stored

LEAST_SHARE = 0.05
"""A slot belongs to the template if at least this share of the host's pages has it."""
LEAST_PAGES = 3
"""What fewer pages share may as well be a text published twice."""

# Elements that hold other elements and so make slots.
_SLOTS = frozenset(
    "article aside blockquote button details dialog div dl fieldset figure footer form head header main menu nav noscript ol section select svg table template ul".split()
)
# Elements that begin and end a block of text, besides those above.
_BREAKS = _SLOTS | frozenset("address body br caption center dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup hr html li option p pre summary tbody td tfoot th thead tr".split())
# Elements that are not the page's own text, and words of class and id attributes that say so.
_ASIDE_TAGS = frozenset("aside button dialog footer form head menu nav noscript select svg template".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo promoted recommended related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that such names may have besides.
_PLAIN_WORDS = frozenset(
    "area bar block bottom box button buttons container content form global group inner item items left link links list main notice outer page panel post posts right section site text top user wrap wrapper".split()
)
_MAIN_TAGS = ("article", "main")

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe|xmp)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^\"'>]|\"[^\"]*+\"|'[^']*+'|[\"'])*?)>"
    r"|<[!?/][^>]*+>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Slot(NamedTuple):
    path: str  # tags from the outside in, each with the words of its class and id
    inside: bool  # within an article
    aside: bool  # within an element that is never the page's own text
    named: tuple[str, ...]  # paths of the slots around it whose names say that they are beside the text


_PAGE = Slot("", False, False, ())


def _names_aside(name: str) -> bool:
    """Whether a whole name, such as ``user-comments``, says so; ``has-comments`` does not."""
    found = {word.lower() for word in _WORD.findall(name)}
    return not _ASIDE_WORDS.isdisjoint(found) and found <= _ASIDE_WORDS | _PLAIN_WORDS


def _slot(outer: Slot, tag: str, attributes: str) -> Slot:
    names = [name for value in _NAMES.findall(attributes) for name in value.strip("\"'").split()]
    path = f"{outer.path}/{'.'.join([tag, *(word.lower() for name in names for word in _WORD.findall(name))])}"
    if tag in _MAIN_TAGS:
        # An article counts whatever its names, and even where the page wraps all it has in a form, or leaves a menu open.
        return Slot(path, True, outer.aside and outer.inside, outer.named if outer.inside else ())
    aside = outer.aside or tag in _ASIDE_TAGS or tag == "header" and not outer.inside
    return Slot(path, outer.inside, aside, (*outer.named, path) if any(map(_names_aside, names)) else outer.named)


def read_blocks(html: str) -> list[tuple[Slot, str]]:
    """Each slot of a page as it opens, with an empty text, and the blocks of text in page order."""
    found, open_slots, text, after = [(_PAGE, "")], [("", _PAGE)], [], 0

    def close() -> None:
        if block := " ".join(unescape("".join(text)).split()):
            found.append((open_slots[-1][1], block))
        text.clear()

    for markup in _MARKUP.finditer(html):
        text.append(html[after : markup.start()])
        after = markup.end()
        tag = (markup[3] or "").lower()
        if tag not in _BREAKS:
            continue
        close()
        if tag not in _SLOTS:
            continue
        if not markup[2]:
            open_slots.append((tag, _slot(open_slots[-1][1], tag, markup[4])))
            found.append((open_slots[-1][1], ""))
        elif any(tag == name for name, _ in open_slots):
            while open_slots.pop()[0] != tag:
                pass
    text.append(html[after:])
    close()
    return found


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page, each slot and each text in it: a mark of the page and the number of times, and a hash of the page's text."""
    for batch in batches:
        rows = []
        for row, host, html in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            blocks = [(slot, block) for slot, block in read_blocks(html) if not (block and slot.aside)]
            own = _digest("\n".join(block for slot, block in blocks if block and not slot.named))
            found = Counter((slot.path, _digest(block) if block else None) for slot, block in blocks)
            rows += [(host, path, text, _digest(f"{row} {times}"), own) for (path, text), times in found.items()]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        types = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["host", "path", "text", "mark", "own"])


def _host() -> Column:
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:]*://([^/?#]*)", 1))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host, template`` from ``url`` and ``html``: the slots of each host's template, and hashes of the texts fixed there.

    A host with fewer than LEAST_PAGES pages has no template.
    """
    rows = pages.select(F.monotonically_increasing_id().alias("row"), _host().alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    found = rows.mapInArrow(_occurrences, "host string, path string, text long, mark long, own long").groupBy("host", "path", "text")
    # What only copies of one page share is no template.
    vectors = found.agg(F.bit_xor("mark").alias("vector"), F.count("*").alias("pages"), (F.min("own") < F.max("own")).alias("varied"))
    vectors = stored(vectors.filter(F.col("pages") >= LEAST_PAGES), "slots")
    hosts = vectors.filter("path = '' and text is null").select("host", F.col("pages").alias("all_pages"))
    paths = F.collect_list(F.when(F.col("text").isNull(), F.col("path")))
    classes = vectors.groupBy("host", "vector", "pages").agg(F.count("*").alias("members"), paths.alias("paths"))
    valid = classes.join(hosts, "host").filter((F.col("members") > 1) & (F.col("pages") >= LEAST_SHARE * F.col("all_pages")))
    slots = valid.select("host", "pages", F.explode("paths").alias("path"))
    texts = vectors.filter("text is not null and varied").select("host", "path", "pages", "text")
    fixed = slots.join(texts, ["host", "path", "pages"], "left").groupBy("host", "path").agg(F.collect_list("text").alias("fixed"))
    return fixed.groupBy("host").agg(F.collect_list(F.struct("path", "fixed")).alias("template"))


def main_text(html: str, template: dict[str, frozenset[int]]) -> str:
    """The blocks of the page's own text. ``template``: by path of its slots the hashes of the texts fixed there.

    Slots named as beside the text go if the template has them, or if there is no template.
    """
    kept = []
    for slot, block in read_blocks(html):
        if block and not slot.aside and not (any(path in template for path in slot.named) if template else slot.named):
            if not (fixed := template.get(slot.path)) or _digest(block) not in fixed:
                kept.append((slot.inside, block))
    within = not template and any(inside for inside, _ in kept)
    return "\n".join(block for inside, block in kept if inside or not within)


def _main_texts(htmls: pd.Series, templates: pd.Series) -> pd.Series:
    slots = ({} if template is None else {slot["path"]: frozenset(slot["fixed"]) for slot in template} for template in templates)
    return pd.Series([main_text(html or "", template) for html, template in zip(htmls, slots, strict=True)], dtype=object)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``; a column of that name is replaced.

    NULL and empty pages have an empty text. Pages without a url count as
    pages of one nameless host. Blocks are separated by one line feed, and
    white space within them is one space.
    """
    templates = deduce_templates(pages).withColumnRenamed("host", "_host").withColumnRenamed("template", "_template")
    joined = pages.withColumn("_host", _host()).join(stored(templates, "templates"), "_host", "left")
    return joined.withColumn("text", F.pandas_udf(_main_texts, "string")("html", "_template")).drop("_host", "_template")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
