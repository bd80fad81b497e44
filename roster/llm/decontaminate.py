"""Finding and removing benchmark passages with a suffix automaton.

One automaton holds every substring of all benchmark items, word by word. The
words of a document stream through it, which gives at each word the longest
run up to there that also stands in an item. Wherever the run reaches the
window length, its last words are a window of an item and count as hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.llm.common import table, text_bytes

WINDOW_WORDS = 10
AUTOMATON_WORDS = 200_000
"""Benchmark words in one automaton (about 100 MB). More items make more automata, which the documents pass in turn."""

# A word is a run of letters and digits; all characters beyond ASCII count as letters.
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_BLANK = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_FOLD = bytes.maketrans(_SEPARATORS + bytes(range(0x41, 0x5B)), b" " * len(_SEPARATORS) + bytes(range(0x61, 0x7B)))


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, A-Z lower-cased."""
    return text.translate(_FOLD).split()


class Automaton(NamedTuple):
    """States of a generalised suffix automaton; state 0 is the empty run."""

    vocabulary: dict[bytes, int]
    steps: list[dict[int, int]]  # word -> next state
    link: list[int]  # the state of the longest suffix found in more places
    length: list[int]  # longest run of the state
    items: dict[int, set]  # state -> items with a window among its runs
    short: dict[int, dict[int, set]]  # state -> length -> items shorter than a window that are this run
    pairs: np.ndarray  # marks hashed pairs of adjacent item words
    least: int  # words of the shortest window
    window: int


_PAIR_BITS = 24


def _pair_slots(ids: np.ndarray) -> np.ndarray:
    return ((ids[:-1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + ids[1:].astype(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - _PAIR_BITS)


def build_automaton(items: list[tuple[int, bytes]], window: int = WINDOW_WORDS) -> Automaton:
    vocabulary: dict[bytes, int] = {}
    texts = [(item, [vocabulary.setdefault(w, len(vocabulary)) for w in words(text)]) for item, text in items]
    texts = [(item, ids) for item, ids in texts if ids]
    steps, link, length = [{}], [-1], [0]

    def extend(last: int, word: int) -> int:
        known = steps[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        if known is None:
            new = len(steps)
            steps.append({}), link.append(0), length.append(length[last] + 1)
            while last >= 0 and word not in steps[last]:
                steps[last][word] = new
                last = link[last]
            if last < 0:
                return new
            known = steps[last][word]
            if length[known] == length[last] + 1:
                link[new] = known
                return new
        else:
            new = None
        copy = len(steps)
        steps.append(dict(steps[known])), link.append(link[known]), length.append(length[last] + 1)
        link[known] = copy
        while last >= 0 and steps[last].get(word) == known:
            steps[last][word] = copy
            last = link[last]
        if new is None:
            return copy
        link[new] = copy
        return new

    for _, ids in texts:
        last = 0
        for word in ids:
            last = extend(last, word)

    found: dict[int, set] = {}
    short: dict[int, dict[int, set]] = {}
    pairs = np.zeros(1 << _PAIR_BITS, bool)
    for item, ids in texts:
        pairs[_pair_slots(np.array(ids))] = True
        state = 0
        for place, word in enumerate(ids, 1):
            state = steps[state][word]
            if place >= window:
                found.setdefault(_holding(state, window, link, length), set()).add(item)
        if len(ids) < window:
            short.setdefault(state, {}).setdefault(len(ids), set()).add(item)
    return Automaton(
        vocabulary,
        steps,
        link,
        length,
        found,
        short,
        pairs,
        min((min(len(ids), window) for _, ids in texts), default=window),
        window,
    )


def _holding(state: int, size: int, link: list[int], length: list[int]) -> int:
    """The state that holds the last ``size`` words of a run ending in ``state``."""
    while state and length[link[state]] >= size:
        state = link[state]
    return state


def find_windows(automaton: Automaton, text_words: list[bytes]) -> tuple[np.ndarray, set]:
    """Which words lie in an occurrence of a window, and the items whose windows occur."""
    count = len(text_words)
    hit, items = np.zeros(count, bool), set()
    if not count or not automaton.vocabulary:
        return hit, items
    steps, link, length, window = automaton.steps, automaton.link, automaton.length, automaton.window
    ids = np.fromiter((automaton.vocabulary.get(w, -1) for w in text_words), np.int64, count)
    # Only stretches whose adjacent words are all adjacent in some item can hold a window.
    joined = np.zeros(count + 1, bool)
    joined[1:count] = automaton.pairs[_pair_slots(ids)] & (ids[:-1] >= 0) & (ids[1:] >= 0)
    starts = np.flatnonzero(~joined[:-1])
    ends = np.append(starts[1:], count)
    worth = (ends - starts >= automaton.least) & (ids[starts] >= 0)
    for start, end in zip(starts[worth].tolist(), ends[worth].tolist(), strict=True):
        state = run = 0
        for place, word in enumerate(ids[start:end].tolist(), start + 1):
            while state and word not in steps[state]:
                state = link[state]
                run = length[state]
            if word not in steps[state]:
                continue
            state = steps[state][word]
            run += 1
            at = _holding(state, window, link, length)
            if run >= window:
                hit[place - window : place] = True
                items |= automaton.items[at]
            while automaton.short and at > 0:
                for size, whole in automaton.short.get(at, {}).items():
                    if size <= run:
                        hit[place - size : place] = True
                        items |= whole
                at = link[at]
    return hit, items


def _automata(benchmark: DataFrame, window: int) -> Iterator[Automaton]:
    """Automata over the items, each of a bounded number of words (or of one longer item)."""
    part, count = [], 0
    for item, text in benchmark.select("item_id", text_bytes()).toLocalIterator():
        size = len(words(bytes(text)))
        if part and count + size > AUTOMATON_WORDS:
            yield build_automaton(part, window)
            part, count = [], 0
        part.append((item, bytes(text)))
        count += size
    yield build_automaton(part, window)


def _finder(shared: Broadcast):
    @F.pandas_udf("n_words long, edges array<int>, items array<long>")
    def find(texts: pd.Series, edges: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = []
        for text, known, ids in zip(texts, edges, items, strict=True):
            found = words(text)
            hit, more = find_windows(shared.value, found)
            for first, end in zip(known[::2], known[1::2], strict=True) if known is not None else ():
                hit[first:end] = True
            turns = np.flatnonzero(np.diff(hit, prepend=False, append=False))
            listed = more.union(() if ids is None else ids) - {None}
            rows.append((len(found), turns, sorted(listed)))
        return pd.DataFrame(rows, columns=["n_words", "edges", "items"])

    return find


def mark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, into: str = "passages") -> DataFrame:
    """``docs`` with a struct in the column ``into``: where windows of benchmark items occur.

    ``n_words`` counts the words of the text, ``edges`` lists the first and the
    next word number of each stretch of hit words, ``items`` the ids of the
    items with an occurring window, in order. A window is ``window``
    consecutive words of an item, or the whole of a shorter one. NULL and
    wordless texts have no words and no hits, wordless items no windows; an
    item without an id is found but not listed.
    """
    spark = docs.sparkSession
    marked = docs.withColumn(into, F.lit(None).cast("struct<n_words:long,edges:array<int>,items:array<long>>"))
    for automaton in _automata(benchmark, window):
        find = _finder(spark.sparkContext.broadcast(automaton))
        marked = marked.withColumn(into, find(text_bytes(), F.col(f"{into}.edges"), F.col(f"{into}.items")))
    return marked


def _hit_words(passages: str = "passages") -> Column:
    return F.aggregate(f"{passages}.edges", F.lit(0), lambda total, edge: edge - total).cast("long")


def cut_words(text: bytes, edges: list[int], max_run: int) -> bytes:
    """The text without its stretches of more than ``max_run`` words between the edges."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_BLANK))]
    kept, after = [], 0
    for first, end in zip(edges[::2], edges[1::2], strict=True):
        if end - first > max_run:
            kept.append(text[after : places[first][0]])
            after = places[end - 1][1]
    return b"".join([*kept, text[after:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.5, max_run: int = 0) -> DataFrame:
    """``docs`` without benchmark passages.

    A document of whose words more than ``max_share`` are hit goes. From the
    others each stretch of more than ``max_run`` hit words is cut. Documents
    without hits, empty and NULL texts among them, stay as they are.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, edges: pd.Series) -> pd.Series:
        rows = zip(texts, edges, strict=True)
        return pd.Series([None if text is None else cut_words(text, list(at), max_run).decode() for text, at in rows], dtype=object)

    own = "_benchmark_passages"
    kept = mark_passages(docs, benchmark, into=own).filter(_hit_words(own) <= F.lit(max_share) * F.col(f"{own}.n_words"))
    hit = F.when(F.size(f"{own}.edges") > 0, text_bytes())
    return kept.withColumn("text", F.coalesce(cut(hit, F.col(f"{own}.edges")), F.col("text"))).select(docs.columns)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in windows of benchmark items, and of which."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = mark_passages(docs, table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("passages.items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        F.col("passages.n_words").alias("n_words"),
        _hit_words().alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (_hit_words() > 0).alias("contaminated"),
    )
