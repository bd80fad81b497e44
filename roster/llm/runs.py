"""Periodic runs: stretches of a text that repeat the same few words again and again.

A run belongs to a Lyndon word that is longest at its start under one of two
opposite orders of the words. Suffix trees of the text and of its reversal tell
how far each such root repeats to both sides: the common start of two suffixes
is as long as the depth of their lowest common ancestor, which is the smallest
depth between them on a tour around the tree.

Trees are only grown where a run can be. Within a run of period q, all words
but the last q come again within q words, and hardly any other stretch does
that for long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster.llm.common import text_bytes

LEAST_WORDS = 6
LEAST_PERIODS = 4


def suffix_tree(items: list[int]) -> tuple[list[dict[int, int] | None], list[int], list[int]]:
    """Ukkonen's tree of ``items``, whose last item occurs once: children by first item, and each edge's start and end."""
    size = len(items)
    children, starts, ends, links = [{}], [0], [0], [0]
    node = edge = along = waiting = 0
    for place, item in enumerate(items):
        waiting, unlinked = waiting + 1, 0
        while waiting:
            if not along:
                edge = place
            child = children[node].get(items[edge])
            if child is None:
                children[node][items[edge]] = len(starts)
                above = node
            else:
                length = min(ends[child], place + 1) - starts[child]
                if along >= length:
                    node, edge, along = child, edge + length, along - length
                    continue
                if items[starts[child] + along] == item:
                    along += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                above, middle = len(starts), starts[child] + along
                children[node][items[edge]] = above
                children.append({items[middle]: child, item: above + 1})
                starts.append(starts[child])
                ends.append(middle)
                links.append(0)
                starts[child] = middle
            children.append(None)
            starts.append(place)
            ends.append(size)
            links.append(0)
            if unlinked:
                links[unlinked] = above
            unlinked = above
            waiting -= 1
            if node:
                node = links[node]
            elif along:
                along, edge = along - 1, place - waiting + 1
    return children, starts, ends


def _tour(tree: tuple, size: int, sign: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The depths met on a tour around the tree, and where on it each suffix has its leaf.

    Children come in the rising (1) or falling (-1) order of their first
    items, but -1, the end of the text, always comes first.
    """
    children, starts, ends = tree
    places, tour, stack = np.zeros(size, np.int64), [], [(0, 0)]
    while stack:
        node, depth = stack.pop()
        if node >= 0:
            depth += ends[node] - starts[node]
            if children[node] is None:
                places[size - depth] = len(tour)
            else:
                for _, child in sorted(((-1 << 40 if item < 0 else sign * item), child) for item, child in children[node].items())[::-1]:
                    stack += [(-1, depth), (child, depth)]  # each child, and back again
        tour.append(depth)
    return np.array(tour, np.int32), places


def _smallest_between(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The minimum of ``values`` from each a to b, by minima of stretches of doubling length."""
    a, b = np.minimum(a, b), np.maximum(a, b)
    levels, found = np.frexp(b - a + 1)[1] - 1, np.zeros(len(a), np.int64)
    for level in range(levels.max(initial=-1) + 1):
        here = levels == level
        found[here] = np.minimum(values[a[here]], values[b[here] - (1 << level) + 1])
        values = np.minimum(values[: -1 << level], values[1 << level :])
    return found


def _next_smaller(ranks: list[int]) -> list[int]:
    """For each suffix the next one that sorts before it: the longest Lyndon word at its start ends there."""
    last = len(ranks) - 1
    found = [last] * len(ranks)
    for place in range(last - 1, -1, -1):
        other = place + 1
        while ranks[other] > ranks[place]:
            other = found[other]
        found[place] = other
    return found


def _runs_within(items: np.ndarray) -> np.ndarray:
    """Rows ``start, length, period`` of all runs of at least two periods."""
    size = len(items) + 1
    tree = suffix_tree([*items.tolist(), -1])
    tour, leaves = _tour(tree, size)
    roots = [_next_smaller(order.tolist())[:-1] for order in (leaves, _tour(tree, size, -1)[1])]
    starts, ends = np.tile(np.arange(size - 1), 2), np.concatenate(roots)
    after = _smallest_between(tour, leaves[starts], leaves[ends])
    tour, leaves = _tour(suffix_tree([*items[::-1].tolist(), -1]), size)
    before = _smallest_between(tour, leaves[size - 1 - starts], leaves[size - 1 - ends])
    found = np.stack([starts - before, ends - starts + before + after, ends - starts], 1)
    return np.unique(found[found[:, 1] >= 2 * found[:, 2]], axis=0)


def _stretches(items: np.ndarray) -> list[tuple[int, int]]:
    """Where runs can be: together they hold every run, with the word after it, and no part of another one."""
    size = len(items)
    order = np.argsort(items, kind="stable")
    again = np.full(size, size)  # how far it is to the same word
    same = items[order[1:]] == items[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    found, period = [], 1
    while LEAST_PERIODS * period <= size:  # periods from this one to below its double
        near = np.concatenate([[False], again < 2 * period, [False]])
        first, last = np.flatnonzero(np.diff(near.astype(np.int8))).reshape(-1, 2).T
        long = last - first >= max(LEAST_WORDS - period, (LEAST_PERIODS - 1) * period)
        found += zip(first[long].tolist(), np.minimum(last[long] + 2 * period, size).tolist(), strict=True)
        period *= 2
    merged = []
    for first, last in sorted(found):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def find_runs(words: list[bytes]) -> np.ndarray:
    """Rows ``start, length, period`` of the runs with enough words and periods, by start, then period."""
    numbers = {}
    items = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    found = [np.zeros((0, 3), np.int64)]
    for first, last in _stretches(items):
        runs = _runs_within(items[first:last])
        found.append(runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])] + [first, 0, 0])
    found = np.concatenate(found)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text with only the first period of each run, its words joined by single spaces."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(word for word, keep in zip(words, kept, strict=True) if keep)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))
    for batch in batches:
        runs, texts = [], []
        for text in batch["text"].to_pylist():
            words = text.split()
            found = find_runs(words)
            runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found.tolist()])
            texts.append(_collapsed(words, found))
        yield pa.record_batch([batch["row"], pa.array(runs, kind), pa.array(texts, pa.binary())], names=["row", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row of ``docs``.

    ``runs`` lists start, length and period in words of each stretch that
    repeats its period at least ``LEAST_PERIODS`` times and has ``LEAST_WORDS``
    words or more. ``collapsed`` is the text with one period left of each. NULL
    counts as empty; a text without words has no runs. Rows are handled one by
    one, so repeated ids and other columns do no harm.
    """
    texts = docs.select(F.struct("doc_id").alias("row"), text_bytes().alias("text"))
    schema = f"row struct<doc_id:{docs.schema['doc_id'].dataType.simpleString()}>, runs array<struct<start:long,length:long,period:long>>, collapsed binary"
    return texts.mapInArrow(_rows, schema).select("row.doc_id", "runs", F.col("collapsed").cast("string").alias("collapsed"))


def run_digests(found: DataFrame) -> DataFrame:
    """One row per document: the number of runs, the greatest one, and SHA-256 sums of all runs and of the text left."""
    greatest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct((-r.length).alias("less"), r.start.alias("start"), r.period.alias("period")))), 1)
    greatest = F.when(F.size("runs") > 0, greatest)
    length = -greatest["less"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), greatest["start"].alias("start"), length.alias("length"),
        greatest["period"].alias("period"), F.floor(1000 * length / greatest["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
