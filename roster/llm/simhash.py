"""Near-duplicate documents by SimHash, found at the words of a covering code.

Two fingerprints that differ in at most three of 64 bits differ in at most one
bit of the upper or of the lower half. The anchors of a half are the words of
the Hamming code of 31 bits, which has a word within one bit of any value. A
fingerprint is at home at the word nearest to it, and is copied to all words
within that radius plus one bit. So of any two close fingerprints, each visits
the other's home, and it is enough to compare the guests of an anchor with
those at home there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.llm.common import numbered, table, text_bytes
from roster.operators.graph import linked_components
from roster.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
CROWD = 20_000
"""An anchor with more visits is divided by the bytes of the other half."""

_CODE_BITS = 31
_PLACES = np.arange(1, _CODE_BITS + 1)


def simhash(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text, A-Z lower-cased; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    count = max(len(words) - size + 1, 1)
    ones = np.zeros(64, np.int64)
    for first in range(0, count, 1 << 16):
        spans = zip(starts[first : min(first + (1 << 16), count)], ends[min(size, len(words)) - 1 + first :], strict=False)
        hashes = np.array([xxhash.xxh64_intdigest(joined[start : end - 1], HASH_SEED) for start, end in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of UTF-8 bytes as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, size) for t in texts], np.uint64).astype(np.int64))

    return of(text)


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Per value the place (1 to 31) of the bit that leads to the nearest code word; 0 at a word."""
    found = np.zeros(len(values), np.int64)
    for place in _PLACES:
        found ^= np.where(values >> (place - 1) & 1, place, 0)
    return found


def _detours() -> np.ndarray:
    """Per syndrome the bit masks that lead to code words within two bits: the nearest first."""
    masks = np.zeros((_CODE_BITS + 1, (_CODE_BITS + 1) // 2), np.int64)
    for s in _PLACES:
        pairs = [(i, i ^ s) for i in _PLACES if i < i ^ s]
        masks[s] = [1 << (s - 1), *(1 << (i - 1) | 1 << (j - 1) for i, j in pairs)]
    return masks


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of both halves of each fingerprint, and whether it is at home there."""
    detours = _detours()
    for batch in batches:
        prints = batch["print"].to_numpy()
        for half in (0, 1):
            values = prints >> (32 * half) & ((1 << _CODE_BITS) - 1)
            syndromes = _syndromes(values)
            anchors = values[:, None] ^ detours[syndromes] | half << _CODE_BITS
            home = np.zeros(anchors.shape, bool)
            home[:, 0] = True
            real = home | (syndromes > 0)[:, None]  # a code word has no other word within two bits
            columns = (anchors[real], np.broadcast_to(prints[:, None], anchors.shape)[real], home[real])
            yield pa.record_batch([pa.array(c) for c in columns], names=["anchor", "print", "home"])


def link_group(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever close pairs connect: fewer than there are fingerprints."""
    links, rest = [], np.unique(prints)
    while len(rest):
        open_prints, rest = [rest[0]], rest[1:]
        while open_prints and len(rest):
            one = open_prints.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            links += [(one, other) for other in rest[near]]
            open_prints += rest[near].tolist()
            rest = rest[~near]
    return links


def _links(max_bits: int):
    """Links within each ``place``; the rows come in the order of their places."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = []
        for batch in chain(batches, [None]):
            if batch is not None:
                kept.append([batch[c].to_numpy(zero_copy_only=False) for c in ("place", "print", "home")])
                if not len(kept[-1][0]) or kept[0][0][0] == kept[-1][0][-1]:
                    kept = kept if len(kept[-1][0]) else kept[:-1]
                    continue  # the first place may go on
            if not kept:
                continue
            places, prints, home = map(np.concatenate, zip(*kept, strict=True))
            starts = np.flatnonzero(np.diff(places, prepend=-1))
            end = len(places) if batch is None else starts[-1]  # the last place may go on
            starts = starts[starts < end]
            ends = np.append(starts[1:], end)
            worth = (ends - starts > 1) & np.logical_or.reduceat(home[:end], starts)
            links = []
            for first, last in zip(starts[worth], ends[worth], strict=True):
                links += link_group(prints[first:last], max_bits)
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})
            kept = [[column[end:] for column in (places, prints, home)]]

    return compare


def _parts() -> Column:
    """Numbers of the four parts of its anchor in which a fingerprint is compared, one for each byte of the other half."""
    other = F.when(F.col("anchor") < 1 << _CODE_BITS, F.shiftrightunsigned("print", 32)).otherwise(F.col("print"))
    return F.array(*(F.shiftrightunsigned(other, 8 * k).bitwiseAND(F.lit(255)) + (256 * k + 1) for k in range(4)))


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` between distinct ``print`` values, enough to connect all pairs within ``max_bits``."""
    if max_bits > 3:
        raise ValueError("the anchors of a half find pairs that differ in up to 3 bits")
    visits = prints.select("print").distinct().mapInArrow(_visits, "anchor long, print long, home boolean")
    crowded = visits.groupBy("anchor").count().filter(F.col("count") > crowd).select("anchor", F.lit(True).alias("crowded"))
    parts = F.when(F.col("crowded"), _parts()).otherwise(F.array(F.lit(0).cast("long")))
    placed = visits.join(stored(crowded, "crowded-anchors"), "anchor", "left").select("anchor", "print", "home", F.explode(parts).alias("part"))
    met = placed.select((F.col("anchor") * 2048 + F.col("part")).alias("place"), "print", "home")
    met = met.repartition("place").sortWithinPartitions("place")
    return met.mapInArrow(_links(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, row: str | None = None) -> DataFrame:
    """``row, doc_id, print, component, component_id`` of every row of ``docs``.

    Documents belong together if a chain of fingerprints leads from one to the
    other, each within ``max_bits`` of the next; ``component_id`` is their
    smallest id (NULL only if none has an id). NULL, empty and wordless texts
    have the fingerprint 0. ``row`` is the column of that name given, or else
    any number of the row; ``component`` is one of the group's fingerprints.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    rows = docs.select(number.alias("row"), "doc_id", fingerprint(text_bytes(), size).alias("print"))
    rows = stored(rows, "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = linked_components(link_fingerprints(prints, max_bits), "a", "b")
    member = prints.join(groups.withColumnRenamed("node", "print"), "print", "left")
    member = stored(member.select("print", "first", F.coalesce("component", "print").alias("component")), "members")
    smallest = stored(member.groupBy("component").agg(F.min("first").alias("component_id")), "smallest-ids")
    found = stored(member.join(smallest, "component").select("print", "component", "component_id"), "components")
    return rows.join(found, "print").select("row", "doc_id", "print", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest id, and of its repeated rows one."""
    rows = numbered(docs)
    groups = near_duplicates(rows, size, max_bits, "_row")
    first = F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = groups.groupBy("component").agg(first.alias("_row")).select("_row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
