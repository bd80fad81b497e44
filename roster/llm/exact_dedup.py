"""Exact deduplication by naming blocks.

Texts are cut into blocks of a fixed size. Sorting the distinct blocks gives
each an integer name. Adjacent names are paired and the distinct pairs named
in turn, until one name is left of each text. Two texts have the same last
name, reached after as many steps, exactly if they are equal: names are given
to whole blocks and pairs, never to hashes of them.

Whole texts are shuffled once, and only one copy of a block from each task.
Occurrences find their block's name by its SHA-256; if two different blocks
shared one, the job would stop rather than mix them up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.llm.common import table, text_bytes
from roster.session import stored

BLOCK_BYTES = 8192
_ALONE = -1  # stands for the missing right half of an odd last pair


def _cut(text: bytes) -> list[bytes]:
    return [text[k : k + BLOCK_BYTES] for k in range(0, max(len(text), 1), BLOCK_BYTES)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {block for text in batch["text"].to_pylist() for block in _cut(text.lower())}
        yield pa.record_batch({"block": pa.array(found, pa.binary())})


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row, doc_id, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text")), strict=True):
            text = text.lower()  # of bytes: A-Z only
            blocks, whole = _cut(text), hashlib.sha256(text)
            for place, block in enumerate(blocks):
                digest = whole if len(blocks) == 1 else hashlib.sha256(block)
                rows.append((row, doc_id, place, len(blocks), digest.digest(), whole.hexdigest() if place == 0 else None))
        names = ("row", "doc_id", "place", "blocks", "digest", "text_sha256")
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.string())
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def _named(distinct: DataFrame, *by: str) -> DataFrame:
    """Number distinct rows by their order within each partition."""
    return distinct.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id())


def text_groups(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id`` long, ``text``), with the group of its text.

    Returns ``doc_id``, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. Texts are compared after lower-casing A-Z;
    NULL counts as empty. Of rows that repeat the largest id, one is kept; a
    NULL id is kept only in a group without any other.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text_bytes().alias("text"))
    blocks = _named(texts.select("text").mapInArrow(_blocks, "block binary").distinct(), "block")
    names = stored(blocks.select(F.sha2("block", 256).alias("hex"), "name"), "block-names")
    one_name = F.when(F.count("*") == 1, F.min("name")).otherwise(F.raise_error(F.lit("two blocks share a SHA-256")).cast("long"))
    names = stored(names.groupBy(F.unhex("hex").alias("digest")).agg(one_name.alias("name")), "block-digests")
    schema = "row long, doc_id long, place int, blocks int, digest binary, text_sha256 string"
    found = stored(texts.mapInArrow(_occurrences, schema), "block-occurrences")
    level = stored(found.join(names, "digest").select("row", "place", "blocks", "name"), "named-blocks")

    whole = level.filter("blocks = 1").select("row", F.lit(0).alias("steps"), "name")
    longest = level.agg(F.max("blocks")).first()[0] or 1
    for step in range(1, (longest - 1).bit_length() + 1):
        half = F.floor(F.col("place") / 2).cast("int")
        pairs = (
            level.filter("blocks > 1")
            .groupBy("row", half.alias("place"), F.ceil(F.col("blocks") / 2).cast("int").alias("blocks"))
            .agg(
                F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(_ALONE)).alias("right"),
            )
        )
        pairs = stored(pairs, "pairs")
        named = stored(_named(pairs.select("left", "right").distinct(), "left", "right"), "pair-names")
        level = stored(pairs.join(named, ["left", "right"]).select("row", "place", "blocks", "name"), "named-pairs")
        whole = whole.unionByName(level.filter("blocks = 1").select("row", F.lit(step).alias("steps"), "name"))

    rows = stored(found.filter("place = 0").select("row", "doc_id", "text_sha256").join(whole, "row"), "text-names")
    last = F.max(F.struct(F.col("doc_id"), F.col("row")))
    groups = rows.groupBy("steps", "name").agg(last.alias("last"), F.count("*").alias("n")).filter("n > 1")
    grouped = rows.join(stored(groups, "text-groups"), ["steps", "name"], "left")
    return grouped.select(
        "doc_id",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("last.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return text_groups(table(spark, folder, "documents"))
