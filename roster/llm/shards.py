"""Shards of nearly equal bytes by histogram sort, in DataFrame operations only.

Documents are ordered by a hash of their text, then by a hash of their id, so
equal texts lie side by side. The keys that cut this order into shards are
found by counting: each round sums the exact bytes between candidate keys over
all partitions and looks closer only where a cut is still too far from its
target. Then the rows move once.

A cut falls between different texts wherever that meets the tolerance; only a
group of copies larger than that is divided, by the hash of the ids.
"""

from __future__ import annotations

import json
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roster.llm.common import table, text_bytes
from roster.session import stored

PROBE_BITS = 16
"""A round counts between at most 2**16 candidate keys, or 16 for each cut where there are more cuts."""

KEY_BITS = 128
SLOT_BLOCK_BITS = 10
_SIGN = 1 << 63


def _bits(first: int, last: int) -> Column:
    """Bits ``first`` to ``last`` of the key, from the left. They lie in one of the two longs that hold it."""
    if first == last:
        return F.lit(0).cast("long")
    ordered = F.col("_k2" if first >= 64 else "_k1").bitwiseXOR(F.lit(-_SIGN))
    moved = F.shiftrightunsigned(ordered, (-last) % 64)
    return moved if last - first == 64 else moved.bitwiseAND(F.lit((1 << (last - first)) - 1))


def _signed(key: int) -> tuple[int, int]:
    return (key >> 64) - _SIGN, (key & (2 * _SIGN - 1)) - _SIGN


def _count_bytes(keys: DataFrame, prefixes: list[int], depth: int, step: int) -> dict[int, tuple[list[int], list[int]]]:
    """By prefix of ``depth`` bits: the values of the next ``step`` bits, and the bytes up to and with each."""
    high, low = _bits(0, min(depth, 64)), _bits(64, max(depth, 64))
    split = (divmod(prefix, 1 << max(depth - 64, 0)) for prefix in prefixes)
    open_now = _literal([{"high": _long(h), "low": _long(l)} for h, l in split], "high:long, low:long")
    open_now = keys.sparkSession.range(1).select(F.inline(open_now))  # at most one row for each cut
    here = keys.select(high.alias("high"), low.alias("low"), _bits(depth, depth + step).alias("digit"), "size")
    counted = here.join(F.broadcast(open_now), ["high", "low"], "left_semi").groupBy("high", "low", "digit")
    found: dict[int, tuple[list[int], list[int]]] = {prefix: ([], []) for prefix in prefixes}
    for high, low, digit, size in sorted(counted.agg(F.sum("size")).collect()):
        digits, sums = found[(high % (1 << 64)) << max(depth - 64, 0) | low % (1 << 64)]
        digits.append(digit)
        sums.append(size + (sums[-1] if sums else 0))
    return found


def _long(value: int) -> int:
    return value - 2 * _SIGN if value >= _SIGN else value


def _literal(rows: list[dict[str, int]], fields: str) -> Column:
    """An array of structs that is a single literal, however long it is."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The ``shards - 1`` keys at which a new shard begins.

    ``keys`` has ``_k1``, ``_k2`` and ``size``. The driver holds one sum for
    each candidate key of a round.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    if not total:
        return []
    slack = tolerance * total / shards
    # Each open cut: the first bits of its key, and the bytes that lie before all keys with these bits.
    open_cuts = {cut: (0, 0) for cut in range(1, shards)}
    found: dict[int, int] = {}
    depth = 0
    while open_cuts:
        prefixes = sorted({prefix for prefix, _ in open_cuts.values()})
        step = min(max(PROBE_BITS - (len(prefixes) - 1).bit_length(), 4), 64 - depth % 64)
        counted = _count_bytes(keys, prefixes, depth, step)
        depth += step
        for cut, (prefix, below) in list(open_cuts.items()):
            target = total * cut / shards
            digits, sums = counted[prefix]
            place = min(bisect_left(sums, target - below), len(sums) - 1)
            before, after = below + (sums[place - 1] if place else 0), below + sums[place]
            here = prefix << step | digits[place]
            if min(abs(after - target), abs(target - before)) <= slack or depth == KEY_BITS:
                found[cut] = (here + (abs(after - target) < abs(target - before))) << (KEY_BITS - depth)
                del open_cuts[cut]
            else:
                open_cuts[cut] = (here, before)
    return [min(found[cut], (1 << KEY_BITS) - 1) for cut in sorted(found)]


def _shard_of(splitters: list[int]) -> Column:
    """The number of splitters at or below the key, by halving."""
    if not splitters:
        return F.lit(0)
    ordered = _literal([dict(zip(("_k1", "_k2"), _signed(key), strict=True)) for key in splitters], "_k1:long, _k2:long")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(splitters).bit_length()))))
    key = F.struct("_k1", "_k2")
    # beyond the last splitter ``get`` gives NULL, and the step is not taken
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(ordered, at + step - 1) <= key, at + step).otherwise(at))


def shard_by_bytes(docs: DataFrame, shards: int, overhead: int = 16, tolerance: float = 0.01) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of the text plus ``overhead``), ``shard`` and ``slot``.

    Shard sizes differ from the mean by about ``tolerance`` of a shard, or by
    one document where that is larger. Slots number the rows of a shard from 0
    without gaps. A NULL text has no bytes; repeated rows and ids are rows like
    any other. Columns named ``size``, ``shard`` or ``slot`` are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.withColumns(
        {
            "size": F.octet_length(text).cast("long") + overhead,
            "_k1": F.xxhash64(text),
            "_k2": F.xxhash64(F.col("doc_id")),
        }
    )
    keys = stored(keyed.select("_k1", "_k2", "size"), "shard-keys")
    splitters = find_splitters(keys, shards, tolerance)
    shard = _shard_of(splitters)
    block = F.shiftrightunsigned("_k2", 64 - SLOT_BLOCK_BITS).cast("int")
    # Rows are numbered in blocks of each shard, so that no task sorts a whole shard.
    counts = keys.groupBy(shard.alias("shard"), block.alias("_block")).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_block").orderBy("_k1", "_k2", "doc_id")
    return (
        keyed.withColumns({"shard": shard, "_block": block})
        .join(starts, ["shard", "_block"])
        .withColumn("slot", F.col("_start") + F.row_number().over(within) - 1)
        .select(*[c for c in docs.columns if c not in ("size", "shard", "slot")], "size", "shard", "slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 40 shards of nearly equal bytes."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return shard_by_bytes(docs, 40).select(
        "doc_id",
        "size",
        F.crc32(text_bytes()).alias("text_crc32"),  # of the text that arrives in the shard
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
