"""Versioned history (type-2 slowly changing dimension) from a write log.

Versions of a key are its starting row (``valid_from`` NULL) and every later
write that changes at least one value; ``valid_to`` is the next version's
``valid_from``. All rows are dealt by key once, those of untouched keys too:
telling them apart first would take a join that shuffles the whole base as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(values: list[str]) -> Column:
    cond = F.lit(True)
    for v in values:
        cond = cond & F.col(v).eqNullSafe(F.col(f"_prev_{v}"))
    return cond


def versions(base: DataFrame, writes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """``keys, version, values..., valid_from, valid_to`` from a base and a write log.

    ``base`` has one row per key; ``writes`` carries ``requested_at`` and
    ``request_id`` giving the order.
    """
    start = base.select(
        *keys, *values,
        F.lit(None).cast("timestamp_ntz").alias("requested_at"),
        F.lit(None).cast("bigint").alias("request_id"),
    )
    seq = start.unionByName(writes.select(*keys, *values, "requested_at", "request_id"))
    w = Window.partitionBy(*keys).orderBy(F.col("requested_at").asc_nulls_first(), F.col("request_id").asc_nulls_first())
    with_prev = seq.select("*", *[F.lag(v).over(w).alias(f"_prev_{v}") for v in values],
                           F.row_number().over(w).alias("_pos"))
    kept = with_prev.filter((F.col("_pos") == 1) | ~_same(values))
    return kept.select(
        *keys,
        F.row_number().over(w).cast("int").alias("version"),
        *values,
        F.col("requested_at").alias("valid_from"),
        F.lead("requested_at").over(w).alias("valid_to"),
    )


def valid_at(at: Column) -> Column:
    """Is a version valid at instant ``at``? A NULL ``at`` means before any write,
    when only the starting version (``valid_from`` NULL) is valid."""
    return F.when(at.isNull(), F.col("valid_from").isNull()).otherwise(
        (F.col("valid_from").isNull() | (F.col("valid_from") <= at))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    )
