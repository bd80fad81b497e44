"""Key-set operators: membership flags, upserts and last-writer-wins merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_membership(df: DataFrame, key: str, others: DataFrame, flag: str, other_key: str | None = None) -> DataFrame:
    """Add boolean ``flag``: is ``df.key`` among the keys of ``others``?

    The semi-join reduces the (possibly large) ``others`` to the keys that
    ``df`` carries before the flag is joined back, so the wide side is only
    scanned; Spark broadcasts ``df``'s keys when their size allows it.
    """
    other_key = other_key or key
    present = (
        others.select(F.col(other_key).alias(key))
        .join(df.select(key).distinct(), key, "left_semi")
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    return df.join(present, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def upsert(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Insert new keys of ``delta`` and replace every column of existing ones.

    ``delta`` must hold one row per key. Rows of ``target`` whose key is in
    ``delta`` are dropped by an anti-join and the delta rows added; nothing is
    ever deleted, and NULLs in the delta overwrite stored values.
    """
    cols = target.columns
    return target.join(delta.select(key), key, "left_anti").select(*cols).unionByName(delta.select(*cols))


def latest_per_key(rows: DataFrame, key: str, order: Column, values: list[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``."""
    picked = rows.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), order).alias("_v")
    )
    return picked.select(key, *[F.col(f"_v.{v}").alias(v) for v in values])
