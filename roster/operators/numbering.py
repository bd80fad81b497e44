"""Dense row numbers within large groups, without a one-task window.

A window over a whole group sends the group to one task. Numbering instead
goes by blocks of the ordering column: per-block counts are prefix-summed
(one small window over block counts), and rows are numbered inside their
block only, so no task ever holds more than one block of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def dense_numbers(df: DataFrame, group: str, order: str, out: str = "rn", block: int = BLOCK) -> DataFrame:
    """Add ``out``: 1-based position of each row within ``group`` by integer ``order``."""
    blocked = df.withColumn("_block", F.floor((F.col(order) - 1) / block))
    counts = blocked.groupBy(group, "_block").agg(F.count("*").alias("_n"))
    w = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    inner = Window.partitionBy(group, "_block").orderBy(order)
    return (
        blocked.join(offsets, [group, "_block"])
        .withColumn(out, F.col("_offset") + F.row_number().over(inner))
        .drop("_block", "_offset")
    )
