"""Stratified sampling with an exact number of rows for each stratum.

Each row gets a pseudo-random number from a hash of its key and a seed, so
the choice depends on neither row position nor key order and is the same on
every run. Of a stratum of ``m`` rows, the ``round(fraction * m)`` with the
smallest numbers are kept. Counting the numbers by their leading bits tells
where each stratum's sample ends, so only rows up to there are shuffled and
ranked, and only against rows with the same leading bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BIN_BITS = 12


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float, seed: int = 17) -> DataFrame:
    """``round(fraction * m)`` rows of each stratum of ``m`` rows; NULL is a stratum too."""
    number = F.xxhash64(F.col(key), F.lit(seed))
    drawn = df.withColumns({"_u": number, "_bin": F.shiftright(number, 64 - BIN_BITS)})
    bins = drawn.groupBy(F.col(stratum).alias("_s"), F.col("_bin").alias("_b")).agg(F.count("*").alias("_n"))
    whole = Window.partitionBy("_s")
    before = whole.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    left = F.round(F.sum("_n").over(whole) * fraction) - F.coalesce(F.sum("_n").over(before), F.lit(0))
    wanted = bins.select("_s", "_b", left.alias("_left")).filter("_left > 0")
    near = drawn.join(wanted, F.col(stratum).eqNullSafe(F.col("_s")) & (F.col("_bin") == F.col("_b")))
    rank = F.row_number().over(Window.partitionBy("_s", "_b").orderBy("_u", key))
    return near.withColumn("_rank", rank).filter("_rank <= _left").select(*df.columns)
