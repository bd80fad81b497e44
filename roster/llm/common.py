"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.session import stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in ``_row``, stored together: how Spark splits a later scan can't change it."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def text_bytes(column: str = "text") -> Column:
    """The whole text in UTF-8; NULL counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")
