"""Streaming reads of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roster.sources.tables import file_status


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """``<folder>/<name>.parquet`` as a stream: one file, or a folder to which files are added."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_status(spark, path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
