"""Hourly upload volume from a stream of file arrivals.

``upload_file`` is read as a stream; files that never arrived (NULL
``arrived_at``) are dropped. Each file is joined with its static line counts
and counted in the hour window of its arrival. The windowed aggregation runs
in update mode: every micro-batch emits the windows it changed, and the sink
merges them into the stored result, so a file arriving late amends its own
window. Window state is keyed by hour and target; the log spans a fixed
calendar period, so the state stays bounded without a watermark that would
drop late files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.sources.csv_lines import clean_line, is_blank
from roster.sources.store import TableStore
from roster.sources.tables import read_table
from roster.streaming.sources import table_stream

VOLUME_SCHEMA = "window_start TIMESTAMP_NTZ, target STRING, files BIGINT, lines BIGINT, non_blank BIGINT"


def line_counts(upload_line: DataFrame) -> DataFrame:
    text = clean_line(F.col("raw"), F.col("line_no"))
    return upload_line.groupBy("file_id").agg(
        F.count("*").alias("lines"), F.count_if(~is_blank(text)).alias("non_blank")
    )


def _merge(store_root: str, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession
    store = TableStore(spark, store_root)
    if store.meta.get("batch_id", -1) >= batch_id:
        return
    current = store.read("upload_volume", VOLUME_SCHEMA)
    keys = ["window_start", "target"]
    merged = current.join(batch.select(*keys), keys, "left_anti").unionByName(batch.select(*current.columns))
    store.publish(replace={"upload_volume": store.stage("upload_volume", merged)}, meta={"batch_id": batch_id})


def run_volume_stream(spark: SparkSession, folder: str, work_dir: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Run the arrival stream over everything available; returns the hourly volume."""
    counts = line_counts(read_table(spark, folder, "upload_line"))
    files = table_stream(spark, folder, "upload_file", max_files_per_batch).filter(F.col("arrived_at").isNotNull())
    hourly = (
        files.join(counts, "file_id", "left")
        .groupBy(F.window("arrived_at", "1 hour").alias("w"), "target")
        .agg(
            F.count("*").alias("files"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.sum("non_blank"), F.lit(0)).cast("bigint").alias("non_blank"),
        )
        .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "target", "files", "lines", "non_blank")
    )
    root = f"{work_dir}/volume-store"
    query = (
        hourly.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: _merge(root, df, bid))
        .option("checkpointLocation", f"{work_dir}/volume-stream-checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return TableStore(spark, root).read("upload_volume", VOLUME_SCHEMA)
