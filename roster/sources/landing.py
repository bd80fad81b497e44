"""A landing folder with one headerless CSV file for each upload.

Files are named by their upload's id. Whether a file has landed, and its size,
is asked file by file in tasks, so the folder is never listed in one place. The
folder may be on any file system that pyarrow opens by its URI.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.session import stored
from roster.sources.csv_files import read_lines
from roster.sources.tables import Inputs


def landing_path(folder: str, file_id: int) -> str:
    return f"{folder.rstrip('/')}/{file_id}.csv"


def file_sizes(files: DataFrame, folder: str) -> DataFrame:
    """``file_id, byte_size`` of each of ``files``; a file that is not in the folder has a NULL size."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            found = system.get_file_info([landing_path(root, i) for i in batch["file_id"].to_pylist()]) if len(batch) else []
            sizes = pa.array([f.size if f.is_file else None for f in found], pa.int64())
            yield pa.record_batch({"file_id": batch["file_id"], "byte_size": sizes})

    return files.select("file_id").mapInArrow(look, "file_id long, byte_size long")


def landed_uploads(spark: SparkSession, folder: str, inputs: Inputs) -> Inputs:
    """``inputs`` with the sizes and lines of all uploads as they are in the landing folder.

    Each line of a file is a row: no field spans lines. Other files in the
    folder are left alone.
    """
    sizes = stored(file_sizes(inputs.upload_file, folder), "landed-files")
    # stored, so that Spark knows how few they are and leaves the lines where they are
    files = stored(inputs.upload_file.drop("byte_size").join(sizes, "file_id"), "landed-uploads")
    lines = spark.createDataFrame([], "file_id BIGINT, line_no INT, raw STRING")
    if not sizes.filter("byte_size > 0").isEmpty():
        named = F.regexp_extract("path", r"/(\d+)\.csv$", 1).try_cast("long")
        lines = read_lines(spark, folder).select(named.alias("file_id"), "line_no", "raw").filter("file_id IS NOT NULL")
    return replace(inputs, upload_file=files, upload_line=lines)
