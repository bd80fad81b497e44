"""Reading the input tables of one data folder."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roster.session import checkpoint_root

INPUT_TABLES = ("dept_hist", "job_hist", "hire_hist", "load_request", "upload_file", "upload_line")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Inputs:
    """The historical export and the load log of one data folder; a job reads only some of them."""

    dept_hist: DataFrame | None = None
    job_hist: DataFrame | None = None
    hire_hist: DataFrame | None = None
    load_request: DataFrame | None = None
    upload_file: DataFrame | None = None
    upload_line: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Inputs":
        return cls(**{n: read_table(spark, folder, n) for n in INPUT_TABLES})

    # The historical export under the stored tables' names.
    @property
    def department(self) -> DataFrame:
        return self.dept_hist

    @property
    def job(self) -> DataFrame:
        return self.job_hist

    @property
    def employee(self) -> DataFrame:
        return self.hire_hist


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if there is no such folder."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return [found.getPath().getName() for found in files.listStatus(at)] if files.exists(at) else []


def file_status(spark: SparkSession, path: str):
    """What the path's own file system says of it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at)


def tables_version(spark: SparkSession, folder: str) -> tuple:
    """Changes when a file of an input table is added, removed or rewritten."""
    found = []
    for name in INPUT_TABLES:
        at = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        files = at.getFileSystem(spark._jsc.hadoopConfiguration())
        size = files.getContentSummary(at)
        found.append((at.toString(), size.getLength(), size.getFileCount(), files.getFileStatus(at).getModificationTime()))
    return tuple(found)


def resumable_dir(spark: SparkSession, folder: str, label: str) -> str:
    """The work folder of a job over these input files: a run started again finds what the last one left."""
    name = hashlib.sha256(repr(tables_version(spark, folder)).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/roster/{label}-{name}"
