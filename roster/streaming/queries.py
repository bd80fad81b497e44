"""Runnable streaming jobs over one data folder: ``(spark, folder)``.

Each runs the stream over everything logged so far (an available-now
trigger) and returns the stored result it maintained. A load stream that was
stopped goes on where it was, as long as the input files are the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roster.plans import loads as L
from roster.session import apply_recommended_conf, new_work_dir
from roster.sources.store import TableStore
from roster.sources.tables import Inputs, resumable_dir
from roster.streaming import live
from roster.streaming.loads_stream import run_load_stream
from roster.streaming.volume_stream import run_volume_stream


def _hires_report(store: TableStore, change) -> dict[str, DataFrame]:
    return {"hires_by_quarter_live": live.hires_by_quarter_live(store)}


def _above_mean_report(store: TableStore, change) -> dict[str, DataFrame]:
    return {"departments_above_mean_live": live.departments_above_mean_live(store)}


def _headcount_report(store: TableStore, change) -> dict[str, DataFrame]:
    return {"department_headcount_live": live.department_headcount_live(store)}


def _stream(spark: SparkSession, folder: str, label: str, hooks) -> TableStore:
    apply_recommended_conf(spark)
    work = resumable_dir(spark, folder, f"{label}-stream")
    store = TableStore(spark, f"{work}/store")
    if not store.has("employee"):
        L.full_load(spark, Inputs.read(spark, folder), store)
    return run_load_stream(spark, folder, store, work, after_batch=hooks)


def incremental_load_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(spark, folder, "load", []).read("employee")


def hires_by_quarter_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(spark, folder, "hires", [live.refresh, _hires_report]).read("hires_by_quarter_live")


def departments_above_mean_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(spark, folder, "above-mean", [live.refresh, _above_mean_report]).read("departments_above_mean_live")


def department_headcount_stream(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(spark, folder, "headcount", [live.refresh, _headcount_report]).read("department_headcount_live")


def upload_volume_stream(spark: SparkSession, folder: str) -> DataFrame:
    apply_recommended_conf(spark)
    return run_volume_stream(spark, folder, new_work_dir(spark, "volume-stream"))
