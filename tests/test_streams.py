"""Streaming jobs end where the batch jobs end, whatever order calls arrive in."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roster.plans import load_queries as LQ
from roster.plans import loads as L
from roster.session import new_work_dir
from roster.sources.store import TableStore
from roster.sources.tables import INPUT_TABLES, Inputs, read_table
from roster.streaming import live
from roster.streaming import queries as SQ
from roster.streaming.loads_stream import run_load_stream
from tests.conftest import assert_same_rows, folder, rows_of_spark

SCALE = "sf0.01"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_stream_equals_batch_load(spark, scale):
    path = folder(scale)
    assert_same_rows(rows_of_spark(SQ.incremental_load_stream(spark, path)), rows_of_spark(LQ.incremental_load(spark, path)))


def test_a_stream_started_again_goes_on_in_its_folder(spark):
    path = folder("odd")
    first = SQ.department_headcount_stream(spark, path)
    again = SQ.department_headcount_stream(spark, path)
    assert set(first.inputFiles()) == set(again.inputFiles())
    final = LQ.incremental_load(spark, path).groupBy("department_id").count().collect()
    assert {r.department_id: r.employees for r in again.collect()} == {r.department_id: r["count"] for r in final}


def test_live_reports_equal_reports_after_loads(spark):
    path = folder(SCALE)
    assert_same_rows(rows_of_spark(SQ.hires_by_quarter_stream(spark, path)),
                     rows_of_spark(LQ.hires_by_quarter_after_loads(spark, path)))
    assert_same_rows(rows_of_spark(SQ.departments_above_mean_stream(spark, path)),
                     rows_of_spark(LQ.departments_above_mean_after_loads(spark, path)))


def test_headcount_stream_counts_final_employees(spark):
    path = folder(SCALE)
    got = {r.department_id: r.employees for r in SQ.department_headcount_stream(spark, path).collect()}
    final = LQ.incremental_load(spark, path).groupBy("department_id").count().collect()
    assert got == {r.department_id: r["count"] for r in final}


def test_calls_arriving_out_of_order_give_the_ordered_result(spark):
    path = folder(SCALE)
    inputs = Inputs.read(spark, path)
    work = new_work_dir(spark, "test-stream-order")
    log = f"{work}/log"
    median = inputs.load_request.agg(F.percentile_approx("requested_at", 0.5)).first()[0]
    # the later half of the calls lands first, then the earlier half
    inputs.load_request.filter(F.col("requested_at") >= median).coalesce(1).write.parquet(log)
    inputs.load_request.filter(F.col("requested_at") < median).coalesce(1).write.mode("append").parquet(log)
    calls = spark.readStream.schema(inputs.load_request.schema).option("maxFilesPerTrigger", 1).parquet(log)
    store = TableStore(spark, f"{work}/store")
    L.full_load(spark, inputs, store)
    done = run_load_stream(spark, path, store, work, calls_stream=calls)
    assert_same_rows(rows_of_spark(done.read("employee")), rows_of_spark(LQ.incremental_load(spark, path)))
    assert_same_rows(rows_of_spark(done.read("load_report")), rows_of_spark(LQ.load_report(spark, path)))


def test_volume_stream_equals_hourly_batch_counts(spark):
    path = folder(SCALE)
    inputs = Inputs.read(spark, path)
    from roster.streaming.volume_stream import line_counts

    files = inputs.upload_file.filter(F.col("arrived_at").isNotNull()).join(line_counts(inputs.upload_line), "file_id", "left")
    want = files.groupBy(F.date_trunc("hour", "arrived_at").cast("timestamp_ntz").alias("w"), "target").agg(
        F.count("*"), F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint"), F.coalesce(F.sum("non_blank"), F.lit(0)).cast("bigint")
    )
    assert_same_rows(rows_of_spark(SQ.upload_volume_stream(spark, path)), rows_of_spark(want))


def test_live_tables_updated_batch_by_batch(spark):
    from roster.streaming import live
    from roster.streaming import queries as Q

    path = folder(SCALE)
    inputs = Inputs.read(spark, path)
    work = new_work_dir(spark, "test-stream-live")
    log = f"{work}/log"
    t1, t2 = inputs.load_request.agg(F.percentile_approx("requested_at", [0.33, 0.66])).first()[0]
    # the log lands in three files, oldest calls first, one file per batch
    for cond in (F.col("requested_at") < t1,
                 (F.col("requested_at") >= t1) & (F.col("requested_at") < t2),
                 F.col("requested_at") >= t2):
        inputs.load_request.filter(cond).coalesce(1).write.mode("append").parquet(log)
    calls = spark.readStream.schema(inputs.load_request.schema).option("maxFilesPerTrigger", 1).parquet(log)
    store = TableStore(spark, f"{work}/store")
    L.full_load(spark, inputs, store)
    hooks = [live.refresh, Q._hires_report, Q._above_mean_report, Q._headcount_report]
    done = run_load_stream(spark, path, store, work, after_batch=hooks, calls_stream=calls)
    assert done.meta["batch_id"] == 2
    assert_same_rows(rows_of_spark(done.read("hires_by_quarter_live")),
                     rows_of_spark(LQ.hires_by_quarter_after_loads(spark, path)))
    assert_same_rows(rows_of_spark(done.read("departments_above_mean_live")),
                     rows_of_spark(LQ.departments_above_mean_after_loads(spark, path)))
    from roster.plans import after_loads as A

    assert_same_rows(rows_of_spark(done.read("department_headcount_live")),
                     rows_of_spark(A.department_headcount(LQ.run_loads(spark, path).store)))


def test_tables_stored_as_folders_are_streamed_and_reread(spark):
    path, copy = folder(SCALE), new_work_dir(spark, "test-folders")
    for name in INPUT_TABLES:
        rows = read_table(spark, path, name)
        first = rows.filter("request_id % 2 = 0") if name == "load_request" else rows
        first.repartition(3).write.parquet(f"{copy}/{name}.parquet")
    before = LQ.load_report(spark, copy).count()
    rest = read_table(spark, path, "load_request").filter("request_id % 2 = 1")
    rest.repartition(3).write.mode("append").parquet(f"{copy}/load_request.parquet")
    assert_same_rows(rows_of_spark(LQ.load_report(spark, copy)), rows_of_spark(LQ.load_report(spark, path)))
    assert before < LQ.load_report(spark, copy).count()
    assert_same_rows(rows_of_spark(SQ.incremental_load_stream(spark, copy)), rows_of_spark(LQ.incremental_load(spark, path)))


def test_the_first_batch_counts_employees_by_what_it_changed(spark, monkeypatch):
    # made-up employees and writes: one moves away and back, one moves, one is new
    monkeypatch.setattr(live.A, "department_headcount", None)  # counts all from the start
    before = spark.createDataFrame([(k, "x", "2021-02-01T00:00:00Z", 1, 1) for k in range(5)], L.EMPLOYEE_SCHEMA)
    writes = [(0, 2, 1), (0, 1, 2), (1, 2, 3), (9, None, 3)]
    writes = spark.createDataFrame([(k, "x", "2021-05-01T00:00:00Z", d, 1, call) for k, d, call in writes], f"{L.EMPLOYEE_SCHEMA}, request_id long")
    writes = writes.withColumn("requested_at", F.expr("TIMESTAMP_NTZ '2024-01-01' + make_interval(0, 0, 0, int(request_id))"))
    store = TableStore(spark, f"{new_work_dir(spark, 'test-live')}/store")
    found = live.refresh(store, live.BatchChange(before=before, writes=writes, first=True))
    assert {tuple(r) for r in found[live.COUNTS].collect()} == {(1, 1, True, 1, 3), (1, 1, True, 2, 1), (2, 1, True, 2, 1), (None, 1, True, 2, 1)}
    assert {(r.department_id, r.last_change.day) for r in found[live.LAST_CHANGE].collect()} == {(1, 4), (2, 4), (None, 4)}
