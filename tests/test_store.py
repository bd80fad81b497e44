"""Stored tables in buckets, logs that are narrowed, and stores that share files."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from roster.operators.history import versions
from roster.plans.loads import EMPLOYEE_SCHEMA, incremental_load, parse_upload_rows
from roster.session import new_work_dir
from roster.sources.store import TableStore, dealt_upsert
from roster.sources.tables import Inputs


def _store(spark, bucket_rows):
    return TableStore(spark, f"{new_work_dir(spark, 'test-store')}/store", bucket_rows)


def _table(spark, *ranges):
    return spark.createDataFrame([(k, v) for first, last, v in ranges for k in range(first, last)], "id long, v string")


def test_an_upsert_rewrites_only_buckets_with_a_written_key(spark):
    store = _store(spark, 100)
    store.publish(replace={"t": store.stage_whole("t", _table(spark, (0, 1000, "a")), "id", 1000)})
    before = set(store.paths("t"))
    assert len(before) == 10
    store.publish(replace={"t": store.stage_upsert("t", _table(spark, (7, 8, "b")), "id")})
    assert len(before & set(store.paths("t"))) == 9 and len(store.paths("t")) == 10
    assert {r.id for r in store.read("t").filter("v = 'b'").collect()} == {7} and store.read("t").count() == 1000
    store.publish(replace={"t": store.stage_upsert("t", _table(spark, (0, 0, "")), "id")})
    assert len(before & set(store.paths("t"))) == 9


def test_a_table_that_outgrows_its_buckets_gets_more(spark):
    store = _store(spark, 100)
    store.publish(replace={"t": store.stage_whole("t", _table(spark, (0, 0, "")), "id", 0)})
    assert store.read("t").count() == 0
    for last, buckets in ((100, 1), (150, 1), (1000, 10)):
        store.publish(replace={"t": store.stage_upsert("t", _table(spark, (0, last, str(last))), "id")})
        assert len(store.paths("t")) == buckets
        assert [tuple(r) for r in store.read("t").groupBy("v").count().collect()] == [(str(last), last)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_an_upsert_shuffles_the_table_once(spark):
    before = spark.read.parquet(*_stored_paths(spark, (0, 1000, "a")))
    delta = spark.read.parquet(*_stored_paths(spark, (990, 1010, "b")))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many written keys
    try:
        for buckets in (10, 4):  # more and fewer than Spark's own number of partitions
            merged = dealt_upsert(before, delta, "id", buckets)
            assert _plan(merged).count("Exchange hashpartitioning(id") == 2  # the table and the written rows
            assert merged.count() == 1010 and merged.filter("v = 'b'").count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_an_upsert_finds_the_last_write_where_the_rows_are_dealt_to(spark):
    before = spark.read.parquet(*_stored_paths(spark, (0, 1000, "a")))
    writes = _table(spark, (990, 1010, "b"), (1000, 1005, "c")).withColumn("at", F.when(F.col("v") == "b", 1).otherwise(2))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many written keys
    try:
        merged = dealt_upsert(before, writes, "id", 10, F.col("at"))
        assert _plan(merged).count("Exchange hashpartitioning(id") == 2
        assert {r.v: r["count"] for r in merged.groupBy("v").count().collect()} == {"a": 990, "b": 15, "c": 5}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_changed_rows_stay_in_their_buckets(spark, monkeypatch):
    store, plans, write = _store(spark, 100), [], TableStore._write_buckets
    store.publish(replace={"t": store.stage_whole("t", _table(spark, (0, 1000, "a")), "id", 1000)})
    before = set(store.paths("t"))
    monkeypatch.setattr(TableStore, "_write_buckets", lambda self, name, df, *args: plans.append(_plan(df)) or write(self, name, df, *args))

    def change(last):
        hit = F.col("id") < last
        return lambda df: df.withColumn("v", F.when(hit, "b").otherwise(F.col("v"))).withColumn("_changed", hit)

    for last, kept in ((0, 10), (1, 9), (500, 0)):
        store.publish(replace={"t": store.stage_change("t", change(last), "id")})
        assert len(before & set(store.paths("t"))) == kept and len({p.rpartition("=")[2] for p in store.paths("t")}) == 10
        assert store.read("t").filter("v = 'b'").count() == last and store.read("t").count() == 1000
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)


def test_lines_stay_where_they_are_when_few_ids_are_known(spark, monkeypatch):
    # made-up calls and upload lines: one sound employee, and a file with an unknown job
    at = "TIMESTAMP_NTZ '2024-01-01'"
    files = spark.sql(f"SELECT * FROM VALUES (1L, 1L, 'employee', 9L, {at}), (2L, 2L, 'employee', 9L, {at}) AS t(file_id, request_id, target, byte_size, arrived_at)")
    lines = spark.createDataFrame([(1, 1, "5,a,,1,1"), (2, 1, "6,b,,1,1"), (2, 2, "7,c,,1,9")], "file_id long, line_no int, raw string")
    calls = spark.sql(f"SELECT * FROM VALUES (1L, {at}), (2L, {at}) AS t(request_id, requested_at)")
    store, plans, stage = _store(spark, 100), {}, TableStore.stage
    tables = {"department": "department_id long, department string", "job": "job_id long, job string"}
    store.publish(replace={name: store.stage(name, spark.createDataFrame([(1, "x")], schema)) for name, schema in tables.items()})
    store.publish(replace={"employee": store.stage("employee", spark.createDataFrame([], EMPLOYEE_SCHEMA))})
    monkeypatch.setattr(TableStore, "stage", lambda self, name, df: plans.update({name: _plan(df)}) or stage(self, name, df))
    incremental_load(spark, Inputs(load_request=calls, upload_file=files, upload_line=lines), store)
    assert "hashpartitioning" not in plans["rejected_lines"]
    assert [tuple(r) for r in store.read("rejected_lines").select("file_id", "line_no", "line_ok").orderBy("line_no").collect()] == [(2, 1, True), (2, 2, False)]
    assert [r.employee_id for r in store.read("employee").collect()] == [5]


def test_a_history_shuffles_the_table_once(spark):
    base = spark.read.parquet(*_stored_paths(spark, (0, 1000, "a")))
    # made-up writes: a new key, a changed one, and one that stays as it was
    writes = spark.createDataFrame([(k, v, n) for n, (k, v) in enumerate([(1000, "b"), (5, "b"), (6, "a")])], "id long, v string, request_id long")
    writes = writes.withColumn("requested_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many written keys
    try:
        found = versions(base, writes, ["id"], ["v"])
        assert _plan(found).count("Exchange hashpartitioning(id") == 1
        assert sorted((r.id, r.version, r.v) for r in found.filter("id in (5, 6, 7, 1000)").collect()) == [
            (5, 1, "a"), (5, 2, "b"), (6, 1, "a"), (7, 1, "a"), (1000, 1, "b"),
        ]
        assert found.count() == 1002
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def _stored_paths(spark, *ranges):
    store = _store(spark, 100)
    return store.stage_whole("t", _table(spark, *ranges), "id", 1000)


def test_lines_stay_where_they_are_when_few_keys_are_repeated(spark):
    # made-up upload lines
    lines = spark.createDataFrame([(1, 1, "5,a"), (1, 2, "5,b"), (1, 3, "6,c"), (1, 4, "x,d")], "file_id long, line_no int, raw string")
    files = spark.createDataFrame([(1, "job")], "file_id long, target string")
    rows = parse_upload_rows(lines, files)
    assert sorted((r.line_no, r.key_rows) for r in rows.collect()) == [(1, 2), (2, 2), (3, 1), (4, None)]
    assert not re.search(r"hashpartitioning\(file_id#\w+, key#", _plan(rows))


def test_narrowed_logs_and_forks(spark):
    store = _store(spark, 100)
    store.publish(append={"log": store.stage("log", _table(spark, (0, 10, "a")))})
    fork = store.fork(f"{store.root}-fork")
    store.publish(append={"log": store.stage("log", _table(spark, (5, 7, "b")))}, narrow={"log": "id < 5"})
    store.publish(narrow={"log": "id <> 3"})
    again = TableStore(spark, store.root)
    assert sorted(tuple(r) for r in again.read("log").collect()) == [(0, "a"), (1, "a"), (2, "a"), (4, "a"), (5, "b"), (6, "b")]
    assert TableStore(spark, fork.root).read("log").count() == 10
