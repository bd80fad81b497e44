"""Set-based Spark loads against the call-by-call reading of the rules."""

from __future__ import annotations

from dataclasses import replace

import pytest

from roster.plans import loads as L
from roster.session import new_work_dir
from roster.sources.store import TableStore
from roster.sources.tables import Inputs
from tests.conftest import assert_same_rows, folder
from tests.loadsim import simulate

SCALES = ["sf0.01", "odd"]
_SIM = {}


def sim(spark, scale):
    if scale not in _SIM:
        _SIM[scale] = simulate(spark, folder(scale))
    return _SIM[scale]


def _run(spark, scale, **kw):
    inputs = Inputs.read(spark, folder(scale))
    work = new_work_dir(spark, "test-loads")
    store = TableStore(spark, f"{work}/store")
    L.full_load(spark, inputs, store)
    L.incremental_load(spark, inputs, store, **kw)
    return inputs, store, work


def _employees(expected):
    return [(k, *v) for k, v in expected["tables"]["employee"].items()]


@pytest.mark.parametrize("scale", SCALES)
def test_incremental_load_matches_call_by_call(spark, scale):
    expected = sim(spark, scale)
    _, store, _ = _run(spark, scale)
    assert_same_rows([tuple(r) for r in store.read("employee").collect()], _employees(expected))
    for name, key in (("department", "department_id"), ("job", "job_id")):
        got = [tuple(r) for r in store.read(name).collect()]
        assert_same_rows(got, list(expected["tables"][name].items()))
    got = [tuple(r) for r in store.read("load_report").collect()]
    assert_same_rows(got, expected["report"])


@pytest.mark.parametrize("stops", [[1], [2, 1], [1, 1, 1]])
def test_resume_after_stops_ends_like_one_run(spark, stops):
    scale = "sf0.01"
    expected = sim(spark, scale)
    inputs = Inputs.read(spark, folder(scale))
    work = new_work_dir(spark, "test-resume")
    store = TableStore(spark, f"{work}/store")
    L.full_load(spark, inputs, store)
    for n in stops:
        # a fresh store object reads the commit log again, as a restarted job would
        L.incremental_load(spark, inputs, TableStore(spark, f"{work}/store"), chunk_by="year", stop_after=n)
    final = TableStore(spark, f"{work}/store")
    L.incremental_load(spark, inputs, final, chunk_by="year")
    assert_same_rows([tuple(r) for r in final.read("employee").collect()], _employees(expected))
    assert_same_rows([tuple(r) for r in final.read("load_report").collect()], expected["report"])


def test_stop_inside_a_chunk_leaves_no_visible_change(spark, monkeypatch):
    scale = "sf0.01"
    expected = sim(spark, scale)
    inputs = Inputs.read(spark, folder(scale))
    work = new_work_dir(spark, "test-crash")
    store = TableStore(spark, f"{work}/store")
    L.full_load(spark, inputs, store)
    L.incremental_load(spark, inputs, store, chunk_by="year", stop_after=2)
    before = store.seq
    calls = {"n": 0}
    original = TableStore.stage

    def failing_stage(self, name, df):
        calls["n"] += 1
        if calls["n"] == 4:
            raise RuntimeError("stopped while writing")
        return original(self, name, df)

    monkeypatch.setattr(TableStore, "stage", failing_stage)
    with pytest.raises(RuntimeError):
        L.incremental_load(spark, inputs, TableStore(spark, f"{work}/store"), chunk_by="year")
    monkeypatch.setattr(TableStore, "stage", original)
    assert TableStore(spark, f"{work}/store").seq == before
    final = TableStore(spark, f"{work}/store")
    L.incremental_load(spark, inputs, final, chunk_by="year")
    assert_same_rows([tuple(r) for r in final.read("employee").collect()], _employees(expected))
    assert_same_rows([tuple(r) for r in final.read("load_report").collect()], expected["report"])


def test_calls_logged_after_a_load_are_applied_once(spark):
    scale = "sf0.01"
    expected = sim(spark, scale)
    inputs = Inputs.read(spark, folder(scale))
    work = new_work_dir(spark, "test-later-calls")
    store = TableStore(spark, f"{work}/store")
    L.full_load(spark, inputs, store)
    early = replace(inputs, load_request=inputs.load_request.filter("request_id % 3 > 0"))
    L.incremental_load(spark, early, store)
    L.incremental_load(spark, inputs, store)
    seq = store.seq
    L.incremental_load(spark, inputs, store)
    assert store.seq == seq
    assert_same_rows([tuple(r) for r in store.read("employee").collect()], _employees(expected))
    assert_same_rows([tuple(r) for r in store.read("load_report").collect()], expected["report"])


def test_a_commit_cut_short_does_not_block_the_next(spark):
    root = f"{new_work_dir(spark, 'test-commit')}/store"
    store = TableStore(spark, root)
    store.publish(replace={"t": store.stage("t", spark.range(3))})
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/_commits/000002-cut/_temporary/0")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    again = TableStore(spark, root)
    assert again.seq == 1
    again.publish(replace={"t": again.stage("t", spark.range(5))})
    assert TableStore(spark, root).read("t").count() == 5
