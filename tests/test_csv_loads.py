"""Full and incremental loads from CSV files on storage, missing and empty ones among them."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from roster.plans import after_loads as A
from roster.plans import loads as L
from roster.session import new_work_dir
from roster.sources.csv_files import csv_call
from roster.sources.csv_lines import scan_lines
from roster.sources.landing import landed_uploads
from roster.sources.store import TableStore
from roster.sources.tables import Inputs

# Made-up departments, jobs and employees.
FILES = {
    "department": "1,Sales\n2,Support\n",
    "job": "7,Clerk\n",
    "employee": '1,"Lee, Bo",2021-01-01T00:00:00Z,1,7\n2,Ann,2021-05-01T00:00:00Z,,7\n',
}


def _write(**changed: str | None) -> dict[str, str]:
    """A path for each table; None leaves its file out."""
    folder = tempfile.mkdtemp(prefix="roster-csv-loads-", dir="/tmp")
    paths = {name: os.path.join(folder, f"{name}.csv") for name in FILES}
    for name, text in (FILES | changed).items():
        if text is not None:
            with open(paths[name], "w", encoding="utf-8", newline="") as file:
                file.write(text)
    return paths


def _loaded(spark):
    store = TableStore(spark, f"{new_work_dir(spark, 'test-csv')}/store")
    report = L.full_load_csv(spark, _write(), store)
    assert {r.status for r in report.collect()} == {"loaded"}
    return store


def _rows(store, name):
    return sorted(tuple(r) for r in store.read(name, L.SCHEMAS[name]).collect())


@pytest.mark.parametrize(("text", "status"), [(None, "missing"), ("", "empty"), ("\n  \n", "empty")])
def test_full_load_without_a_dimension_changes_nothing(spark, text, status):
    store = _loaded(spark)
    seq = store.seq
    report = L.full_load_csv(spark, _write(job=text, department="9,New\n"), store).collect()
    assert [tuple(r) for r in report] == [("department", "skipped", 1, 0), ("job", status, 0, 0), ("employee", "skipped", 2, 0)]
    assert store.seq == seq and _rows(store, "department") == [(1, "Sales"), (2, "Support")]


@pytest.mark.parametrize(("text", "status"), [(None, "missing"), ("", "empty"), ("x,Ann,,1,7\n", "schema_mismatch"), ("1,Ann\n", "schema_mismatch")])
def test_full_load_without_fit_employees_replaces_the_dimensions(spark, text, status):
    store = _loaded(spark)
    report = L.full_load_csv(spark, _write(employee=text, department="1,New\n"), store).collect()
    assert [r.status for r in report] == ["loaded", "loaded", status]
    assert _rows(store, "department") == [(1, "New")] and _rows(store, "employee") == []


def test_incremental_load_of_files(spark):
    store = _loaded(spark)
    paths = _write(department="", job="7,Agent\n8,Cook\n", employee="2,Ann,2021-05-01T00:00:00Z,2,8\n3,Cy,,1,8\n")
    del paths["department"]
    L.incremental_load(spark, csv_call(spark, paths, 1, dt.datetime(2024, 1, 1)), store)
    empty = _write(employee="", job="9,Lost\nx,Bad\n", department=None)
    L.incremental_load(spark, csv_call(spark, empty, 2, dt.datetime(2024, 1, 2)), store)
    statuses = {(r.request_id, r.target): r.status for r in store.read("load_report").collect()}
    assert statuses == {
        (1, "department"): "missing", (1, "job"): "loaded", (1, "employee"): "loaded",
        (2, "department"): "missing", (2, "job"): "schema_mismatch", (2, "employee"): "empty",
    }
    assert _rows(store, "job") == [(7, "Agent"), (8, "Cook")]
    assert [r[:2] + r[3:] for r in _rows(store, "employee")] == [(1, "Lee, Bo", 1, 7), (2, "Ann", 2, 8), (3, "Cy", 1, 8)]


def test_full_load_keeps_line_breaks_and_lists_unfit_rows(spark):
    store = _loaded(spark)
    L.full_load_csv(spark, _write(department='1,"Sales\r\nNorth"\r\n2,Support\r\n'), store)
    assert _rows(store, "department") == [(1, "Sales\r\nNorth"), (2, "Support")]
    L.full_load_csv(spark, _write(employee="x,Ann,,1,7\n1,Bo,,1,7\n2,Cy\n"), store)
    assert sorted(r.reasons for r in store.read("full_load_rejects").collect()) == [["bad_id"], ["wrong_fields"]]


def test_uploads_are_taken_from_the_landing_folder(spark):
    folder = tempfile.mkdtemp(prefix="roster-landing-", dir="/tmp")
    for name, text in {"1.csv": "1,a\r\n\n2,b", "2.csv": "", "note.txt": "9,x\n"}.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    files = spark.createDataFrame([(1, 99), (2, 99), (3, 99)], "file_id long, byte_size long")
    found = landed_uploads(spark, folder, Inputs(upload_file=files))
    assert sorted((r.file_id, r.byte_size) for r in found.upload_file.collect()) == [(1, 9), (2, 0), (3, None)]
    assert sorted(tuple(r) for r in found.upload_line.collect()) == [(1, 1, "1,a\r"), (1, 2, ""), (1, 3, "2,b")]


def test_landed_lines_stay_where_they_are(spark):
    folder = tempfile.mkdtemp(prefix="roster-landing-", dir="/tmp")
    with open(os.path.join(folder, "1.csv"), "w", encoding="utf-8") as file:
        file.write("1,a\n2,b\n")
    files = spark.createDataFrame([(1, "job", 99), (2, "job", 99)], "file_id long, target string, byte_size long")
    found = landed_uploads(spark, folder, Inputs(upload_file=files))
    scanned = scan_lines(found.upload_line, found.upload_file)
    assert "hashpartitioning(file_id" not in scanned._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.file_id, r.target, r.fields) for r in scanned.collect()) == [(1, "job", ["1", "a"]), (1, "job", ["2", "b"])]


def test_history_follows_later_calls(spark):
    store = _loaded(spark)
    assert A.employee_change_history(store).count() == 2
    paths = _write(employee="2,Anna,2021-05-01T00:00:00Z,,7\n")
    L.incremental_load(spark, csv_call(spark, paths, 1, dt.datetime(2024, 1, 1)), store)
    assert sorted((r.employee_id, r.version, r.name) for r in A.employee_change_history(store).collect()) == [
        (1, 1, "Lee, Bo"), (2, 1, "Ann"), (2, 2, "Anna"),
    ]


def test_exported_names_keep_line_breaks(spark):
    # made-up names with everything that needs quotes
    names = ["a\nb", 'say "x",\r\ny', " c ", "d\r", '"', "\n", None, "plain"]
    rows = [(2**40 + k, name, "2021-01-01T00:00:00Z", None, k) for k, name in enumerate(names)]
    path = f"{new_work_dir(spark, 'test-export')}/employee"
    A.export_employees(spark.createDataFrame(rows, L.EMPLOYEE_SCHEMA), path)
    assert sorted(tuple(r) for r in A.read_exported_employees(spark, path).collect()) == rows
