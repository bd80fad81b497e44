"""Hand-worked cases: exact rows and order of the two reports, full-load outcomes."""

from __future__ import annotations

import pytest

from roster.plans import loads as L
from roster.plans import reports as R
from roster.session import new_work_dir
from roster.sources.store import TableStore
from roster.sources.tables import Inputs

# made-up departments, jobs and hires covering month 13, NULL keys, an
# impossible date and ids that share a name
DEPARTMENTS = [(1, "Ops"), (2, "Audit"), (3, "Ops"), (4, "Idle")]
JOBS = [(1, "Clerk"), (2, "Analyst")]
HIRES = [
    (1, "a", "2021-01-01T00:00:00Z", 1, 1),
    (2, "b", "2021-03-31T23:59:59Z", 1, 1),
    (3, "c", "2021-04-01T00:00:00Z", 1, 1),
    (4, "d", "2021-12-31T23:59:59Z", 1, 2),
    (5, "e", "2021-07-15T12:00:00Z", 3, 1),
    (6, "f", "2021-13-01T00:00:00Z", 2, 2),
    (7, "g", "2020-12-31T23:59:59Z", 2, 1),
    (8, "h", "2022-01-01T00:00:00Z", 2, 1),
    (9, None, None, 3, 1),
    (10, "j", "2021-10-01T00:00:00Z", None, 1),
    (11, "k", "2021-02-29T00:00:00Z", None, None),
    (12, "l", "2019-06-01T00:00:00Z", None, 2),
]


@pytest.fixture()
def tables(spark):
    d = spark.createDataFrame(DEPARTMENTS, L.DEPARTMENT_SCHEMA)
    j = spark.createDataFrame(JOBS, L.JOB_SCHEMA)
    e = spark.createDataFrame(HIRES, L.EMPLOYEE_SCHEMA)
    return e, d, j


def test_hires_by_quarter_rows_in_order(tables):
    e, d, j = tables
    got = [tuple(r) for r in R.hires_by_quarter(e, d, j).collect()]
    assert got == [
        ("Audit", "Analyst", 0, 0, 0, 0),
        ("Ops", "Analyst", 0, 0, 0, 1),
        ("Ops", "Clerk", 2, 1, 1, 0),
        (None, "Clerk", 0, 0, 0, 1),
        (None, None, 1, 0, 0, 0),
    ]


def test_hires_by_quarter_by_id(tables):
    rows = [(1, 1, 2, 1, 0, 0), (1, 2, 0, 0, 0, 1), (2, 2, 0, 0, 0, 0), (3, 1, 0, 0, 1, 0), (None, 1, 0, 0, 0, 1), (None, None, 1, 0, 0, 0)]
    assert sorted((tuple(r) for r in R.hires_by_quarter_by_id(tables[0], 2021).collect()), key=repr) == sorted(rows, key=repr)


def test_hires_by_quarter_of_all_years_in_order(tables):
    assert [tuple(r) for r in R.hires_by_quarter_all_years(*tables).collect()] == [
        (2019, None, "Analyst", 0, 1, 0, 0),
        (2020, "Audit", "Clerk", 0, 0, 0, 1),
        (2021, "Audit", "Analyst", 0, 0, 0, 0),
        (2021, "Ops", "Analyst", 0, 0, 0, 1),
        (2021, "Ops", "Clerk", 2, 1, 1, 0),
        (2021, None, "Clerk", 0, 0, 0, 1),
        (2021, None, None, 1, 0, 0, 0),
        (2022, "Audit", "Clerk", 1, 0, 0, 0),
    ]


def test_shared_names_fold_case_in_full(spark):
    departments = spark.createDataFrame([(1, "Straße"), (2, "Straße"), (3, " STRASSE"), (4, "Strasse 2")], L.DEPARTMENT_SCHEMA)
    found = R.shared_name_ids(departments, spark.createDataFrame([], L.JOB_SCHEMA))
    assert [tuple(r) for r in found.collect()] == [("department", "Straße", [1, 2], 2, 1)]


def test_departments_above_mean_rows_in_order(tables):
    e, d, _ = tables
    assert [tuple(r) for r in R.departments_above_mean(e, d).collect()] == [
        (1, "Ops", 4), (2, "Audit", 3), (None, None, 3),
    ]
    assert [tuple(r) for r in R.departments_above_mean(e, d, count_scope="year").collect()] == [(1, "Ops", 4)]
    assert R.departments_above_mean(e, d, year=2030).count() == 0
    assert R.hires_by_quarter(e, d, tables[2], year=2030).count() == 0


def _inputs(spark, departments, jobs, hires):
    empty_log = spark.createDataFrame([], "request_id BIGINT, requested_at TIMESTAMP_NTZ, requested_by STRING")
    return Inputs(
        dept_hist=spark.createDataFrame(departments, L.DEPARTMENT_SCHEMA),
        job_hist=spark.createDataFrame(jobs, L.JOB_SCHEMA),
        hire_hist=spark.createDataFrame(hires, L.EMPLOYEE_SCHEMA),
        load_request=empty_log,
        upload_file=spark.createDataFrame([], "file_id BIGINT, request_id BIGINT, target STRING, path STRING, byte_size BIGINT, arrived_at TIMESTAMP_NTZ"),
        upload_line=spark.createDataFrame([], "file_id BIGINT, line_no INT, raw STRING"),
    )


def _full(spark, inputs, **kw):
    store = TableStore(spark, f"{new_work_dir(spark, 'golden')}/store")
    report = {r.table_name: (r.status, r.rows_read, r.rows_stored) for r in L.full_load(spark, inputs, store, **kw).collect()}
    counts = {t: store.read(t, L.SCHEMAS[t]).count() for t in L.STATE_TABLES}
    return report, counts, store


def test_full_load_of_clean_tables(spark):
    report, counts, _ = _full(spark, _inputs(spark, DEPARTMENTS, JOBS, HIRES))
    assert report == {"department": ("loaded", 4, 4), "job": ("loaded", 2, 2), "employee": ("loaded", 12, 12)}
    assert counts == {"department": 4, "job": 2, "employee": 12}


def test_repeated_department_rejects_it_and_skips_employees(spark):
    report, counts, store = _full(spark, _inputs(spark, DEPARTMENTS + [(1, "Again")], JOBS, HIRES))
    assert report["department"][0] == "constraint_violation"
    assert report["job"][0] == "loaded"
    assert report["employee"][0] == "skipped"
    assert counts == {"department": 0, "job": 2, "employee": 0}
    rejects = store.read("full_load_rejects").collect()
    assert {(r.table_name, r.key) for r in rejects} == {("department", 1)}


def test_orphan_employee_is_a_reference_violation(spark):
    hires = HIRES + [(13, "m", "2021-05-05T00:00:00Z", 99, 1)]
    report, counts, store = _full(spark, _inputs(spark, DEPARTMENTS, JOBS, hires))
    assert report["employee"][0] == "fk_violation"
    assert counts == {"department": 4, "job": 2, "employee": 0}
    assert [r.reasons for r in store.read("full_load_rejects").collect()] == [["unknown_department_id"]]


def test_all_or_nothing_changes_nothing_on_failure(spark):
    hires = HIRES + [(14, "x" * 51, None, 1, 1)]
    report, counts, _ = _full(spark, _inputs(spark, DEPARTMENTS, JOBS, hires), all_or_nothing=True)
    assert report["employee"][0] == "constraint_violation"
    assert counts == {"department": 0, "job": 0, "employee": 0}


def test_trailing_spaces_do_not_count_towards_the_limit(spark):
    hires = [(1, "y" * 50 + "   ", "2021-01-01T00:00:00Z" + " ", 1, 1)]
    report, counts, _ = _full(spark, _inputs(spark, DEPARTMENTS, JOBS, hires))
    assert report["employee"][0] == "loaded" and counts["employee"] == 1
