"""Plan shape: no Python in the report plans, year filters reach the scan."""

from __future__ import annotations

import pytest

from roster.plans import report_queries as RQ
from roster.plans import upload_queries as UQ
from tests.conftest import folder

REPORTS = [
    RQ.hires_by_quarter, RQ.departments_above_mean, RQ.departments_above_mean_year_scope,
    RQ.hires_by_quarter_by_id, RQ.hires_by_month, RQ.hire_rollup_department_job,
    RQ.top_jobs_per_department, RQ.department_hire_share, RQ.quarter_over_quarter_change,
    RQ.mean_department_hires,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", REPORTS + [UQ.csv_scan, UQ.csv_scan_typed, UQ.schema_check], ids=lambda q: q.__name__)
def test_no_python_in_plan(spark, query):
    plan = _plan(query(spark, folder("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("query", REPORTS, ids=lambda q: q.__name__)
def test_year_filter_is_pushed_to_the_scan(spark, query):
    plan = _plan(query(spark, folder("sf0.01")))
    assert "StringStartsWith(datetime,2021)" in plan
