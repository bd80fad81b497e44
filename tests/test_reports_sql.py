"""Each report equals its SQL statement run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from roster.plans import report_queries as RQ
from roster.plans import reports_sql as S
from tests.conftest import assert_same_rows, duck, folder, rows_of_duck, rows_of_spark

CASES = [
    ("departments_above_mean_by_year", RQ.departments_above_mean_by_year,
     S.DEPARTMENTS_ABOVE_MEAN_BY_YEAR_SQL, False),
    ("hires_per_department", RQ.hires_per_department, S.HIRES_PER_DEPARTMENT_SQL, False),
    ("mean_department_hires", RQ.mean_department_hires, S.MEAN_DEPARTMENT_HIRES_SQL, False),
    ("hires_by_month", RQ.hires_by_month, S.HIRES_BY_MONTH_SQL, False),
    ("hire_rollup_department_job", RQ.hire_rollup_department_job, S.HIRE_ROLLUP_DEPARTMENT_JOB_SQL, False),
    ("top_jobs_per_department", RQ.top_jobs_per_department, S.TOP_JOBS_PER_DEPARTMENT_SQL, False),
    ("department_hire_share", RQ.department_hire_share, S.DEPARTMENT_HIRE_SHARE_SQL, False),
    ("yearly_hire_growth", RQ.yearly_hire_growth, S.YEARLY_HIRE_GROWTH_SQL, False),
    ("cumulative_hires_by_month", RQ.cumulative_hires_by_month, S.CUMULATIVE_HIRES_BY_MONTH_SQL, False),
    ("quarter_over_quarter_change", RQ.quarter_over_quarter_change, S.QUARTER_OVER_QUARTER_CHANGE_SQL, False),
    ("hires_by_year_pivot", RQ.hires_by_year_pivot, S.HIRES_BY_YEAR_PIVOT_SQL, False),
    ("department_job_coverage", RQ.department_job_coverage, S.DEPARTMENT_JOB_COVERAGE_SQL, False),
    ("unassigned_hires", RQ.unassigned_hires, S.UNASSIGNED_HIRES_SQL, False),
    ("orphan_summary", RQ.orphan_summary, S.ORPHAN_SUMMARY_SQL, False),
    ("shared_name_ids", RQ.shared_name_ids, S.SHARED_NAME_IDS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, query, sql, ordered):
    path = folder(scale)
    actual = rows_of_spark(query(spark, path))
    expected = rows_of_duck(duck(path), sql)
    assert_same_rows(actual, expected, ordered=ordered)
