"""Runnable reports over the historical export of one data folder.

Each function takes ``(spark, folder)``, reads the Parquet tables it needs
from ``folder`` and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roster.plans import profiles as P
from roster.plans import reports as R
from roster.sources.tables import read_table


def _hist(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "hire_hist"),
        read_table(spark, folder, "dept_hist"),
        read_table(spark, folder, "job_hist"),
    )


def hires_by_quarter(spark: SparkSession, folder: str, year: int = 2021) -> DataFrame:
    e, d, j = _hist(spark, folder)
    return R.hires_by_quarter(e, d, j, year)


def departments_above_mean(spark: SparkSession, folder: str, year: int = 2021) -> DataFrame:
    e, d, _ = _hist(spark, folder)
    return R.departments_above_mean(e, d, year, count_scope="all")


def departments_above_mean_year_scope(spark: SparkSession, folder: str, year: int = 2021) -> DataFrame:
    e, d, _ = _hist(spark, folder)
    return R.departments_above_mean(e, d, year, count_scope="year")


def hires_by_quarter_all_years(spark: SparkSession, folder: str) -> DataFrame:
    e, d, j = _hist(spark, folder)
    return R.hires_by_quarter_all_years(e, d, j)


def hires_by_quarter_by_id(spark: SparkSession, folder: str, year: int = 2021) -> DataFrame:
    e, _, _ = _hist(spark, folder)
    return R.hires_by_quarter_by_id(e, year)


def departments_above_mean_by_year(spark: SparkSession, folder: str) -> DataFrame:
    e, d, _ = _hist(spark, folder)
    return R.departments_above_mean_by_year(e, d)


def hires_per_department(spark: SparkSession, folder: str) -> DataFrame:
    e, d, _ = _hist(spark, folder)
    return R.hires_per_department(e, d)


def mean_department_hires(spark: SparkSession, folder: str, year: int = 2021) -> DataFrame:
    e, _, _ = _hist(spark, folder)
    return R.mean_department_hires(e, year)


def hires_by_month(spark: SparkSession, folder: str, year: int = 2021) -> DataFrame:
    e, d, _ = _hist(spark, folder)
    return R.hires_by_month(e, d, year)


def hire_rollup_department_job(spark: SparkSession, folder: str, year: int = 2021) -> DataFrame:
    e, d, j = _hist(spark, folder)
    return R.hire_rollup_department_job(e, d, j, year)


def top_jobs_per_department(spark: SparkSession, folder: str, year: int = 2021, k: int = 3) -> DataFrame:
    e, d, j = _hist(spark, folder)
    return R.top_jobs_per_department(e, d, j, year, k)


def department_hire_share(spark: SparkSession, folder: str, year: int = 2021) -> DataFrame:
    e, d, _ = _hist(spark, folder)
    return R.department_hire_share(e, d, year)


def yearly_hire_growth(spark: SparkSession, folder: str) -> DataFrame:
    e, _, _ = _hist(spark, folder)
    return R.yearly_hire_growth(e)


def cumulative_hires_by_month(spark: SparkSession, folder: str) -> DataFrame:
    e, _, _ = _hist(spark, folder)
    return R.cumulative_hires_by_month(e)


def quarter_over_quarter_change(spark: SparkSession, folder: str, year: int = 2021) -> DataFrame:
    e, d, j = _hist(spark, folder)
    return R.quarter_over_quarter_change(e, d, j, year)


def hires_by_year_pivot(spark: SparkSession, folder: str) -> DataFrame:
    e, d, _ = _hist(spark, folder)
    return R.hires_by_year_pivot(e, d)


def department_job_coverage(spark: SparkSession, folder: str) -> DataFrame:
    e, _, j = _hist(spark, folder)
    return R.department_job_coverage(e, j)


def unassigned_hires(spark: SparkSession, folder: str) -> DataFrame:
    e, _, _ = _hist(spark, folder)
    return R.unassigned_hires(e)


def orphan_summary(spark: SparkSession, folder: str) -> DataFrame:
    e, d, j = _hist(spark, folder)
    return R.orphan_summary(e, d, j)


def shared_name_ids(spark: SparkSession, folder: str) -> DataFrame:
    _, d, j = _hist(spark, folder)
    return R.shared_name_ids(d, j)


def approx_distinct_names_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_distinct_names_by_department(read_table(spark, folder, "hire_hist"))


def approx_hire_date_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_hire_date_quantiles(read_table(spark, folder, "hire_hist"))


def approx_top_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_top_jobs(read_table(spark, folder, "hire_hist"))


def stratified_hire_sample(spark: SparkSession, folder: str, fraction: float = 0.01) -> DataFrame:
    return P.stratified_hire_sample(read_table(spark, folder, "hire_hist"), fraction)


def possible_duplicate_people(spark: SparkSession, folder: str) -> DataFrame:
    return P.possible_duplicate_people(read_table(spark, folder, "hire_hist"))
