"""Runnable audits of the load log of one data folder: ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roster.plans import uploads as U
from roster.sources.tables import Inputs


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return U.csv_scan(Inputs.read(spark, folder))


def csv_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    return U.csv_scan_typed(Inputs.read(spark, folder))


def source_preflight(spark: SparkSession, folder: str) -> DataFrame:
    return U.source_preflight(Inputs.read(spark, folder))


def file_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    return U.file_format_audit(Inputs.read(spark, folder))


def schema_check(spark: SparkSession, folder: str) -> DataFrame:
    return U.schema_check(Inputs.read(spark, folder))


def pk_violations(spark: SparkSession, folder: str) -> DataFrame:
    return U.pk_violations(Inputs.read(spark, folder))


def required_violations(spark: SparkSession, folder: str) -> DataFrame:
    return U.required_violations(Inputs.read(spark, folder))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    return U.domain_violations(Inputs.read(spark, folder))


def conflicting_upload_keys(spark: SparkSession, folder: str) -> DataFrame:
    return U.conflicting_upload_keys(Inputs.read(spark, folder))


def duplicate_upload_rows(spark: SparkSession, folder: str) -> DataFrame:
    return U.duplicate_upload_rows(Inputs.read(spark, folder))


def upsert_classify(spark: SparkSession, folder: str) -> DataFrame:
    return U.upsert_classify(Inputs.read(spark, folder))


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    return U.late_files(Inputs.read(spark, folder))


def request_retry_audit(spark: SparkSession, folder: str) -> DataFrame:
    return U.request_retry_audit(Inputs.read(spark, folder))


def caller_activity(spark: SparkSession, folder: str) -> DataFrame:
    return U.caller_activity(Inputs.read(spark, folder))


def upload_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return U.upload_volume_by_day(Inputs.read(spark, folder))


def employee_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    return U.employee_latest_state(Inputs.read(spark, folder))


def date_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return U.date_quality_profile(Inputs.read(spark, folder))


def hire_datetime_parse(spark: SparkSession, folder: str) -> DataFrame:
    return U.hire_datetime_parse(Inputs.read(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return U.column_profile(Inputs.read(spark, folder))
