"""Runnable loads and post-load questions over one data folder: ``(spark, folder)``.

The loads write their stored tables below the session's checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at shared storage. A
completed full-plus-incremental load of a folder is remembered for the rest
of the application while the folder's files stay the same, so several
questions reuse one set of stored tables;
stored tables are never changed in place, so reuse is safe.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.plans import after_loads as A
from roster.plans import loads as L
from roster.plans import moments as M
from roster.plans import reports as R
from roster.plans.corrections import consolidate_dimensions as consolidate
from roster.plans.corrections import merge_duplicates, retract_calls
from roster.plans.origins import erased_values, row_origins
from roster.plans.resubmission import resubmit
from roster.plans.wide import anonymous_employees, wide_employees, write_by_year
from roster.session import apply_recommended_conf, new_work_dir
from roster.sources.store import TableStore
from roster.sources.tables import Inputs, resumable_dir, tables_version


@dataclass
class LoadRun:
    inputs: Inputs
    store: TableStore

    @property
    def upload_rows(self) -> DataFrame:
        if self.store.has("upload_rows"):
            return self.store.read("upload_rows")
        return L.parse_upload_rows(self.inputs.upload_line, self.inputs.upload_file)


_DONE: dict[tuple, str] = {}


def run_loads(spark: SparkSession, folder: str) -> LoadRun:
    """Full load of the historical export, then every logged call."""
    apply_recommended_conf(spark)
    inputs = Inputs.read(spark, folder)
    memo = (spark.sparkContext.applicationId, tables_version(spark, folder))
    if memo in _DONE:
        return LoadRun(inputs, TableStore(spark, _DONE[memo]))
    store = TableStore(spark, f"{new_work_dir(spark, 'loads')}/store")
    L.full_load(spark, inputs, store)
    L.incremental_load(spark, inputs, store)
    _DONE[memo] = store.root
    return LoadRun(inputs, store)


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    apply_recommended_conf(spark)
    store = TableStore(spark, f"{new_work_dir(spark, 'full-load')}/store")
    L.full_load(spark, Inputs.read(spark, folder), store)
    return store.read("employee", L.EMPLOYEE_SCHEMA)


def full_load_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    apply_recommended_conf(spark)
    store = TableStore(spark, f"{new_work_dir(spark, 'full-load')}/store")
    L.full_load(spark, Inputs.read(spark, folder), store, all_or_nothing=True)
    return store.read("employee", L.EMPLOYEE_SCHEMA)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    return run_loads(spark, folder).store.read("employee")


def incremental_load_resume(spark: SparkSession, folder: str) -> DataFrame:
    """The incremental load published year by year.

    The store's folder is named by the input files, so that a run started
    again finds what was published and goes on after the last year.
    """
    apply_recommended_conf(spark)
    inputs = Inputs.read(spark, folder)
    store = TableStore(spark, f"{resumable_dir(spark, folder, 'resumable-load')}/store")
    if not store.has("employee"):
        L.full_load(spark, inputs, store)
    return L.incremental_load(spark, inputs, store, chunk_by="year")


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    return run_loads(spark, folder).store.read("load_report", L.LOAD_REPORT_SCHEMA)


def hires_by_quarter_after_loads(spark: SparkSession, folder: str) -> DataFrame:
    s = run_loads(spark, folder).store
    return R.hires_by_quarter(s.read("employee"), s.read("department"), s.read("job"), 2021)


def departments_above_mean_after_loads(spark: SparkSession, folder: str) -> DataFrame:
    s = run_loads(spark, folder).store
    return R.departments_above_mean(s.read("employee"), s.read("department"), 2021, count_scope="all")


def employee_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return A.employee_change_history(run_loads(spark, folder).store)


def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    return A.dimension_history(run_loads(spark, folder).store)


def department_name_at_hire(spark: SparkSession, folder: str) -> DataFrame:
    return A.department_name_at_hire(run_loads(spark, folder).store)


def headcount_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return A.headcount_as_of(run_loads(spark, folder).store)


def migration_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return A.migration_reconciliation(run_loads(spark, folder).store)


def upsert_batches(spark: SparkSession, folder: str) -> DataFrame:
    run = run_loads(spark, folder)
    return A.upsert_batches(run.store, run.upload_rows)


def fk_violations(spark: SparkSession, folder: str) -> DataFrame:
    run = run_loads(spark, folder)
    return A.fk_violations(run.store, run.upload_rows)


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of rejected files, also written to the store's ``quarantine`` table."""
    return A.derived(run_loads(spark, folder).store, "quarantine", A.quarantine_rows)


def late_hire_rows(spark: SparkSession, folder: str) -> DataFrame:
    return A.late_hire_rows(run_loads(spark, folder).store)


def employee_export(spark: SparkSession, folder: str) -> DataFrame:
    run = run_loads(spark, folder)
    path = f"{new_work_dir(spark, 'employee-export')}/employee"
    A.export_employees(run.store.read("employee"), path)
    return A.read_exported_employees(spark, path)


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    apply_recommended_conf(spark)
    inputs = Inputs.read(spark, folder)
    report = R.hires_by_quarter(inputs.hire_hist, inputs.dept_hist, inputs.job_hist, 2021)
    path = f"{new_work_dir(spark, 'report-export')}/hires_by_quarter"
    A.export_report(report, path)
    return A.read_report(spark, path, "department STRING, job STRING, q1 BIGINT, q2 BIGINT, q3 BIGINT, q4 BIGINT")


def full_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored table after the full load: status, rows read and stored."""
    return run_loads(spark, folder).store.read("full_load_report", L.FULL_REPORT_SCHEMA)


def full_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of historical tables the full load rejected, with the checks each breaks."""
    return run_loads(spark, folder).store.read(
        "full_load_rejects", "table_name STRING, key BIGINT, reasons ARRAY<STRING>, row STRING"
    )


def load_calls_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per call: how many of its files were loaded, missing, empty or rejected."""
    return A.calls_by_status(run_loads(spark, folder).store)


def rename_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Stored employees whose department or job name changed after they were written."""
    return A.rename_impact(run_loads(spark, folder).store)


def file_rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload file, rows breaking each check (all checks, not only the first)."""
    run = run_loads(spark, folder)
    return A.file_rejection_reasons(run.store, run.upload_rows)


def employee_change_feed(spark: SparkSession, folder: str, since: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Employees added or changed since a moment, for a copy of the table to catch up.

    The changes of all three tables are written side by side; a copy needs the
    new departments and jobs too.
    """
    path = new_work_dir(spark, "change-feed")
    M.publish_changes(run_loads(spark, folder).store, path, since)
    return spark.read.parquet(f"{path}/employee")


def report_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Where the quarterly hires of 2021 differ from the report issued at the year's end."""
    return M.report_restatement(run_loads(spark, folder).store, 2021, dt.datetime(2022, 1, 1))


def resubmit_quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """All employees once the sound lines of rejected files are loaded."""
    run = run_loads(spark, folder)
    store = _own_store(run, "resubmission")
    resubmit(store, run.upload_rows)
    return store.read("employee")


def retract_caller(spark: SparkSession, folder: str, caller: str = "etl-nightly") -> DataFrame:
    """All employees once everything that one caller's calls wrote is taken back."""
    run = run_loads(spark, folder)
    store = _own_store(run, "retraction")
    retract_calls(store, L.distinct_calls(run.inputs.load_request.filter(F.col("requested_by") == caller)))
    return store.read("employee")


def consolidate_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """All employees once departments and jobs of equal names have one id each."""
    store = _own_store(run_loads(spark, folder), "consolidation")
    consolidate(store)
    return store.read("employee")


def merge_duplicate_employees(spark: SparkSession, folder: str) -> DataFrame:
    """All employees once records that probably belong to one person are merged."""
    store = _own_store(run_loads(spark, folder), "merge")
    merge_duplicates(store)
    return store.read("employee")


def stored_row_origin(spark: SparkSession, folder: str) -> DataFrame:
    """The upload line and call behind each row of the stored tables."""
    run = run_loads(spark, folder)
    return row_origins(run.store, run.upload_rows)


def erased_employee_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values that uploads with blank fields took from employees."""
    return erased_values(run_loads(spark, folder).store)


def _own_store(run: LoadRun, label: str) -> TableStore:
    """A store to correct, which shares the files of the load it starts from and leaves that load as it is."""
    return run.store.fork(f"{new_work_dir(run.store.spark, label)}/store")


def employee_wide(spark: SparkSession, folder: str) -> DataFrame:
    """All employees with names, hire year and quarter, from the published table that is split by year."""
    wide = _wide(spark, folder)
    path = f"{new_work_dir(spark, 'employee-wide')}/employee_wide"
    write_by_year(wide, path)
    return spark.read.schema(wide.schema).parquet(path).select(wide.columns)


def employee_anonymous_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The employees without names or ids, as a table of its own in which every row occurs at least ten times."""
    path = f"{new_work_dir(spark, 'anonymous-copy')}/employees"
    anonymous_employees(_wide(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    store = run_loads(spark, folder).store
    return wide_employees(store.read("employee"), store.read("department"), store.read("job"))
