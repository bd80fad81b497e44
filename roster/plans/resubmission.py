"""Loading the sound lines of files that were rejected for other lines' faults.

A file is rejected as a whole, so its sound lines never reach the tables. Here
they do, each as if written at its file's last call: a value that a later call
wrote stays. Nothing is remembered between runs. The lines are judged anew each
time, so a run after further calls also loads lines whose department or job has
been added since, and a run after no calls changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster.operators.keys import flag_membership, latest_per_key, upsert
from roster.plans.after_loads import rejected_files
from roster.plans.moments import CALL_ORDER, logged_writes
from roster.session import stored
from roster.sources.store import TableStore
from roster.specs import DIMENSIONS, EMPLOYEE, TableSpec

_WRITE_ORDER = (*CALL_ORDER, "file_id")


def _fits() -> Column:
    """Does a parsed line break no check that can be made without the stored tables?"""
    broken = F.col("shape_bad") | F.col("id_bad") | F.col("key").isNull() | F.col("required_null") | F.col("too_long")
    return ~(broken | (F.col("key_rows") > 1))


def _newest(store: TableStore, lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key of ``lines`` the line that stands, if no call has written the key since."""
    lines = lines.select(F.col("key").alias(spec.key), *spec.value_columns, *_WRITE_ORDER, F.lit(True).alias("_resubmitted"))
    writes = logged_writes(store, spec).join(lines.select(spec.key).distinct(), spec.key, "left_semi")
    every = lines.unionByName(writes.withColumn("_resubmitted", F.lit(False)))
    latest = latest_per_key(every, spec.key, F.struct(*_WRITE_ORDER), [*spec.value_columns, "_resubmitted"])
    return latest.filter("_resubmitted").drop("_resubmitted")


def resubmit(store: TableStore, upload_rows: DataFrame) -> None:
    """Apply the sound lines of rejected files; the others make up the ``quarantine`` table from then on.

    Departments and jobs go first, so an employee line may refer to one that is
    only now added. All three tables and the quarantine are published at once.
    """
    lines = upload_rows.join(rejected_files(store), "file_id").withColumn("fits", _fits())
    lines, replace, tables = stored(lines, "rejected-lines"), {}, {}
    for spec in DIMENSIONS:
        fit = lines.filter(F.col("fits") & (F.col("target") == spec.name)).withColumnRenamed("name", spec.value_columns[0])
        table = upsert(store.read(spec.name), _newest(store, fit, spec), spec.key)
        replace[spec.name] = store.stage(spec.name, table)
        tables[spec.name] = store.read_staged(replace[spec.name])
    for fk in EMPLOYEE.foreign_keys:
        lines = flag_membership(lines, fk.column, tables[fk.parent], f"_has_{fk.column}")
        lines = lines.withColumn("fits", F.col("fits") & (F.col(fk.column).isNull() | F.col(f"_has_{fk.column}")))
    lines = stored(lines, "judged-lines")
    employees = lines.filter(F.col("fits") & (F.col("target") == EMPLOYEE.name))
    replace[EMPLOYEE.name] = store.stage_upsert(EMPLOYEE.name, _newest(store, employees, EMPLOYEE), EMPLOYEE.key)
    left = lines.filter(~F.col("fits")).select("file_id", "line_no", "target", "raw", "status", F.lit(False).alias("line_ok"))
    replace["quarantine"] = store.stage("quarantine", left)
    store.publish(replace=replace, meta=store.meta)
