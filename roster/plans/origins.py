"""Where the stored values come from, and which of them uploads have erased."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roster.plans import loads as L
from roster.plans.moments import CALL_ORDER, logged_writes
from roster.sources.store import TableStore
from roster.specs import EMPLOYEE, SPECS


def row_origins(store: TableStore, upload_rows: DataFrame) -> DataFrame:
    """The upload line and call that last wrote each row of the three stored tables.

    ``file_id, line_no, request_id, requested_at`` are NULL for a row that no
    call wrote: it comes from the full load.
    """
    found = []
    for name, spec in SPECS.items():
        last = F.max_by(F.struct("file_id", *CALL_ORDER), F.struct(*CALL_ORDER))
        written = logged_writes(store, spec).groupBy(F.col(spec.key).alias("id")).agg(last.alias("last")).select("id", "last.*")
        # an accepted file has a key once
        lines = upload_rows.filter(F.col("target") == name).select("file_id", F.col("key").alias("id"), "line_no")
        rows = L.LoadState.read(store).table(name).select(F.lit(name).alias("table_name"), F.col(spec.key).alias("id"))
        found.append(rows.join(written.join(lines, ["file_id", "id"]), "id", "left"))
    return reduce(DataFrame.unionByName, found).select("table_name", "id", "file_id", "line_no", "request_id", "requested_at")


def erased_values(store: TableStore) -> DataFrame:
    """Employee values that are NULL now but were not before, with the last value and the file that erased it."""
    writes = logged_writes(store, EMPLOYEE)
    start = store.read(L.BASE_TABLES["employee"], L.EMPLOYEE_SCHEMA).join(writes.select("employee_id").distinct(), "employee_id", "left_semi")
    every = writes.unionByName(start, allowMissingColumns=True)  # the full load's rows have no call, and so come first
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in EMPLOYEE.value_columns])
    every = every.select("employee_id", *CALL_ORDER, "file_id", F.inline(columns))
    of_column = Window.partitionBy("employee_id", "column_name")
    held = F.when(F.col("value").isNotNull(), F.struct(*CALL_ORDER, "value"))
    every = every.withColumn("held", F.max(held).over(of_column))
    later = F.struct(*CALL_ORDER) > F.struct("held.requested_at", "held.request_id")
    return every.filter(F.col("held").isNotNull() & later).groupBy("employee_id", "column_name").agg(
        F.any_value("held.value").alias("last_value"), F.min("requested_at").alias("erased_at"),
        F.min_by("file_id", F.struct(*CALL_ORDER)).alias("file_id"),
    )
