"""The stored tables as they stood at a moment, and what changed between two moments.

The loads log every accepted write with its call. A table at a moment is the
full load's table with the latest write of each key before that moment, so
nothing has to be kept for each moment. ``None`` stands for now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster.operators.keys import latest_per_key, upsert
from roster.plans import loads as L
from roster.plans import reports as R
from roster.sources.store import TableStore
from roster.specs import SPECS, TableSpec

CALL_ORDER = ("requested_at", "request_id")


def _instant(moment: dt.datetime) -> Column:
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def logged_writes(store: TableStore, spec: TableSpec) -> DataFrame:
    """The accepted writes of one table in its own columns, with ``requested_at``, ``request_id``, ``file_id``."""
    call = [*CALL_ORDER, "file_id"]
    if spec.name == "employee":
        return store.read("employee_writes", L.EMPLOYEE_WRITES_SCHEMA).select(*spec.columns, *call)
    writes = store.read("dimension_writes", L.DIMENSION_WRITES_SCHEMA).filter(F.col("target") == spec.name)
    return writes.select(F.col("id").alias(spec.key), F.col("name").alias(spec.value_columns[0]), *call)


def _latest(writes: DataFrame, spec: TableSpec) -> DataFrame:
    return latest_per_key(writes, spec.key, F.struct(*CALL_ORDER), list(spec.value_columns))


def table_at(store: TableStore, name: str, moment: dt.datetime | None = None) -> DataFrame:
    """A stored table after every call made before ``moment``."""
    spec = SPECS[name]
    if moment is None:
        return L.LoadState.read(store).table(name)
    writes = logged_writes(store, spec).filter(F.col("requested_at") < _instant(moment))
    return upsert(store.read(L.BASE_TABLES[name], L.SCHEMAS[name]), _latest(writes, spec), spec.key)


def net_changes(store: TableStore, name: str, since: dt.datetime, until: dt.datetime | None = None) -> DataFrame:
    """Rows of a table that calls from ``since`` on and before ``until`` added or changed, as they were at ``until``.

    ``change`` is ``insert`` or ``update``. A key changed and changed back has
    no row. Only keys written in the span are looked up in the earlier writes
    and in the full load's table.
    """
    spec = SPECS[name]
    writes, start = logged_writes(store, spec), _instant(since)
    in_span = F.col("requested_at") >= start
    if until is not None:
        in_span &= F.col("requested_at") < _instant(until)
    after = _latest(writes.filter(in_span), spec)
    base = store.read(L.BASE_TABLES[name], L.SCHEMAS[name]).select(
        *spec.columns, F.lit(None).cast("timestamp_ntz").alias("requested_at"), F.lit(None).cast("bigint").alias("request_id")
    )
    earlier = base.unionByName(writes.filter(F.col("requested_at") < start).drop("file_id"))
    earlier = earlier.join(after.select(spec.key), spec.key, "left_semi")
    values = list(spec.value_columns)
    # NULL sorts first in a struct, so any write is later than the full load
    before = latest_per_key(earlier, spec.key, F.struct(*CALL_ORDER), values)
    before = before.select(spec.key, F.struct(*values).alias("_before"))
    joined = after.join(before, spec.key, "left")
    is_new = F.col("_before").isNull()
    return joined.filter(is_new | ~F.struct(*values).eqNullSafe(F.col("_before"))).select(
        spec.key, F.when(is_new, "insert").otherwise("update").alias("change"), *values
    )


def publish_changes(store: TableStore, folder: str, since: dt.datetime, until: dt.datetime | None = None) -> None:
    """Write the net changes of all three tables below ``folder``, for a copy of the tables to catch up from."""
    for name in L.STATE_TABLES:
        net_changes(store, name, since, until).write.parquet(f"{folder}/{name}")


def report_restatement(store: TableStore, year: int, issued: dt.datetime) -> DataFrame:
    """The quarterly hires report of ``year`` as issued at a moment and as it is now, where the two differ.

    Each report uses the names stored at its time: the hires of a renamed
    department leave its old name and come back under the new one.
    """
    sides = {"issued": issued, "now": None}
    found = None
    for side, moment in sides.items():
        tables = {name: table_at(store, name, moment) for name in L.STATE_TABLES}
        report = R.hires_by_quarter(tables["employee"], tables["department"], tables["job"], year)
        counts = [(F.col(q) if side == s else F.lit(0)).cast("bigint").alias(f"{q}_{s}") for s in sides for q in R.QUARTERS]
        report = report.select("department", "job", *counts)
        found = report if found is None else found.unionByName(report)
    # grouping rather than joining brings NULL names together
    names = [f"{q}_{s}" for s in sides for q in R.QUARTERS]
    both = found.groupBy("department", "job").agg(*[F.sum(n).alias(n) for n in names])
    differs = [F.col(f"{q}_issued") != F.col(f"{q}_now") for q in R.QUARTERS]
    return both.filter(differs[0] | differs[1] | differs[2] | differs[3])
