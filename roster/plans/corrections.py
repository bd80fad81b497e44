"""Corrections of the stored tables: taking back a caller's writes, and giving each name and each person one id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roster.operators.keys import latest_per_key
from roster.plans import loads as L
from roster.plans.moments import CALL_ORDER, logged_writes
from roster.plans.profiles import possible_duplicate_people
from roster.session import stored
from roster.sources.store import TableStore
from roster.specs import DIMENSIONS, EMPLOYEE, TableSpec

MERGED_EMPLOYEES = "merged_employees"
MERGED_SCHEMA = "employee_id BIGINT, name STRING, datetime STRING, department_id BIGINT, job_id BIGINT, merged_into BIGINT, merge INT"


def _without(store: TableStore, spec: TableSpec, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A table as if ``calls`` had written nothing, and the present rows of keys that only they wrote."""
    writes, current = logged_writes(store, spec), store.read(spec.name, L.SCHEMAS[spec.name])
    keys = stored(writes.join(calls, [*CALL_ORDER], "left_semi").select(spec.key).distinct(), "retracted-keys")
    others = writes.join(calls, [*CALL_ORDER], "left_anti")
    # the full load's rows have no call, and so are the oldest
    others = others.unionByName(store.read(L.BASE_TABLES[spec.name], L.SCHEMAS[spec.name]), allowMissingColumns=True)
    others = others.join(keys, spec.key, "left_semi")
    restored = stored(latest_per_key(others, spec.key, F.struct(*CALL_ORDER), list(spec.value_columns)), "restored-rows")
    removed = current.join(keys, spec.key, "left_semi").join(restored, spec.key, "left_anti")
    return current.join(keys, spec.key, "left_anti").unionByName(restored.select(current.columns)), removed


def retract_calls(store: TableStore, calls: DataFrame) -> None:
    """Take back what ``calls`` (``request_id, requested_at``) wrote to the stored tables.

    Each key they wrote gets the values of the last other call, or else of the
    full load; without either it goes. A department or job that an employee
    still refers to stays with its present name. Other calls are not judged
    anew.
    """
    employee, _ = _without(store, EMPLOYEE, calls)
    employee = stored(employee, "employees-left")
    replace = {EMPLOYEE.name: store.stage_whole(EMPLOYEE.name, employee, EMPLOYEE.key, employee.count())}
    for spec in DIMENSIONS:
        table, removed = _without(store, spec, calls)
        needed = removed.join(employee.select(spec.key).distinct(), spec.key, "left_semi")
        replace[spec.name] = store.stage(spec.name, table.unionByName(needed))
    store.publish(replace=replace, meta=store.meta)


def consolidate_dimensions(store: TableStore) -> None:
    """Keep the smallest id of each department and job name, and point employees to it.

    Names compare exactly. The table ``consolidated_ids`` (``target, old_id,
    id``) translates the ids that were dropped. Employees stay in their buckets;
    those without such an id are not written.
    """
    replace, dropped = {}, []
    for spec in DIMENSIONS:
        table, name = store.read(spec.name), spec.value_columns[0]
        kept = F.min(spec.key).over(Window.partitionBy(name))
        ids = stored(table.select(F.col(spec.key).alias("old_id"), kept.alias("id")).filter("old_id <> id"), "dropped-ids")
        replace[spec.name] = store.stage(spec.name, table.join(ids, F.col(spec.key) == F.col("old_id"), "left_anti"))
        dropped.append((spec, ids))

    def point(employee: DataFrame) -> DataFrame:
        changed, columns = F.lit(False), employee.columns
        for spec, ids in dropped:
            new = f"_new_{spec.key}"
            employee = employee.join(ids.select(F.col("old_id").alias(spec.key), F.col("id").alias(new)), spec.key, "left")
            changed |= F.col(new).isNotNull()
        employee = employee.withColumn("_changed", changed)
        return employee.withColumns({s.key: F.coalesce(f"_new_{s.key}", s.key) for s in DIMENSIONS}).select(*columns, "_changed")

    maps = [ids.select(F.lit(spec.name).alias("target"), "old_id", "id") for spec, ids in dropped]
    replace[EMPLOYEE.name] = store.stage_change(EMPLOYEE.name, point, EMPLOYEE.key)
    replace["consolidated_ids"] = store.stage("consolidated_ids", reduce(DataFrame.unionByName, maps))
    store.publish(replace=replace, meta=store.meta)


def merge_duplicates(store: TableStore) -> None:
    """Make each group of records that probably belong to one person a single employee.

    The smallest id stays, with all values of the member that a call wrote
    last; members that no call wrote are the oldest, and of equals the smallest
    id counts. The table ``merged_employees`` keeps every row of a group as it
    was, that of the smallest id included, with the id it is ``merged_into``
    and the number of the ``merge``. Without duplicates nothing is written.
    """
    employee, key = store.read(EMPLOYEE.name), EMPLOYEE.key
    groups = possible_duplicate_people(employee).select(key, F.col("group_id").alias("merged_into"))
    groups = stored(groups, "duplicate-employees")
    if groups.isEmpty():
        return
    written = logged_writes(store, EMPLOYEE).join(groups, key, "left_semi").groupBy(key).agg(F.max(F.struct(*CALL_ORDER)).alias("_written"))
    members = stored(employee.join(groups, key).join(written, key, "left"), "merged-rows")
    # no write is NULL, which sorts before any call
    people = latest_per_key(members, "merged_into", F.struct("_written", -F.col(key)), list(EMPLOYEE.value_columns))
    merged = employee.join(groups, key, "left_anti").unionByName(people.withColumnRenamed("merged_into", key))
    log = members.select(*EMPLOYEE.columns, "merged_into", F.lit(store.seq + 1).alias("merge"))
    store.publish(
        replace={EMPLOYEE.name: store.stage_whole(EMPLOYEE.name, merged, key, employee.count())},
        append={MERGED_EMPLOYEES: store.stage(MERGED_EMPLOYEES, log)},
        meta=store.meta,
    )


def undo_merge(store: TableStore, employee_id: int) -> None:
    """Bring back the rows that were last merged into ``employee_id``, as they were then; without any, change nothing."""
    log = store.read(MERGED_EMPLOYEES, MERGED_SCHEMA).filter(F.col("merged_into") == employee_id)
    if (merge := log.agg(F.max("merge")).first()[0]) is None:
        return
    rows = log.filter(F.col("merge") == merge).select(*EMPLOYEE.columns)
    store.publish(
        replace={EMPLOYEE.name: store.stage_upsert(EMPLOYEE.name, rows, EMPLOYEE.key)},
        narrow={MERGED_EMPLOYEES: f"merged_into <> {int(employee_id)} OR merge <> {merge}"},
        meta=store.meta,
    )
