"""Live tables kept current by a streaming load, updated from each batch's changes.

Instead of re-reading the whole employee table after every micro-batch, the
live reports keep id-level counts: rows per ``(department_id, job_id,
in_year, quarter)``. A batch changes them only through the keys it wrote:
each write counts +1 for its row and -1 for the key's row before it, so an update
costs a lookup of the written keys and a merge into a table whose size is
bounded by departments x jobs x quarters. The name-level reports are then a
join of those counts with the (small) current dimension tables.

Headcount changes are tracked the same way: a batch's writes, in call order,
give each department's net move per call, and ``last_change`` advances to
the latest call with a non-zero net move.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roster.functions.text import month_number, quarter_of_month, year_prefix
from roster.plans import loads as L
from roster.plans import after_loads as A
from roster.plans.reports import QUARTERS
from roster.session import stored
from roster.sources.store import TableStore

COUNTS = "live_id_counts"
COUNTS_SCHEMA = "department_id BIGINT, job_id BIGINT, in_year BOOLEAN, quarter INT, n BIGINT"
LAST_CHANGE = "live_last_change"
LAST_CHANGE_SCHEMA = "department_id BIGINT, last_change TIMESTAMP_NTZ"
_GROUP = ["department_id", "job_id", "in_year", "quarter"]


@dataclass
class BatchChange:
    """What one applied batch did to the employee table.

    ``before``: all employees before the batch; ``writes``: the batch's accepted
    employee writes with their call; ``first``: no call was applied before it.
    """

    before: DataFrame
    writes: DataFrame
    first: bool


def _grouped(employee: DataFrame, *others: str, year: int = 2021) -> DataFrame:
    in_year = F.coalesce(year_prefix(F.col("datetime"), year), F.lit(False))
    quarter = F.when(in_year, quarter_of_month(month_number(F.col("datetime"))))
    return employee.select(*others, "department_id", "job_id", in_year.alias("in_year"), quarter.alias("quarter"))


def id_counts(employee: DataFrame) -> DataFrame:
    return _grouped(employee).groupBy(*_GROUP).agg(F.count("*").alias("n"))


def _merge_counts(counts: DataFrame, delta: DataFrame) -> DataFrame:
    # grouping keys hold NULLs, so the merge is a union and a group-by
    return (
        counts.unionByName(delta).groupBy(*_GROUP).agg(F.sum("n").cast("bigint").alias("n"))
        .filter(F.col("n") != 0)
    )


def _moves(change: BatchChange) -> DataFrame:
    """Employees that each call of the batch moved into each group (``n``; negative: out of it)."""
    call = ["requested_at", "request_id"]
    # grouped first: a group is shorter than the values it comes from
    before = _grouped(change.before, "employee_id").join(change.writes.select("employee_id").distinct(), "employee_id", "left_semi")
    start = before.withColumns({
        "requested_at": F.lit(None).cast("timestamp_ntz"), "request_id": F.lit(None).cast("bigint"),
    })
    seq = start.unionByName(_grouped(change.writes, "employee_id", *call))
    w = Window.partitionBy("employee_id").orderBy(*[F.col(c).asc_nulls_first() for c in call])
    steps = seq.withColumn("now", F.struct(*_GROUP)).withColumn("prev", F.lag("now").over(w))
    steps = steps.filter(F.col("requested_at").isNotNull())
    each = F.array(F.struct(F.lit(1).alias("n"), F.col("now").alias("at")), F.struct(F.lit(-1).alias("n"), F.col("prev").alias("at")))
    moves = steps.select(*call, F.inline(each)).filter(F.col("at").isNotNull()).select(*call, "at.*", "n")
    return moves.groupBy(*call, *_GROUP).agg(F.sum("n").alias("n")).filter("n <> 0")


def refresh(store: TableStore, change: BatchChange | None) -> dict[str, DataFrame]:
    """New versions of the live tables after a batch (``None``: recompute in full)."""
    if change is None or not (store.has(COUNTS) or change.first):
        counts = id_counts(L.current_employee(store))
        last = A.department_headcount(store).select("department_id", "last_change").filter(
            F.col("last_change").isNotNull()
        )
    else:
        moves = stored(_moves(change), "live-moves")
        counted = id_counts(change.before) if change.first else store.read(COUNTS, COUNTS_SCHEMA)
        counts = _merge_counts(counted, moves.select(*_GROUP, "n"))
        net = moves.groupBy("department_id", "requested_at", "request_id").agg(F.sum("n").alias("net")).filter("net <> 0")
        changed = net.groupBy("department_id").agg(F.max("requested_at").alias("last_change"))
        last = (
            store.read(LAST_CHANGE, LAST_CHANGE_SCHEMA).unionByName(changed)
            .groupBy("department_id").agg(F.max("last_change").alias("last_change"))
        )
    return {COUNTS: counts, LAST_CHANGE: last}


def hires_by_quarter_live(store: TableStore) -> DataFrame:
    """The quarterly 2021 report from the live counts and the current names."""
    counts = store.read(COUNTS, COUNTS_SCHEMA).filter(F.col("in_year"))
    by_id = counts.groupBy("department_id", "job_id").agg(
        *[F.sum(F.when(F.col("quarter") == i + 1, F.col("n")).otherwise(0)).cast("bigint").alias(q)
          for i, q in enumerate(QUARTERS)]
    )
    d = store.read("department", L.DEPARTMENT_SCHEMA)
    j = store.read("job", L.JOB_SCHEMA)
    named = by_id.join(d, "department_id", "left").join(j, "job_id", "left")
    return named.groupBy("department", "job").agg(*[F.sum(q).cast("bigint").alias(q) for q in QUARTERS])


def departments_above_mean_live(store: TableStore) -> DataFrame:
    """Departments above the 2021 mean, from the live counts."""
    counts = store.read(COUNTS, COUNTS_SCHEMA)
    per_dept = counts.groupBy("department_id").agg(
        F.sum("n").cast("bigint").alias("hired"),
        F.sum(F.when(F.col("in_year"), F.col("n")).otherwise(0)).alias("in_year"),
    )
    mean = per_dept.filter(F.col("department_id").isNotNull() & (F.col("in_year") > 0)).agg(
        F.avg("in_year")
    ).scalar()
    d = store.read("department", L.DEPARTMENT_SCHEMA)
    return per_dept.filter(F.col("hired") > mean).join(d, "department_id", "left").select(
        "department_id", "department", "hired"
    )


def department_headcount_live(store: TableStore) -> DataFrame:
    """Stored employees per department with the last call that changed the count."""
    counts = store.read(COUNTS, COUNTS_SCHEMA).groupBy("department_id").agg(
        F.sum("n").cast("bigint").alias("employees")
    ).filter(F.col("employees") > 0)
    last = store.read(LAST_CHANGE, LAST_CHANGE_SCHEMA).withColumnRenamed("department_id", "_d")
    joined = counts.join(last, counts["department_id"].eqNullSafe(F.col("_d")), "left")
    return joined.select("department_id", "employees", "last_change")
