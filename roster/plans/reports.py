"""Hiring reports over the stored tables (or the historical export).

Each function takes DataFrames with the stored tables' columns:
``employee(employee_id, name, datetime, department_id, job_id)``,
``department(department_id, department)`` and ``job(job_id, job)``.

Plan shape: hire rows are filtered and pre-aggregated by id first (partial
aggregation on the map side, so a department holding a large share of rows
costs one partial row per task), and only the small per-id counts are joined
to the dimensions; Spark broadcasts a dimension when its measured size is
under the broadcast threshold and shuffles otherwise. Year selection is a
``startswith`` on the datetime text, which Parquet scans receive as a pushed
filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roster.functions.text import (
    calendar_month,
    month_number,
    quarter_of_month,
    year_of,
    year_prefix,
)

QUARTERS = ("q1", "q2", "q3", "q4")


def _names(department: DataFrame, job: DataFrame | None = None):
    d = department.select("department_id", "department")
    j = job.select("job_id", "job") if job is not None else None
    return d, j


def in_year(employee: DataFrame, year: int) -> DataFrame:
    """Rows whose datetime text starts with the four year digits."""
    return employee.filter(year_prefix(F.col("datetime"), year))


def _quarter_counts(month: Column) -> list[Column]:
    q = quarter_of_month(month)
    return [F.count_if(q == i + 1).alias(name) for i, name in enumerate(QUARTERS)]


def quarter_counts_by_id(employee: DataFrame, year: int = 2021) -> DataFrame:
    """Quarter counts per (department_id, job_id) of the year's rows."""
    return (
        in_year(employee, year)
        .groupBy("department_id", "job_id")
        .agg(*_quarter_counts(month_number(F.col("datetime"))))
    )


def hires_by_quarter(
    employee: DataFrame, department: DataFrame, job: DataFrame, year: int = 2021
) -> DataFrame:
    """Hires of ``year`` per department and job name in four quarter columns.

    Ids that share a name merge; a NULL or unknown id gives a NULL name, which
    is a group of its own. Months outside 1..12 count in no quarter, but the
    pair still appears. Sorted by department then job, NULL last, by code
    point (Spark orders strings by UTF-8 bytes, which is code-point order).
    """
    counts = _quarter_counts_by_name(employee, department, job, year)
    return counts.orderBy(F.col("department").asc_nulls_last(), F.col("job").asc_nulls_last())


def _quarter_counts_by_name(employee: DataFrame, department: DataFrame, job: DataFrame, year: int) -> DataFrame:
    d, j = _names(department, job)
    named = quarter_counts_by_id(employee, year).join(d, "department_id", "left").join(j, "job_id", "left")
    return named.groupBy("department", "job").agg(*[F.sum(q).cast("bigint").alias(q) for q in QUARTERS])


def hires_by_quarter_by_id(employee: DataFrame, year: int = 2021) -> DataFrame:
    """Quarter counts per department and job id, ids sharing a name kept apart."""
    return quarter_counts_by_id(employee, year)


def hires_by_quarter_all_years(
    employee: DataFrame, department: DataFrame, job: DataFrame
) -> DataFrame:
    """The quarterly report for every year present, with the year as a column."""
    d, j = _names(department, job)
    year = year_of(F.col("datetime"))
    by_id = (
        employee.withColumn("year", year)
        .filter(F.col("year").isNotNull())
        .groupBy("year", "department_id", "job_id")
        .agg(*_quarter_counts(month_number(F.col("datetime"))))
    )
    named = by_id.join(d, "department_id", "left").join(j, "job_id", "left")
    return (
        named.groupBy("year", "department", "job")
        .agg(*[F.sum(q).cast("bigint").alias(q) for q in QUARTERS])
        .orderBy("year", F.col("department").asc_nulls_last(), F.col("job").asc_nulls_last())
    )


def quarter_over_quarter_change(
    employee: DataFrame, department: DataFrame, job: DataFrame, year: int = 2021
) -> DataFrame:
    """Each (department, job) pair per quarter, with the change from the previous one."""
    report = _quarter_counts_by_name(employee, department, job, year)
    stacked = report.select(
        "department", "job",
        F.inline(F.array(*[
            F.struct(F.lit(i + 1).alias("quarter"), F.col(q).alias("hires"))
            for i, q in enumerate(QUARTERS)
        ])),
    )
    w = Window.partitionBy("department", "job").orderBy("quarter")
    return stacked.withColumn("change", F.col("hires") - F.lag("hires").over(w))


def hire_rollup_department_job(
    employee: DataFrame, department: DataFrame, job: DataFrame, year: int = 2021
) -> DataFrame:
    """Year hires per (department, job) with department subtotals and a grand total."""
    d, j = _names(department, job)
    by_id = in_year(employee, year).groupBy("department_id", "job_id").agg(F.count("*").alias("n"))
    named = by_id.join(d, "department_id", "left").join(j, "job_id", "left")
    rolled = named.rollup("department", "job").agg(
        F.sum("n").cast("bigint").alias("hires"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "department", "job", "hires")


def hires_per_department(employee: DataFrame, department: DataFrame) -> DataFrame:
    """All-time hires per department id (NULL a group) with its name."""
    d, _ = _names(department)
    counts = employee.groupBy("department_id").agg(F.count("*").alias("hired"))
    return counts.join(d, "department_id", "left").select("department_id", "department", "hired")


def year_counts_per_department(employee: DataFrame, year: int) -> DataFrame:
    """Rows of the year per non-NULL department_id."""
    return (
        in_year(employee, year)
        .filter(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(F.count("*").alias("hires"))
    )


def mean_department_hires(employee: DataFrame, year: int = 2021) -> DataFrame:
    """One row: departments hiring in the year, their hires and the mean."""
    return year_counts_per_department(employee, year).agg(
        F.count("*").alias("departments"),
        F.coalesce(F.sum("hires"), F.lit(0)).cast("bigint").alias("hires"),
        F.avg("hires").alias("mean_hired"),
    )


def departments_above_mean(
    employee: DataFrame, department: DataFrame, year: int = 2021, count_scope: str = "all"
) -> DataFrame:
    """Departments whose hires exceed the year's mean hires per department.

    The mean is over non-NULL department ids with a hire in ``year``. With
    ``count_scope="all"`` a department's ``hired`` counts its rows of every
    year (NULL datetimes included); with ``"year"`` only the year's rows. The
    NULL department is a group; the comparison is strict; largest first,
    ties by id with NULL last. The mean enters as an uncorrelated scalar
    subquery, so no join or driver round trip is needed for it.
    """
    if count_scope not in ("all", "year"):
        raise ValueError("count_scope must be 'all' or 'year'")
    mean = year_counts_per_department(employee, year).agg(F.avg("hires")).scalar()
    rows = employee if count_scope == "all" else in_year(employee, year)
    counts = rows.groupBy("department_id").agg(F.count("*").alias("hired"))
    d, _ = _names(department)
    return (
        counts.filter(F.col("hired") > mean)
        .join(d, "department_id", "left")
        .select("department_id", "department", "hired")
        .orderBy(F.desc("hired"), F.col("department_id").asc_nulls_last())
    )


def departments_above_mean_by_year(employee: DataFrame, department: DataFrame) -> DataFrame:
    """For every year present, departments above that year's mean."""
    counts = (
        employee.withColumn("year", year_of(F.col("datetime")))
        .filter(F.col("year").isNotNull())
        .groupBy("year", "department_id")
        .agg(F.count("*").alias("hired"))
    )
    w = Window.partitionBy("year")
    with_mean = counts.withColumn(
        "mean_hired",
        F.avg(F.when(F.col("department_id").isNotNull(), F.col("hired"))).over(w),
    )
    d, _ = _names(department)
    return (
        with_mean.filter(F.col("hired") > F.col("mean_hired"))
        .join(d, "department_id", "left")
        .select("year", "department_id", "department", "hired", "mean_hired")
    )


def hires_by_month(employee: DataFrame, department: DataFrame, year: int = 2021) -> DataFrame:
    """Year hires per department and month text (NULL month for 00, 13, letters)."""
    d, _ = _names(department)
    counts = (
        in_year(employee, year)
        .groupBy("department_id", calendar_month(F.col("datetime")).alias("month"))
        .agg(F.count("*").alias("hires"))
    )
    return counts.join(d, "department_id", "left").select(
        "department_id", "department", "month", "hires"
    )


def _ranked(counts: DataFrame, partition: list[str], order_col: str) -> Column:
    w = Window.partitionBy(*partition).orderBy(F.desc(order_col))
    return F.rank().over(w).cast("int")


def top_jobs_per_department(
    employee: DataFrame, department: DataFrame, job: DataFrame, year: int = 2021, k: int = 3
) -> DataFrame:
    """Per department, jobs ranked by the year's hires; ranks 1..k, ties kept.

    The window runs over per-(department, job) counts, never over hire rows,
    so a large department is one partition of at most its number of jobs.
    """
    d, j = _names(department, job)
    counts = (
        in_year(employee, year)
        .filter(F.col("department_id").isNotNull() & F.col("job_id").isNotNull())
        .groupBy("department_id", "job_id")
        .agg(F.count("*").alias("hires"))
    )
    ranked = counts.withColumn("rank", _ranked(counts, ["department_id"], "hires")).filter(
        F.col("rank") <= k
    )
    return ranked.join(d, "department_id", "left").join(j, "job_id", "left").select(
        "department_id", "department", "job_id", "job", "hires", "rank"
    )


def department_hire_share(employee: DataFrame, department: DataFrame, year: int = 2021) -> DataFrame:
    """Each department's share of the year's hires and its rank."""
    d, _ = _names(department)
    counts = in_year(employee, year).groupBy("department_id").agg(F.count("*").alias("hires"))
    total = F.sum("hires").over(Window.partitionBy())
    # one row per department: the unpartitioned window sees at most a few
    # thousand rows, never hire rows
    ranked = counts.select(
        "department_id", "hires",
        (F.col("hires") / total).alias("share"),
        F.rank().over(Window.orderBy(F.desc("hires"))).cast("int").alias("rank"),
    )
    return ranked.join(d, "department_id", "left").select(
        "department_id", "department", "hires", "share", "rank"
    )


def yearly_hire_growth(employee: DataFrame) -> DataFrame:
    """Hires per department and year, gaps filled with 0, with year-on-year growth."""
    counts = (
        employee.withColumn("year", year_of(F.col("datetime")))
        .filter(F.col("year").isNotNull())
        .groupBy("department_id", "year")
        .agg(F.count("*").alias("hires"))
    )
    spans = counts.groupBy("department_id").agg(
        F.min("year").alias("first"), F.max("year").alias("last")
    )
    # every year of each department's span with 0 hires, merged with the real
    # counts by a group-by (which keeps the NULL department as a group)
    grid = spans.select(
        "department_id",
        F.explode(F.sequence("first", "last")).alias("year"),
        F.lit(0).cast("bigint").alias("hires"),
    )
    filled = (
        grid.unionByName(counts)
        .groupBy("department_id", "year")
        .agg(F.sum("hires").cast("bigint").alias("hires"))
    )
    w = Window.partitionBy("department_id").orderBy("year")
    prev = F.lag("hires").over(w)
    return filled.select(
        "department_id", "year", "hires",
        prev.alias("prev_hires"),
        F.when(prev != 0, (F.col("hires") - prev) / prev).alias("growth"),
    )


def cumulative_hires_by_month(employee: DataFrame) -> DataFrame:
    """Running total of hires per department by calendar month."""
    head = F.substring("datetime", 1, 7)
    month = F.when(
        head.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"), F.to_date(F.concat(head, F.lit("-01")))
    )
    counts = (
        employee.withColumn("month", month)
        .filter(F.col("month").isNotNull())
        .groupBy("department_id", "month")
        .agg(F.count("*").alias("hires"))
    )
    w = Window.partitionBy("department_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.withColumn("cumulative", F.sum("hires").over(w).cast("bigint"))


PIVOT_YEARS = tuple(range(2015, 2025))


def hires_by_year_pivot(employee: DataFrame, department: DataFrame) -> DataFrame:
    """One row per department with one column of hires per year 2015..2024."""
    head = F.substring("datetime", 1, 4)
    year_cols = [F.count_if(head == str(y)).alias(f"y{y}") for y in PIVOT_YEARS]
    other = F.count_if(
        F.col("datetime").isNull() | ~head.isin(*[str(y) for y in PIVOT_YEARS])
    ).alias("other_years")
    counts = employee.groupBy("department_id").agg(*year_cols, other)
    d, _ = _names(department)
    zero = F.lit(0).cast("bigint")
    cols = [f"y{y}" for y in PIVOT_YEARS] + ["other_years"]
    # departments without hires get a row of zeros; the group-by merges them
    # with the counts and keeps the NULL department as a group
    empty = d.select("department_id", *[zero.alias(c) for c in cols])
    merged = (
        counts.select("department_id", *[F.col(c).cast("bigint").alias(c) for c in cols])
        .unionByName(empty)
        .groupBy("department_id")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])
    )
    return merged.join(d, "department_id", "left").select("department_id", "department", *cols)


def department_job_coverage(employee: DataFrame, job: DataFrame) -> DataFrame:
    """Per department: rows, distinct jobs and the dominant job with its share."""
    rows = employee.filter(F.col("department_id").isNotNull())
    per_pair = rows.groupBy("department_id", "job_id").agg(F.count("*").alias("n"))
    per_dept = per_pair.groupBy("department_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("job_id").alias("jobs"),
        F.sum(F.when(F.col("job_id").isNotNull(), F.col("n"))).alias("with_job"),
        # largest count first, then smallest id: max of (n, -job_id)
        F.max(F.when(F.col("job_id").isNotNull(), F.struct(F.col("n"), -F.col("job_id")))).alias(
            "top"
        ),
    )
    j = job.select(F.col("job_id").alias("top_job_id"), F.col("job").alias("top_job"))
    out = per_dept.select(
        "department_id", "rows", "jobs",
        (-F.col("top.col2")).alias("top_job_id"),
        (F.col("top.n") / F.col("with_job")).alias("top_share"),
    )
    return out.join(j, "top_job_id", "left").select(
        "department_id", "rows", "jobs", "top_job_id", "top_job", "top_share"
    )


def unassigned_hires(employee: DataFrame) -> DataFrame:
    """Per year (NULL a group): rows lacking a department, a job or both."""
    no_d, no_j = F.col("department_id").isNull(), F.col("job_id").isNull()
    return employee.groupBy(year_of(F.col("datetime")).alias("year")).agg(
        F.count("*").alias("rows"),
        F.count_if(no_d).alias("no_department"),
        F.count_if(no_j).alias("no_job"),
        F.count_if(no_d & no_j).alias("neither"),
    )


def orphan_summary(employee: DataFrame, department: DataFrame, job: DataFrame) -> DataFrame:
    """Department and job ids used by employees but absent from their dimension."""
    parts = []
    for col, dim, key in (("department_id", department, "department_id"), ("job_id", job, "job_id")):
        used = employee.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("rows"))
        orphans = used.join(dim.select(F.col(key).alias(col)), col, "left_anti")
        parts.append(orphans.select(F.lit(col).alias("column_name"), F.col(col).alias("id"), "rows"))
    return parts[0].unionByName(parts[1])


def shared_name_ids(department: DataFrame, job: DataFrame) -> DataFrame:
    """Dimension names carried by two or more ids, with loose look-alikes."""
    parts = []
    for target, dim, key, col in (
        ("department", department, "department_id", "department"),
        ("job", job, "job_id", "job"),
    ):
        named = dim.select(F.col(key).alias("id"), F.col(col).alias("name"))
        exact = named.groupBy("name").agg(
            F.sort_array(F.collect_list("id")).alias("ids"), F.count("*").alias("n")
        )
        loose_key = F.upper(F.trim(F.col("name")))  # upper case, so that "Straße" meets "STRASSE"
        by_loose = named.groupBy(loose_key.alias("loose")).agg(F.count("*").alias("loose_n"))
        shared = exact.filter(F.col("n") >= 2).withColumn("loose", loose_key)
        parts.append(
            shared.join(by_loose, "loose", "left").select(
                F.lit(target).alias("target"), "name", "ids",
                F.col("n").cast("int").alias("n_ids"),
                (F.col("loose_n") - F.col("n")).cast("int").alias("loose_matches"),
            )
        )
    return parts[0].unionByName(parts[1])
