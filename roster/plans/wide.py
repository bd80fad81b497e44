"""One wide table of all employees with names, hire year and quarter, and a copy of it that names nobody."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roster.functions.text import month_number, quarter_of_month, year_of


def wide_employees(employee: DataFrame, department: DataFrame, job: DataFrame) -> DataFrame:
    """Every employee with the current names of department and job.

    Names are NULL without an id. ``hire_year`` is NULL if the date does not
    start with four digits, and ``hire_quarter`` if it has no month from 1 to 12.
    """
    named = employee.join(department, "department_id", "left").join(job, "job_id", "left")
    hired = F.col("datetime")
    return named.select(
        *employee.columns, "department", "job",
        year_of(hired).alias("hire_year"), quarter_of_month(month_number(hired)).alias("hire_quarter"),
    )


def write_by_year(wide: DataFrame, path: str) -> None:
    """Write a folder for each hire year.

    The rebalancing hint lets Spark cut a crowded year into several files of
    about the advisory partition size and keep a small year in one.
    """
    wide.hint("rebalance", "hire_year").write.partitionBy("hire_year").parquet(path)


# What an anonymous row keeps, from the fullest form to none at all.
ANONYMOUS_LEVELS = (
    ("department", "job", "hire_year", "hire_quarter"),
    ("department", "job", "hire_year"),
    ("department", "hire_year"),
    ("department",),
    (),
)


def anonymous_employees(wide: DataFrame, k: int = 10) -> DataFrame:
    """One row per employee without name or id, each equal to at least ``k`` rows.

    An employee is shown at the first level of ``ANONYMOUS_LEVELS`` at which
    ``k`` of those not shown before agree, and left out if there is none. The
    levels are found on counts of equal employees, not on the employees.
    """
    columns = ANONYMOUS_LEVELS[0]
    counts = wide.groupBy(*columns).agg(F.count("*").alias("n")).withColumn("level", F.lit(None).cast("int"))
    for level, kept in enumerate(ANONYMOUS_LEVELS):
        is_open = F.col("level").isNull()
        # at the last level fewer than k are open in each department
        alike = F.sum("n").over(Window.partitionBy(is_open, *kept))
        counts = counts.withColumn("level", F.when(is_open & (alike >= k), level).otherwise(F.col("level")))
    shown = counts.filter("level IS NOT NULL").select("level", *[F.col(c).alias(f"_{c}") for c in columns])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    rows = wide.select(*columns).join(shown, same)
    keeps = {c: [level for level, kept in enumerate(ANONYMOUS_LEVELS) if c in kept] for c in columns}
    return rows.select("level", *[F.when(F.col("level").isin(keeps[c]), F.col(c)).alias(c) for c in columns])
