"""Approximate profiles, samples and probable duplicates of the hire table.

The approximate answers use Spark's one-pass sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles, a frequent-items
sketch for heavy hitters); each merges partial sketches across tasks, so no
group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roster.functions.text import iso_instant, with_normalized_name
from roster.operators.graph import linked_components
from roster.operators.sampling import stratified_sample
from roster.session import stored


def approx_distinct_names_by_department(employee: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct names per department (relative standard deviation ``rsd``)."""
    return employee.groupBy("department_id").agg(F.approx_count_distinct("name", rsd).alias("names"))


def approx_hire_date_quantiles(employee: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of real hire dates per department, rank error at most n/accuracy."""
    dated = employee.select("department_id", F.to_date(iso_instant(F.col("datetime"))).alias("d")).filter(
        F.col("d").isNotNull()
    )
    q = F.percentile_approx("d", [0.25, 0.5, 0.75], accuracy)
    return dated.groupBy("department_id").agg(F.count("*").alias("n"), q.alias("q")).select(
        "department_id", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def approx_top_jobs(employee: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Jobs holding at least ``share`` of hires, from one frequent-items sketch pass.

    The sketch's count error is below ``3.5 / tracked`` of the rows, far inside
    the gap between ``share`` and ``share / 2``; items are kept from the middle
    of that gap, so every job at ``share`` is returned and none under half of it.
    """
    rows = employee.filter(F.col("job_id").isNotNull())
    k = int(2 / share)
    top = rows.agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k(job_id, {k}, {tracked})").alias("top"),
    )
    items = top.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").cast("bigint").alias("job_id"), F.col("t.count").cast("bigint").alias("hires")
    )
    return items.filter(F.col("hires") >= F.col("n") * (0.75 * share)).select("job_id", "hires")


def stratified_hire_sample(employee: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """About ``fraction`` of the employees of every department."""
    return stratified_sample(employee, "department_id", "employee_id", fraction, seed)


def duplicate_people_edges(employee: DataFrame) -> DataFrame:
    """(employee_id, hub): same normalised name with the same hire day, or the same department and job."""
    people = with_normalized_name(
        employee.select("employee_id", "name", "datetime", "department_id", "job_id"), "name", "norm"
    ).select(
        "employee_id", "norm", F.substring("datetime", 1, 10).alias("day"), "department_id", "job_id",
    ).filter(F.col("norm").isNotNull() & (F.col("norm") != ""))
    by_day = F.when(F.col("day").isNotNull(), F.to_json(F.array(F.lit("d"), F.col("norm"), F.col("day"))))
    by_job = F.when(
        F.col("department_id").isNotNull() & F.col("job_id").isNotNull(),
        F.to_json(F.array(F.lit("j"), F.col("norm"), F.col("department_id").cast("string"), F.col("job_id").cast("string"))),
    )
    return people.select("employee_id", F.explode(F.array(by_day, by_job)).alias("hub")).filter(F.col("hub").isNotNull())


def possible_duplicate_people(employee: DataFrame) -> DataFrame:
    """Employees in groups of two or more linked records, with group id and size.

    Hashes tell first which employees can share a hub, so that the long hubs of
    all others are not shuffled. Each hub is then replaced by the smallest id
    that carries it, so that the rounds compare numbers.
    """
    hashes = stored(duplicate_people_edges(employee).select("employee_id", F.xxhash64("hub").alias("hash")), "hub-hashes")
    repeated = stored(hashes.groupBy("hash").count().filter("count > 1").select("hash"), "repeated-hashes")
    alike = stored(hashes.join(repeated, "hash", "left_semi").select("employee_id").distinct(), "alike-employees")
    edges = stored(duplicate_people_edges(employee.join(alike, "employee_id", "left_semi")), "hubs")
    shared = edges.groupBy("hub").agg(F.min("employee_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    labels = linked_components(edges.join(shared, "hub"), "employee_id", "first").withColumnRenamed("node", "employee_id")
    sizes = labels.groupBy("component").agg(F.count("*").alias("size")).filter("size >= 2")
    return labels.join(sizes, "component").select(
        "employee_id", F.col("component").alias("group_id"), "size"
    )
