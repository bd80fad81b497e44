"""Approximate answers within their error bounds; samples and duplicate groups."""

from __future__ import annotations

import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from roster.functions.text import iso_instant
from roster.plans import profiles
from roster.plans import report_queries as RQ
from tests.conftest import folder

SCALES = ["sf0.01", "odd"]


def _hire(spark, scale):
    return spark.read.parquet(f"{folder(scale)}/hire_hist.parquet")


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_names_within_five_percent(spark, scale):
    exact = {r.department_id: r.n for r in _hire(spark, scale).groupBy("department_id").agg(F.count_distinct("name").alias("n")).collect()}
    got = {r.department_id: r.names for r in RQ.approx_distinct_names_by_department(spark, folder(scale)).collect()}
    assert got.keys() == exact.keys()
    ok = sum(1 for k, n in exact.items() if got[k] >= 0 and (n == 0 and got[k] == 0 or n and abs(got[k] - n) <= 0.05 * n))
    assert ok >= 0.95 * len(exact)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quartiles_within_rank_bounds(spark, scale):
    dates = {}
    for r in _hire(spark, scale).select("department_id", F.to_date(iso_instant(F.col("datetime"))).alias("d")).collect():
        if r.d is not None:
            dates.setdefault(r.department_id, []).append(r.d)
    got = RQ.approx_hire_date_quantiles(spark, folder(scale)).collect()
    assert {r.department_id for r in got} == dates.keys()
    for r in got:
        values = dates[r.department_id]
        n = len(values)
        assert r.n == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            before = sum(1 for v in values if v < q)
            upto = sum(1 for v in values if v <= q)
            assert before <= p * n + 0.01 * n and upto >= p * n - 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_jobs_bounds(spark, scale):
    rows = _hire(spark, scale).filter("job_id IS NOT NULL")
    n = rows.count()
    exact = {r.job_id: r["count"] for r in rows.groupBy("job_id").count().collect()}
    got = {r.job_id: r.hires for r in RQ.approx_top_jobs(spark, folder(scale)).collect()}
    assert {j for j, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[j] >= 0.005 * n for j in got)
    assert all(abs(got[j] - exact[j]) <= 0.001 * n for j in got)


@pytest.mark.parametrize("scale", SCALES)
def test_stratified_sample_sizes(spark, scale):
    hire = _hire(spark, scale)
    sample = RQ.stratified_hire_sample(spark, folder(scale))
    rows = [tuple(r) for r in sample.collect()]
    assert len(rows) == len(set(r[0] for r in rows))
    by_id = {r.employee_id: tuple(r) for r in hire.collect()}
    assert all(by_id[r[0]] == r for r in rows)
    sizes = {r.department_id: r["count"] for r in hire.groupBy("department_id").count().collect()}
    taken = {r.department_id: r["count"] for r in sample.groupBy("department_id").count().collect()}
    f = 0.01
    for d, m in sizes.items():
        k = taken.get(d, 0)
        band = 3 * math.sqrt(m * f * (1 - f)) + 1
        assert f * m - band <= k <= f * m + band
        if m >= 1 / f:
            assert k >= 1


def _norm(name):
    if name is None:
        return None
    t = " ".join(p for p in name.strip(" ").split(" ") if p != "") if name.strip(" ") else ""
    t = "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.combining(c))
    return t.casefold()


def duplicate_groups(recs):
    """Groups of two or more ids by union-find over rows ``(id, name, datetime, department_id, job_id)``."""
    parent, hubs = {}, {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for key, name, hired, dep, job in recs:
        nm = _norm(name)
        if not nm:
            continue
        parent[key] = key
        if hired is not None:
            hubs.setdefault(("d", nm, hired[:10]), []).append(key)
        if dep is not None and job is not None:
            hubs.setdefault(("j", nm, dep, job), []).append(key)
    for ids in hubs.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return [g for g in groups.values() if len(g) >= 2]


@pytest.mark.parametrize("scale", SCALES)
def test_possible_duplicate_people_equals_union_find(spark, scale):
    recs = _hire(spark, scale).select("employee_id", "name", "datetime", "department_id", "job_id").collect()
    want = sorted((x, min(g), len(g)) for g in duplicate_groups(recs) for x in g)
    got = sorted(tuple(r) for r in RQ.possible_duplicate_people(spark, folder(scale)).collect())
    assert got == want


def test_only_employees_that_may_share_a_hub_are_grouped_by_it(spark, monkeypatch):
    kept, edges = [], profiles.duplicate_people_edges

    def seen(employee):
        kept.append(employee.count())
        return edges(employee)

    monkeypatch.setattr(profiles, "duplicate_people_edges", seen)
    # made-up people; two of them are one
    rows = [(k, f"Person {k}", "2021-01-01T00:00:00Z", 1, 1) for k in range(50)] + [(50, "person 7", "2021-01-01T09:00:00Z", 2, 2)]
    people = spark.createDataFrame(rows, "employee_id long, name string, datetime string, department_id long, job_id long")
    assert sorted(tuple(r) for r in profiles.possible_duplicate_people(people).collect()) == [(7, 7, 2), (50, 7, 2)]
    assert kept == [51, 2]
