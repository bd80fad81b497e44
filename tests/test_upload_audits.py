"""Upload audits against plain-Python readings of the same rules."""

from __future__ import annotations

import re

import pytest

from roster.plans import upload_queries as UQ
from tests.conftest import assert_same_rows, folder, rows_of_spark
from tests.test_csv_lines import python_fields, python_int

SCALES = ["sf0.01", "odd"]
COLUMNS = {
    "department": ["department_id", "department"],
    "job": ["job_id", "job"],
    "employee": ["employee_id", "name", "datetime", "department_id", "job_id"],
}
IDS = {"department": [0], "job": [0], "employee": [0, 3, 4]}
LIMITS = {"department": {1: 50}, "job": {1: 50}, "employee": {1: 50, 2: 20}}


def scanned(spark, scale):
    path = folder(scale)
    targets = {r.file_id: r.target for r in spark.read.parquet(f"{path}/upload_file.parquet").collect()}
    out = []
    for r in spark.read.parquet(f"{path}/upload_line.parquet").collect():
        f = python_fields(r.raw, r.line_no)
        if f is not None:
            out.append((r.file_id, r.line_no, targets[r.file_id], f))
    return out


def _get(f, i):
    return f[i] if i < len(f) else None


def _rlen(v):
    return len(v.rstrip(" ")) if v is not None else 0


@pytest.mark.parametrize("scale", SCALES)
def test_schema_check(spark, scale):
    counts = {}
    for fid, _, t, f in scanned(spark, scale):
        for i in IDS[t]:
            if python_int(_get(f, i))[1]:
                counts[(fid, COLUMNS[t][i])] = counts.get((fid, COLUMNS[t][i]), 0) + 1
        if len(f) != len(COLUMNS[t]):
            counts[(fid, "_fields")] = counts.get((fid, "_fields"), 0) + 1
    want = [(fid, c, n) for (fid, c), n in counts.items()]
    assert_same_rows(rows_of_spark(UQ.schema_check(spark, folder(scale))), want)


@pytest.mark.parametrize("scale", SCALES)
def test_pk_violations(spark, scale):
    counts = {}
    for fid, _, _t, f in scanned(spark, scale):
        key, bad = python_int(_get(f, 0))
        if not bad:
            counts[(fid, key)] = counts.get((fid, key), 0) + 1
    want = [(fid, k, n) for (fid, k), n in counts.items() if k is None or n >= 2]
    assert_same_rows(rows_of_spark(UQ.pk_violations(spark, folder(scale))), want)


@pytest.mark.parametrize("scale", SCALES)
def test_required_violations(spark, scale):
    want = [(fid, ln, t, python_int(_get(f, 0))[0]) for fid, ln, t, f in scanned(spark, scale)
            if t != "employee" and _get(f, 1) is None]
    assert_same_rows(rows_of_spark(UQ.required_violations(spark, folder(scale))), want)


@pytest.mark.parametrize("scale", SCALES)
def test_domain_violations(spark, scale):
    want = []
    for fid, ln, t, f in scanned(spark, scale):
        for i in IDS[t]:
            if python_int(_get(f, i))[1]:
                want.append((fid, ln, COLUMNS[t][i], _get(f, i)))
        for i, limit in LIMITS[t].items():
            if _rlen(_get(f, i)) > limit:
                want.append((fid, ln, COLUMNS[t][i], _get(f, i)))
    assert_same_rows(rows_of_spark(UQ.domain_violations(spark, folder(scale))), want)


@pytest.mark.parametrize("scale", SCALES)
def test_conflicting_upload_keys(spark, scale):
    groups = {}
    for fid, _, _t, f in scanned(spark, scale):
        key, _ = python_int(_get(f, 0))
        if key is not None:
            groups.setdefault((fid, key), []).append(tuple(f))
    want = [(fid, k, len(v), len(set(v))) for (fid, k), v in groups.items() if len(set(v)) > 1]
    assert_same_rows(rows_of_spark(UQ.conflicting_upload_keys(spark, folder(scale))), want)


@pytest.mark.parametrize("scale", SCALES)
def test_duplicate_upload_rows(spark, scale):
    groups = {}
    for fid, ln, t, f in scanned(spark, scale):
        groups.setdefault((t, tuple(f)), []).append((fid, ln))
    want = [(t, f, *min(v), len(v), len({x for x, _ in v})) for (t, f), v in groups.items() if len(v) >= 2]
    assert_same_rows(rows_of_spark(UQ.duplicate_upload_rows(spark, folder(scale))), want)


def _typed(spark, scale):
    out = []
    for fid, ln, t, f in scanned(spark, scale):
        if t != "employee":
            continue
        n = len(f)
        f = list(f) + [None] * (5 - n)
        ids = [python_int(f[i]) for i in (0, 3, 4)]
        ok = n == 5 and not any(b for _, b in ids)
        out.append((fid, ln, ids[0][0], f[1], f[2], ids[1][0], ids[2][0], ok))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_classify(spark, scale):
    hist = {r.employee_id for r in spark.read.parquet(f"{folder(scale)}/hire_hist.parquet").select("employee_id").collect()}
    keys = {}
    for fid, _, key, *_rest in _typed(spark, scale):
        if key is not None:
            files, rows = keys.get(key, (set(), 0))
            keys[key] = (files | {fid}, rows + 1)
    want = [(k, "update" if k in hist else "insert", len(fs), n) for k, (fs, n) in keys.items()]
    assert_same_rows(rows_of_spark(UQ.upsert_classify(spark, folder(scale))), want)


@pytest.mark.parametrize("scale", SCALES)
def test_employee_latest_state(spark, scale):
    path = folder(scale)
    state = {r.employee_id: tuple(r)[1:] for r in spark.read.parquet(f"{path}/hire_hist.parquet").collect()}
    first = {}
    for r in spark.read.parquet(f"{path}/load_request.parquet").collect():
        first[r.request_id] = min(first.get(r.request_id, r.requested_at), r.requested_at)
    files = {r.file_id: r for r in spark.read.parquet(f"{path}/upload_file.parquet").collect()}
    n_fields = {(fid, ln): len(f) for fid, ln, _t, f in scanned(spark, scale)}
    rows = []
    for fid, ln, key, name, dtm, dep, job, ok in _typed(spark, scale):
        f = files[fid]
        if ok and n_fields[(fid, ln)] == 5 and key is not None and f.byte_size is not None and f.request_id in first:
            rows.append(((first[f.request_id], f.request_id, ln), key, (name, dtm, dep, job)))
    for _, key, value in sorted(rows, key=lambda x: x[0]):
        state[key] = value
    assert_same_rows(rows_of_spark(UQ.employee_latest_state(spark, path)), [(k, *v) for k, v in state.items()])


def _quality(text):
    if text is None:
        return "missing"
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", text):
        return "other"
    y, m, d, hh, mi, ss = (int(text[a:b]) for a, b in ((0, 4), (5, 7), (8, 10), (11, 13), (14, 16), (17, 19)))
    if not 1 <= m <= 12:
        return "impossible"
    leap = (y % 4 == 0 and y % 100 != 0) or y % 400 == 0
    days = [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][m - 1]
    ok = 1 <= d <= days and hh <= 23 and mi <= 59 and ss <= 59
    return "iso" if ok else "impossible"


@pytest.mark.parametrize("scale", SCALES)
def test_date_quality_profile(spark, scale):
    counts = {}

    def add(source, text):
        year = int(text[:4]) if text is not None and re.fullmatch(r"[0-9]{4}", text[:4]) else None
        k = (source, _quality(text), year)
        counts[k] = counts.get(k, 0) + 1

    for r in spark.read.parquet(f"{folder(scale)}/hire_hist.parquet").select("datetime").collect():
        add("hist", r.datetime)
    for row in _typed(spark, scale):
        add("upload", row[4])
    want = [(*k, n) for k, n in counts.items()]
    assert_same_rows(rows_of_spark(UQ.date_quality_profile(spark, folder(scale))), want)
