"""Post-load questions against plain-Python readings over the simulated loads."""

from __future__ import annotations

import datetime as dt

import pytest

from roster.plans import load_queries as LQ
from roster.plans.after_loads import quarter_ends
from tests.conftest import assert_same_rows, folder, rows_of_spark
from tests.loadsim import above_mean, quarter_counts
from tests.test_csv_lines import python_fields, python_int
from tests.test_loads import sim


def _versions(base, writes):
    """{key: [(values, valid_from)]} from a base dict and ordered writes."""
    out = {k: [(v, None)] for k, v in base.items()}
    for key, value, at, _req in writes:
        seq = out.setdefault(key, [])
        if seq and seq[-1][0] == value:
            continue
        seq.append((value, at))
    return out


def _history_rows(vers):
    rows = []
    for key, seq in vers.items():
        for i, (value, start) in enumerate(seq):
            end = seq[i + 1][1] if i + 1 < len(seq) else None
            rows.append((key, i + 1, value, start, end))
    return rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def expected(spark, scale):
    return sim(spark, scale)


def test_employee_change_history(spark, expected, scale):
    vers = _versions(expected["base"]["employee"], expected["emp_writes"])
    want = [(k, v, *val, s, e) for k, v, val, s, e in _history_rows(vers)]
    assert_same_rows(rows_of_spark(LQ.employee_change_history(spark, folder(scale))), want)


def _dim_versions(expected):
    out = {}
    for target in ("department", "job"):
        writes = [(k, name, at, req) for t, k, name, at, req in expected["dim_writes"] if t == target]
        for k, v, val, s, e in _history_rows(_versions(expected["base"][target], writes)):
            out.setdefault((target, k), []).append((v, val, s, e))
    return out


def test_dimension_history(spark, expected, scale):
    want = [(t, k, v, val, s, e) for (t, k), seq in _dim_versions(expected).items() for v, val, s, e in seq]
    assert_same_rows(rows_of_spark(LQ.dimension_history(spark, folder(scale))), want)


def test_department_name_at_hire(spark, expected, scale):
    dims = _dim_versions(expected)
    vers = _versions(expected["base"]["employee"], expected["emp_writes"])
    want = []
    for key, seq in vers.items():
        value, start = seq[-1]
        dep = value[2]
        if dep is None:
            continue
        dseq = dims.get(("department", dep), [])
        then = None
        for _v, name, s, e in dseq:
            if start is None:
                ok = s is None
            else:
                ok = (s is None or s <= start) and (e is None or e > start)
            if ok:
                then = name
        now = next((name for _v, name, s, e in dseq if e is None), None)
        want.append((key, dep, then, now))
    assert_same_rows(rows_of_spark(LQ.department_name_at_hire(spark, folder(scale))), want)


def test_migration_reconciliation_law_and_counts(spark, expected, scale):
    got = {r.table_name: r for r in LQ.migration_reconciliation(spark, folder(scale)).collect()}
    for t in ("department", "job", "employee"):
        r = got[t]
        assert r.final_rows == r.initial_rows + r.inserted_keys
        assert r.initial_rows == len(expected["base"][t])
        assert r.final_rows == len(expected["tables"][t])
        statuses = [x[4] for x in expected["report"] if x[3] == t]
        assert r.files_loaded == statuses.count("loaded")
        assert r.files_rejected == sum(statuses.count(s) for s in ("schema_mismatch", "constraint_violation", "fk_violation"))


def test_headcount_as_of(spark, expected, scale):
    vers = _versions(expected["base"]["employee"], expected["emp_writes"])
    want = {}
    for t in quarter_ends():
        for seq in vers.values():
            for i, (value, start) in enumerate(seq):
                end = seq[i + 1][1] if i + 1 < len(seq) else None
                if (start is None or start <= t) and (end is None or end > t):
                    k = (t, value[2])
                    n, h = want.get(k, (0, 0))
                    want[k] = (n + 1, h + (1 if (value[1] or "").startswith("2021") else 0))
    rows = [(t, d, n, h) for (t, d), (n, h) in want.items()]
    assert_same_rows(rows_of_spark(LQ.headcount_as_of(spark, folder(scale))), rows)


def test_upsert_batches(spark, expected, scale):
    lines = {}
    for r in spark.read.parquet(f"{folder(scale)}/upload_line.parquet").collect():
        if python_fields(r.raw, r.line_no) is not None:
            lines.setdefault(r.file_id, []).append(r.line_no)
    want = []
    for req, at, fid, target, status, *_ in expected["report"]:
        if target == "employee" and status == "loaded":
            nos = sorted(lines[fid])
            for b in range(0, len(nos), 1000):
                chunk = nos[b:b + 1000]
                want.append((req, at, fid, b // 1000 + 1, chunk[0], chunk[-1], len(chunk)))
    assert_same_rows(rows_of_spark(LQ.upsert_batches(spark, folder(scale))), want)


def test_employee_export_round_trip(spark, expected, scale):
    want = [(k, *v) for k, v in expected["tables"]["employee"].items()]
    want = [tuple(None if x == "" else x for x in row) for row in want]
    assert_same_rows(rows_of_spark(LQ.employee_export(spark, folder(scale))), want)


def test_report_export_keeps_rows_and_order(spark, scale):
    from roster.plans import report_queries as RQ

    assert rows_of_spark(LQ.report_export(spark, folder(scale))) == rows_of_spark(RQ.hires_by_quarter(spark, folder(scale)))


def test_quarantine_rows(spark, expected, scale):
    assert_same_rows(rows_of_spark(LQ.quarantine_rows(spark, folder(scale))), expected["quarantine"])


def test_fk_violations_against_final_dimensions(spark, expected, scale):
    from tests.test_upload_audits import _typed

    deps, jobs = expected["tables"]["department"], expected["tables"]["job"]
    want = []
    for fid, ln, key, _n, _d, dep, job, _ok in _typed(spark, scale):
        bd = dep is not None and dep not in deps
        bj = job is not None and job not in jobs
        if bd or bj:
            want.append((fid, ln, key, dep, job, bd, bj))
    assert_same_rows(rows_of_spark(LQ.fk_violations(spark, folder(scale))), want)


def test_late_hire_rows(spark, expected, scale):
    from tests.test_upload_audits import _quality

    groups = {}
    for _k, value, at, _req in expected["emp_writes"]:
        text = value[1]
        if _quality(text) != "iso":
            continue
        hired = dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
        q = (hired.month - 1) // 3 + 1
        end = dt.datetime(hired.year + (q == 4), 1 if q == 4 else 3 * q + 1, 1)
        on, late, lag = groups.get((hired.year, q), (0, 0, None))
        if at >= end:
            days = (at - hired).days
            groups[(hired.year, q)] = (on, late + 1, days if lag is None else max(lag, days))
        else:
            groups[(hired.year, q)] = (on + 1, late, lag)
    want = [(y, q, on, late, lag) for (y, q), (on, late, lag) in groups.items()]
    assert_same_rows(rows_of_spark(LQ.late_hire_rows(spark, folder(scale))), want)


def test_department_headcount_last_change(spark, expected, scale):
    from roster.streaming import queries as SQ

    where = {k: v[2] for k, v in expected["base"]["employee"].items()}
    net = {}
    for key, value, at, req in expected["emp_writes"]:
        new = value[2]
        if key not in where:
            net[(new, at, req)] = net.get((new, at, req), 0) + 1
        elif where[key] != new:
            net[(where[key], at, req)] = net.get((where[key], at, req), 0) - 1
            net[(new, at, req)] = net.get((new, at, req), 0) + 1
        where[key] = new
    last = {}
    for (dep, at, _req), n in net.items():
        if n != 0:
            last[dep] = max(last.get(dep, at), at)
    counts = {}
    for dep in where.values():
        counts[dep] = counts.get(dep, 0) + 1
    want = [(d, n, last.get(d)) for d, n in counts.items()]
    assert_same_rows(rows_of_spark(SQ.department_headcount_stream(spark, folder(scale))), want)


def test_calls_by_status_and_full_load_report(spark, expected, scale):
    per_call = {}
    for req, at, _fid, _t, status, _n, ins, upd in expected["report"]:
        row = per_call.setdefault((req, at), [0, 0, 0, 0, 0, 0, 0])
        row[0] += 1
        idx = {"loaded": 1, "missing": 2, "empty": 3}.get(status, 4)
        row[idx] += 1
        row[5] += ins
        row[6] += upd
    want = [(req, at, *v) for (req, at), v in per_call.items()]
    assert_same_rows(rows_of_spark(LQ.load_calls_by_status(spark, folder(scale))), want)
    got = {r.table_name: tuple(r)[1:] for r in LQ.full_load_report(spark, folder(scale)).collect()}
    assert got == {t: ("loaded", len(v), len(v)) for t, v in expected["base"].items()}
    assert LQ.full_load_rejects(spark, folder(scale)).count() == 0


def test_reports_after_loads_match_counts_over_simulated_tables(spark, expected, scale):
    want = [(*names, *counts) for names, counts in quarter_counts(expected["tables"]).items()]
    assert_same_rows(rows_of_spark(LQ.hires_by_quarter_after_loads(spark, folder(scale))), want)
    assert_same_rows(rows_of_spark(LQ.departments_above_mean_after_loads(spark, folder(scale))), above_mean(expected["tables"]))


def test_rename_impact(spark, expected, scale):
    dims = _dim_versions(expected)
    vers = _versions(expected["base"]["employee"], expected["emp_writes"])

    def then_now(target, ident, start):
        seq = dims.get((target, ident), [])
        then = None
        for _v, name, s, e in seq:
            ok = (s is None) if start is None else ((s is None or s <= start) and (e is None or e > start))
            if ok:
                then = name
        return then, next((name for _v, name, s, e in seq if e is None), None)

    want = []
    for key, seq in vers.items():
        value, start = seq[-1]
        dep, job = value[2], value[3]
        d = then_now("department", dep, start) if dep is not None else (None, None)
        j = then_now("job", job, start) if job is not None else (None, None)
        if d[0] != d[1] or j[0] != j[1]:
            want.append((key, dep, d[0], d[1], job, j[0], j[1]))
    assert_same_rows(rows_of_spark(LQ.rename_impact(spark, folder(scale))), want)


def test_file_rejection_reasons(spark, expected, scale):
    from tests.test_upload_audits import IDS, LIMITS, COLUMNS, _get, _rlen, scanned

    deps, jobs = expected["tables"]["department"], expected["tables"]["job"]
    per = {}
    rows = scanned(spark, scale)
    keys = {}
    for fid, _ln, _t, f in rows:
        k = python_int(_get(f, 0))[0]
        if k is not None:
            keys[(fid, k)] = keys.get((fid, k), 0) + 1
    for fid, _ln, t, f in rows:
        c = per.setdefault((fid, t), [0] * 8)
        k = python_int(_get(f, 0))[0]
        c[0] += 1
        c[1] += len(f) != len(COLUMNS[t])
        c[2] += any(python_int(_get(f, i))[1] for i in IDS[t])
        c[3] += k is None
        c[4] += k is not None and keys[(fid, k)] > 1
        c[5] += t != "employee" and _get(f, 1) is None
        c[6] += any(_rlen(_get(f, i)) > n for i, n in LIMITS[t].items())
        if t == "employee":
            d, j = python_int(_get(f, 3))[0], python_int(_get(f, 4))[0]
            c[7] += (d is not None and d not in deps) or (j is not None and j not in jobs)
    want = [(fid, t, *c) for (fid, t), c in per.items() if max(c[1:]) > 0]
    assert_same_rows(rows_of_spark(LQ.file_rejection_reasons(spark, folder(scale))), want)
