"""Tables at a moment, change feeds, restated reports and resubmitted lines, against loads simulated call by call."""

from __future__ import annotations

import datetime as dt

import pytest

from roster.plans import load_queries as LQ
from roster.plans import moments as M
from roster.plans.resubmission import resubmit
from roster.session import new_work_dir
from tests.conftest import assert_same_rows, folder, rows_of_spark
from tests.loadsim import ID_POSITIONS, LAYOUT, quarter_counts, simulate
from tests.test_csv_lines import python_fields, python_int
from tests.test_loads import sim

YEARS = [dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def at(spark, scale):
    """Tables simulated up to each moment; None is after all calls."""
    return {t: simulate(spark, folder(scale), t)["tables"] for t in YEARS} | {None: sim(spark, scale)["tables"]}


def _flat(table):
    return {k: v if isinstance(v, tuple) else (v,) for k, v in table.items()}


@pytest.mark.parametrize("name", ["department", "job", "employee"])
def test_feeds_of_adjoining_spans_lead_from_one_moment_to_the_next(spark, at, scale, name):
    store = LQ.run_loads(spark, folder(scale)).store
    copy = _flat(at[YEARS[0]][name])
    assert {r[0]: tuple(r)[1:] for r in M.table_at(store, name, YEARS[0]).collect()} == copy
    for since, until in zip(YEARS, [*YEARS[1:], None], strict=True):
        for key, change, *values in M.net_changes(store, name, since, until).collect():
            assert change == ("update" if key in copy else "insert")
            assert copy.get(key) != tuple(values)
            copy[key] = tuple(values)
        assert copy == _flat(at[until][name])


def test_restatement_is_the_difference_of_two_reports(spark, at, scale):
    issued, now = quarter_counts(at[YEARS[0]]), quarter_counts(at[None])
    none = [0] * 4
    want = [(*k, *issued.get(k, none), *now.get(k, none)) for k in issued | now if issued.get(k, none) != now.get(k, none)]
    assert_same_rows(rows_of_spark(LQ.report_restatement(spark, folder(scale))), want)


def test_wide_table_counts_like_the_report_and_reads_one_year_at_a_time(spark, at, scale):
    wide = LQ.employee_wide(spark, folder(scale))
    rows = wide.collect()
    assert sorted(r[0] for r in rows) == sorted(at[None]["employee"])
    counts = {}
    for r in rows:
        assert tuple(r)[1:5] == at[None]["employee"][r.employee_id]
        if r.hire_year == 2021:
            counts.setdefault((r.department, r.job), [0] * 4)
            if r.hire_quarter:
                counts[r.department, r.job][r.hire_quarter - 1] += 1
    assert counts == quarter_counts(at[None])
    plan = wide.filter("hire_year = 2021")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(hire_year" in plan


def _resubmitted(found):
    """Tables after the sound lines of ``found['quarantine']``, and the lines left over, one by one."""
    tables = {name: dict(t) for name, t in found["tables"].items()}
    last_call = {fid: (at, req) for req, at, fid, *_ in found["report"]}
    written = {("employee", k): (at, req) for k, _v, at, req in found["emp_writes"]}
    written |= {(t, k): (at, req) for t, k, _v, at, req in found["dim_writes"]}
    keys, lines, left = {}, [], []
    for fid, ln, target, raw, *_ in found["quarantine"]:
        fields = python_fields(raw, ln)
        key = python_int(fields[0])[0]
        keys.setdefault((fid, key), []).append(ln)
        lines.append((last_call[fid], fid, ln, target, key, fields))
    for order, fid, ln, target, key, fields in sorted(lines, key=lambda line: (line[3] == "employee", line[0], line[1])):
        ids = ID_POSITIONS[target]
        sound = len(fields) == LAYOUT[target] and key is not None and len(keys[fid, key]) == 1
        sound = sound and not any(python_int(fields[i])[1] for i in ids)
        sound = sound and len((fields[1] or "").rstrip(" ")) <= 50
        if sound and target == "employee":
            dep, job = (python_int(fields[i])[0] for i in (3, 4))
            sound = len((fields[2] or "").rstrip(" ")) <= 20
            sound = sound and (dep is None or dep in tables["department"]) and (job is None or job in tables["job"])
            value = (fields[1], fields[2], dep, job)
        elif sound:
            value = fields[1]
            sound = value is not None
        if not sound:
            left.append((fid, ln))
        elif order >= written.get((target, key), order):
            written[target, key] = order
            tables[target][key] = value
    return tables, left


def test_sound_lines_load_once_and_never_replace_newer_values(spark, scale):
    run = LQ.run_loads(spark, folder(scale))
    tables, left = _resubmitted(sim(spark, scale))
    store = run.store.fork(f"{new_work_dir(spark, 'test-resubmission')}/store")
    for _ in range(2):  # the second run changes nothing
        resubmit(store, run.upload_rows)
        for name, want in tables.items():
            assert {r[0]: tuple(r)[1:] for r in store.read(name).collect()} == _flat(want)
        assert sorted((r.file_id, r.line_no) for r in store.read("quarantine").collect()) == sorted(left)
    assert tables["employee"] != sim(spark, scale)["tables"]["employee"]
