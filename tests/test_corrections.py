"""Origins, erased values, retracted calls, single ids and anonymous copies, against loads simulated call by call."""

from __future__ import annotations

from collections import Counter

import pytest

from roster.plans import load_queries as LQ
from roster.plans.corrections import consolidate_dimensions, merge_duplicates, undo_merge
from roster.session import new_work_dir
from tests.conftest import assert_same_rows, folder, rows_of_spark
from tests.test_loads import sim
from tests.test_profiles import duplicate_groups


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


def _writes(found):
    """(table, key, values, requested_at, request_id) in call order."""
    rows = [("employee", k, v, at, req) for k, v, at, req in found["emp_writes"]]
    return sorted(rows + [(t, k, v, at, req) for t, k, v, at, req in found["dim_writes"]], key=lambda w: w[3:])


def test_origins_name_the_line_with_the_stored_values(spark, scale):
    found = sim(spark, scale)
    last = {w[:2]: w[3:] for w in _writes(found)}
    lines = {(r.file_id, r.line_no): r for r in LQ.run_loads(spark, folder(scale)).upload_rows.collect()}
    rows = LQ.stored_row_origin(spark, folder(scale)).collect()
    assert sorted((r.table_name, r.id) for r in rows) == sorted((t, k) for t, table in found["tables"].items() for k in table)
    for r in rows:
        assert (r.requested_at, r.request_id) == last.get((r.table_name, r.id), (None, None))
        if r.file_id is not None:
            line = lines[r.file_id, r.line_no]
            values = (line.name, line.datetime, line.department_id, line.job_id) if r.table_name == "employee" else line.name
            assert (line.key, values) == (r.id, found["tables"][r.table_name][r.id])


def test_erased_values(spark, scale):
    found, want = sim(spark, scale), []
    states = {k: [(v, None)] for k, v in found["base"]["employee"].items()}
    for table, key, values, at, _ in _writes(found):
        if table == "employee":
            states.setdefault(key, []).append((values, at))
    for key, seq in states.items():
        for i, column in enumerate(("name", "datetime", "department_id", "job_id")):
            held = [n for n, (values, _) in enumerate(seq) if values[i] is not None]
            if held and held[-1] < len(seq) - 1:
                want.append((key, column, str(seq[held[-1]][0][i]), seq[held[-1] + 1][1]))
    assert_same_rows([r[:4] for r in rows_of_spark(LQ.erased_employee_values(spark, folder(scale)))], want)


def test_retracted_calls_leave_what_others_wrote(spark, scale):
    path, found = folder(scale), sim(spark, scale)
    for caller in ("etl-nightly", "nobody"):
        calls = {(r.requested_at, r.request_id) for r in spark.read.parquet(f"{path}/load_request.parquet").collect() if r.requested_by == caller}
        want = {k: v for k, v in found["base"]["employee"].items()}
        for table, key, values, *call in _writes(found):
            if table == "employee" and tuple(call) not in calls:
                want[key] = values
        assert {r[0]: tuple(r)[1:] for r in LQ.retract_caller(spark, path, caller).collect()} == want


def test_names_get_one_id_each(spark, scale):
    run = LQ.run_loads(spark, folder(scale))
    store = run.store.fork(f"{new_work_dir(spark, 'test-consolidation')}/store")
    tables = sim(spark, scale)["tables"]
    kept = {t: {name: min(k for k, n in tables[t].items() if n == name) for name in set(tables[t].values())} for t in ("department", "job")}
    want = {
        k: (*v[:2], *(None if i is None else kept[t][tables[t][i]] for t, i in zip(kept, v[2:], strict=True)))
        for k, v in tables["employee"].items()
    }
    for dropped in (True, False):  # the second run has nothing to do
        consolidate_dimensions(store)
        assert {r[0]: tuple(r)[1:] for r in store.read("employee").collect()} == want
        for t in kept:
            assert {r[1]: r[0] for r in store.read(t).collect()} == kept[t]
        assert store.read("consolidated_ids").isEmpty() != dropped


def test_each_person_is_one_employee_until_a_merge_is_undone(spark, scale):
    run, found = LQ.run_loads(spark, folder(scale)), sim(spark, scale)
    store = run.store.fork(f"{new_work_dir(spark, 'test-merge')}/store")
    before, calls = found["tables"]["employee"], {}
    for key, _, *call in found["emp_writes"]:
        calls[key] = max(calls.get(key, ()), tuple(call))
    groups = duplicate_groups([(k, *v) for k, v in before.items()])
    assert groups
    want = dict(before)
    for group in groups:
        newest = max(group, key=lambda k: (calls.get(k, ()), -k))
        want = {k: v for k, v in want.items() if k not in group} | {min(group): before[newest]}
    now = lambda: {r[0]: tuple(r)[1:] for r in store.read("employee").collect()}
    merge_duplicates(store)
    assert now() == want
    log = {r.employee_id: (tuple(r)[1:5], r.merged_into) for r in store.read("merged_employees").collect()}
    assert log == {k: (before[k], min(group)) for group in groups for k in group}
    done = store.seq
    merge_duplicates(store)
    assert store.seq == done  # nobody is left to merge
    undo_merge(store, min(groups[0]))
    assert now() == want | {k: before[k] for k in groups[0]}
    undo_merge(store, min(groups[0]))  # it was undone already
    assert store.seq == done + 1


def test_anonymous_rows_occur_ten_times(spark, scale):
    columns = ("department", "job", "hire_year", "hire_quarter")
    rest, want = [tuple(r[c] for c in columns) for r in LQ.employee_wide(spark, folder(scale)).collect()], Counter()
    for level, shown in enumerate(((0, 1, 2, 3), (0, 1, 2), (0, 2), (0,), ())):
        forms = [tuple(v if i in shown else None for i, v in enumerate(row)) for row in rest]
        counts = Counter(forms)
        want.update({(level, *form): n for form, n in counts.items() if n >= 10})
        rest = [row for row, form in zip(rest, forms, strict=True) if counts[form] < 10]
    assert Counter(map(tuple, LQ.employee_anonymous_copy(spark, folder(scale)).collect())) == want
