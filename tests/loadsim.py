"""A call-by-call, single-process reading of the load rules, for comparison.

This walks the logged calls one at a time in plain Python, exactly as the
rules are worded, so the set-based Spark loads can be checked against it.
"""

from __future__ import annotations

from tests.test_csv_lines import python_fields, python_int

LAYOUT = {"department": 2, "job": 2, "employee": 5}
ID_POSITIONS = {"department": (0,), "job": (0,), "employee": (0, 3, 4)}
ORDER = {"department": 0, "job": 1, "employee": 2}


def _rtrim_len(v):
    return len(v.rstrip(" ")) if v is not None else 0


def simulate(spark, path, until=None):
    """Tables and logs after the calls made before ``until``, or after all."""
    read = lambda n: spark.read.parquet(f"{path}/{n}.parquet").collect()
    dept = {r.department_id: r.department for r in read("dept_hist")}
    job = {r.job_id: r.job for r in read("job_hist")}
    emp = {r.employee_id: (r.name, r.datetime, r.department_id, r.job_id) for r in read("hire_hist")}
    base = {"department": dict(dept), "job": dict(job), "employee": dict(emp)}
    files = {}
    for f in read("upload_file"):
        files.setdefault(f.request_id, []).append(f)
    lines = {}
    for r in read("upload_line"):
        lines.setdefault(r.file_id, []).append((r.line_no, r.raw))
    calls = sorted({(r.request_id, r.requested_at) for r in read("load_request")}, key=lambda c: (c[1], c[0]))
    calls = [c for c in calls if until is None or c[1] < until]
    tables = {"department": dept, "job": job, "employee": emp}
    report, emp_writes, dim_writes = [], [], []
    last_rejected = {}
    for req, at in calls:
        for f in sorted(files.get(req, []), key=lambda f: ORDER[f.target]):
            rows = []
            for ln, raw in sorted(lines.get(f.file_id, [])):
                parsed = python_fields(raw, ln)
                if parsed is not None:
                    rows.append((ln, parsed))
            status, ins, upd = None, 0, 0
            if f.byte_size is None or (f.arrived_at is not None and f.arrived_at > at):
                status = "missing"
            elif not rows:
                status = "empty"
            else:
                n = LAYOUT[f.target]
                ok = all(len(p) == n for _, p in rows) and all(
                    not python_int(p[i])[1] for _, p in rows for i in ID_POSITIONS[f.target] if i < len(p)
                )
                if not ok:
                    status = "schema_mismatch"
            if status is None:
                keys = [python_int(p[0])[0] for _, p in rows]
                bad = any(k is None for k in keys) or len(set(keys)) != len(keys)
                for _, p in rows:
                    if f.target != "employee" and p[1] is None:
                        bad = True
                    if _rtrim_len(p[1]) > 50 or (f.target == "employee" and _rtrim_len(p[2]) > 20):
                        bad = True
                if bad:
                    status = "constraint_violation"
            if status is None and f.target == "employee":
                for _, p in rows:
                    d, j = python_int(p[3])[0], python_int(p[4])[0]
                    if (d is not None and d not in tables["department"]) or (j is not None and j not in tables["job"]):
                        status = "fk_violation"
                        break
            if status is None:
                status = "loaded"
                t = tables[f.target]
                for _, p in rows:
                    k = python_int(p[0])[0]
                    if k in t:
                        upd += 1
                    else:
                        ins += 1
                    if f.target == "employee":
                        value = (p[1], p[2], python_int(p[3])[0], python_int(p[4])[0])
                        emp_writes.append((k, value, at, req))
                    else:
                        value = p[1]
                        dim_writes.append((f.target, k, value, at, req))
                    t[k] = value
            if status in ("schema_mismatch", "constraint_violation", "fk_violation"):
                keys = [python_int(p[0])[0] for _, p in rows]
                raws = dict(lines.get(f.file_id, []))
                verdicts = []
                for (ln, p), k in zip(rows, keys):
                    ok = len(p) == LAYOUT[f.target] and not any(
                        python_int(p[i])[1] for i in ID_POSITIONS[f.target] if i < len(p)
                    )
                    ok = ok and k is not None and keys.count(k) == 1
                    if f.target != "employee":
                        ok = ok and p[1] is not None and _rtrim_len(p[1]) <= 50
                    else:
                        pp = list(p) + [None] * 5
                        ok = ok and _rtrim_len(pp[1]) <= 50 and _rtrim_len(pp[2]) <= 20
                        d, j = python_int(pp[3])[0], python_int(pp[4])[0]
                        ok = ok and (d is None or d in tables["department"]) and (j is None or j in tables["job"])
                    verdicts.append((f.file_id, ln, f.target, raws[ln], status, ok))
                last_rejected[f.file_id] = verdicts
            else:
                last_rejected.pop(f.file_id, None)
            read_n = 0 if status in ("missing", "empty") else len(rows)
            report.append((req, at, f.file_id, f.target, status, read_n, ins, upd))
    return {
        "tables": tables, "base": base, "report": report,
        "emp_writes": emp_writes, "dim_writes": dim_writes, "calls": calls,
        "quarantine": [v for rows in last_rejected.values() for v in rows],
    }


def quarter_counts(tables, year="2021"):
    """{(department, job): [q1, q2, q3, q4]} of the employees hired in a year, counted one by one."""
    found = {}
    for _name, hired, dep, job in tables["employee"].values():
        if hired is not None and hired.startswith(year):
            row = found.setdefault((tables["department"].get(dep), tables["job"].get(job)), [0, 0, 0, 0])
            if hired[5:7] in {f"{m:02d}" for m in range(1, 13)}:
                row[(int(hired[5:7]) - 1) // 3] += 1
    return found


def above_mean(tables, year="2021"):
    """(department_id, department, hired) of the departments with more employees than the year's mean of hires."""
    every, in_year = {}, {}
    for _name, hired, dep, _job in tables["employee"].values():
        every[dep] = every.get(dep, 0) + 1
        if dep is not None and hired is not None and hired.startswith(year):
            in_year[dep] = in_year.get(dep, 0) + 1
    if not in_year:
        return []
    mean = sum(in_year.values()) / len(in_year)
    return [(dep, tables["department"].get(dep), n) for dep, n in every.items() if n > mean]
