"""Full and incremental loads of the stored department, job and employee tables.

**Full load.** Each historical table is checked with one aggregate pass
(NULL or repeated keys, missing names, over-long text, unknown references);
tables that pass are stored as they are, the others end empty, and the
offending rows are kept for repair.

**Incremental load.** Logged calls, ordered by ``(requested_at, request_id)``,
each apply their request's department, job and employee file as validated
upserts. A call-by-call loop would need one Spark job per call, so the load is
computed for a whole set of calls at once instead:

* a file's schema and constraint checks depend only on the file, so they are
  one aggregation over all parsed upload rows;
* whether a file is missing depends only on the call's time;
* keys are never deleted, so a dimension id exists at a call exactly when it
  was stored before the set or an accepted dimension file of an earlier (or
  the same) call carries it. The reference check of an employee file at a
  call is then "the latest first-appearance among its ids is not after the
  call", one join and one aggregation per file;
* the tables after the set hold, per key, the write of the last accepted call,
  which is an aggregation by key and an anti-join upsert.

Chaining the set-based pass over consecutive chunks of calls gives the same
result as one pass over all of them, which is what resumable and streaming
loads use. Every chunk is published atomically through ``TableStore``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.functions.text import int_value, rtrim_length
from roster.operators.keys import flag_membership, latest_per_key, upsert
from roster.session import stored
from roster.sources.csv_files import csv_bytes, read_csv
from roster.sources.csv_lines import field, row_checks, scan_lines
from roster.sources.store import TableStore
from roster.sources.tables import Inputs
from roster.specs import DEPARTMENT, DIMENSIONS, EMPLOYEE, JOB, SPECS, TableSpec

DEPARTMENT_SCHEMA = "department_id BIGINT, department STRING"
JOB_SCHEMA = "job_id BIGINT, job STRING"
EMPLOYEE_SCHEMA = "employee_id BIGINT, name STRING, datetime STRING, department_id BIGINT, job_id BIGINT"
SCHEMAS = {"department": DEPARTMENT_SCHEMA, "job": JOB_SCHEMA, "employee": EMPLOYEE_SCHEMA}

FULL_REPORT_SCHEMA = "table_name STRING, status STRING, rows_read BIGINT, rows_stored BIGINT"
LOAD_REPORT_SCHEMA = (
    "request_id BIGINT, requested_at TIMESTAMP_NTZ, file_id BIGINT, target STRING, status STRING, "
    "rows_read BIGINT, rows_inserted BIGINT, rows_updated BIGINT"
)
EMPLOYEE_WRITES_SCHEMA = (
    "employee_id BIGINT, name STRING, datetime STRING, department_id BIGINT, job_id BIGINT, "
    "requested_at TIMESTAMP_NTZ, request_id BIGINT, file_id BIGINT, inserted BOOLEAN"
)
DIMENSION_WRITES_SCHEMA = (
    "target STRING, id BIGINT, name STRING, requested_at TIMESTAMP_NTZ, request_id BIGINT, "
    "file_id BIGINT, inserted BOOLEAN"
)
REJECTED_LINES_SCHEMA = (
    "request_id BIGINT, requested_at TIMESTAMP_NTZ, file_id BIGINT, line_no INT, target STRING, "
    "raw STRING, status STRING, line_ok BOOLEAN"
)
REJECTIONS = ("schema_mismatch", "constraint_violation", "fk_violation")

# Stored tables: the state after the loads and the state the full load left.
STATE_TABLES = ("department", "job", "employee")
BASE_TABLES = {"department": "base_department", "job": "base_job", "employee": "base_employee"}


@dataclass
class LoadState:
    department: DataFrame
    job: DataFrame
    employee: DataFrame

    @classmethod
    def read(cls, store: TableStore) -> "LoadState":
        return cls(
            department=store.read("department", DEPARTMENT_SCHEMA),
            job=store.read("job", JOB_SCHEMA),
            employee=current_employee(store),
        )

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


# Accepted employee writes not yet folded into the stored employee table.
PENDING = "pending_employee_writes"
# Tables computed from the state and the logs. Applying calls drops them, and
# the next reader writes them anew.
DERIVED = ("employee_history", "dimension_history", "quarantine")


def current_employee(store: TableStore) -> DataFrame:
    """The employee table with pending writes applied as it is read.

    Chunked and streaming loads append each chunk's writes instead of
    rewriting the whole table; the table is rewritten once at the end
    (``materialize_employee``). Until then, readers see the same rows through
    this upsert of the latest pending write per key.
    """
    stored = store.read("employee", EMPLOYEE_SCHEMA)
    if not store.has(PENDING):
        return stored
    pending = store.read(PENDING, EMPLOYEE_WRITES_SCHEMA)
    return upsert(stored, latest_per_key_of_writes(pending), "employee_id")


def latest_per_key_of_writes(writes: DataFrame) -> DataFrame:
    """The employee rows left by a set of writes: the latest write of each key."""
    order = F.struct("requested_at", "request_id")
    return latest_per_key(writes, "employee_id", order, list(EMPLOYEE.value_columns))


def materialize_employee(store: TableStore, meta: dict | None = None) -> None:
    """Fold pending writes into the stored employee table, rewriting the buckets with a written key."""
    if not store.has(PENDING):
        return
    pending = store.read(PENDING, EMPLOYEE_WRITES_SCHEMA)
    paths = store.stage_writes("employee", pending, EMPLOYEE.key, F.struct("requested_at", "request_id"))
    store.publish(replace={"employee": paths}, reset=(PENDING,), meta=meta if meta is not None else store.meta)


# --------------------------------------------------------------------------
# full load
# --------------------------------------------------------------------------

def _table_findings(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame] | None = None) -> dict:
    """Counts of each constraint breach, from one aggregation.

    With ``parents``, rows whose foreign key is set but absent from its
    parent are counted in the same pass (the parents' keys are joined on).
    """
    key = F.col(spec.key)
    aggs = [
        F.count("*").alias("rows"),
        F.count_if(key.isNull()).alias("null_keys"),
        (F.count(key) - F.count_distinct(key)).alias("repeated"),
    ]
    for col in spec.required:
        aggs.append(F.count_if(F.col(col).isNull()).alias(f"missing_{col}"))
    for col, limit in spec.max_lengths.items():
        aggs.append(F.count_if(rtrim_length(F.col(col)) > limit).alias(f"long_{col}"))
    if parents:
        for fk in spec.foreign_keys:
            keys = parents[fk.parent].select(F.col(fk.parent_key).alias(fk.column))
            df = flag_membership(df, fk.column, keys, f"_has_{fk.column}")
            aggs.append(
                F.count_if(F.col(fk.column).isNotNull() & ~F.col(f"_has_{fk.column}")).alias(f"orphan_{fk.column}")
            )
    return df.agg(*aggs).first().asDict()


def offending_rows(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rows of ``df`` that break a constraint of ``spec``, with the reasons.

    Repeated keys are found by a partial aggregation and joined back, so a
    heavily repeated key never gathers its rows into one task.
    """
    key = spec.key
    repeated = (
        df.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1")
        .select(key, F.lit(True).alias("_repeated"))
    )
    rows = df.join(repeated, key, "left")
    reasons = [
        F.when(F.col(key).isNull(), F.lit("null_key")),
        F.when(F.col("_repeated"), F.lit("repeated_key")),
    ]
    reasons += [F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in spec.required]
    reasons += [F.when(rtrim_length(F.col(c)) > n, F.lit(f"too_long_{c}")) for c, n in spec.max_lengths.items()]
    if parents:
        for fk in spec.foreign_keys:
            keys = parents[fk.parent].select(F.col(fk.parent_key).alias(fk.column))
            rows = flag_membership(rows, fk.column, keys, f"_has_{fk.column}")
            reasons.append(F.when(F.col(fk.column).isNotNull() & ~F.col(f"_has_{fk.column}"),
                                  F.lit(f"unknown_{fk.column}")))
    return _rejects(rows, spec, F.filter(F.array(*reasons), lambda r: r.isNotNull()))


def _rejects(rows: DataFrame, spec: TableSpec, reasons: Column) -> DataFrame:
    return rows.select(
        F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("key"),
        reasons.alias("reasons"), F.to_json(F.struct(*[F.col(c) for c in spec.columns])).alias("row"),
    ).filter(F.size("reasons") > 0)


def _passes(findings: dict) -> bool:
    return all(v == 0 for k, v in findings.items() if k != "rows")


def full_load(spark: SparkSession, inputs: Inputs, store: TableStore, all_or_nothing: bool = False) -> DataFrame:
    """Replace the stored tables from the historical export; returns the load report.

    Departments, then jobs, then employees. A rejected dimension makes the
    employees ``skipped``. With ``all_or_nothing`` nothing is published unless
    all three tables pass; otherwise rejected and skipped tables end empty.
    """
    sources = {
        "department": inputs.dept_hist.select(*DEPARTMENT.columns),
        "job": inputs.job_hist.select(*JOB.columns),
        "employee": inputs.hire_hist.select(*EMPLOYEE.columns),
    }
    return _replace_tables(spark, sources, store, {}, all_or_nothing)


def full_load_csv(
    spark: SparkSession, paths: dict[str, str], store: TableStore, all_or_nothing: bool = False
) -> DataFrame:
    """The full load from headerless CSV files, a path for each of department, job and employee.

    If a dimension's file is ``missing`` or ``empty`` (only blank lines), no
    table changes. Without employee rows the dimensions are replaced and the
    employee table ends empty. A row with another number of fields than the
    table has columns, or with an id that is no integer, rejects its file as
    ``schema_mismatch``. A quoted field may span lines and keeps its line breaks.
    """
    sources, read, known, misfits = {}, {}, {}, []
    for name, spec in SPECS.items():
        sources[name], read[name] = spark.createDataFrame([], SCHEMAS[name]), 0
        if csv_bytes(spark, paths[name]) is None:
            known[name] = "missing"
            continue
        rows = stored(read_csv(spark, paths[name], spec, multi_line=True), f"{name}-csv")
        faults = {"wrong_fields": F.col("_fields") != len(spec.columns), "bad_id": F.col("_bad_ids")}
        found = F.filter(F.array(*[F.when(bad, F.lit(fault)) for fault, bad in faults.items()]), lambda r: r.isNotNull())
        unfit = _rejects(rows, spec, found)
        read[name], count = rows.agg(F.count("*"), F.count_if(F.size(found) > 0)).first()
        if count or not read[name]:
            known[name] = "schema_mismatch" if count else "empty"
        if count:
            misfits.append(unfit)
        sources[name] = rows.select(*spec.columns)
    absent = {name: status for name, status in known.items() if status in ("missing", "empty")}
    if any(spec.name in absent for spec in DIMENSIONS):
        report = [(name, absent.get(name, "skipped"), read[name], 0) for name in STATE_TABLES]
        return spark.createDataFrame(report, FULL_REPORT_SCHEMA)
    return _replace_tables(spark, sources, store, known, all_or_nothing, misfits)


def _replace_tables(
    spark: SparkSession, sources: dict[str, DataFrame], store: TableStore, known: dict[str, str], all_or_nothing: bool,
    misfits: list[DataFrame] | None = None,
) -> DataFrame:
    """Check and publish the three tables.

    ``known`` holds the outcome of those already found unfit, and ``misfits``
    the rows that made them so.
    """
    status, read = dict(known), {}
    for spec in DIMENSIONS:
        f = _table_findings(sources[spec.name], spec)
        read[spec.name] = f["rows"]
        status.setdefault(spec.name, "loaded" if _passes(f) else "constraint_violation")
    emp = sources["employee"]
    f = _table_findings(emp, EMPLOYEE, sources)
    read["employee"] = f["rows"]
    orphans = {k: v for k, v in f.items() if k.startswith("orphan_")}
    checks = {k: v for k, v in f.items() if not k.startswith("orphan_")}
    if any(status[s.name] != "loaded" for s in DIMENSIONS):
        status["employee"] = known.get("employee", "skipped")
    elif "employee" in known:
        pass
    elif not _passes(checks):
        status["employee"] = "constraint_violation"
    elif any(orphans.values()):
        status["employee"] = "fk_violation"
    else:
        status["employee"] = "loaded"

    all_pass = all(s == "loaded" for s in status.values())
    report_rows = [
        (t, status[t], int(read[t]), int(read[t]) if status[t] == "loaded" and (all_pass or not all_or_nothing) else 0)
        for t in STATE_TABLES
    ]
    report = spark.createDataFrame(report_rows, FULL_REPORT_SCHEMA)
    replace = {"full_load_report": store.stage("full_load_report", report)}
    rejected = (misfits or []) + [
        offending_rows(sources[t], SPECS[t], sources if t == "employee" else None)
        for t in STATE_TABLES if status[t] in ("constraint_violation", "fk_violation")
    ]
    if rejected:
        out = rejected[0]
        for r in rejected[1:]:
            out = out.unionByName(r)
        replace["full_load_rejects"] = store.stage("full_load_rejects", out)
    if all_or_nothing and not all_pass:
        store.publish(replace=replace, meta=store.meta)
        return report
    for t in STATE_TABLES:
        df = sources[t] if status[t] == "loaded" else spark.createDataFrame([], SCHEMAS[t])
        path = store.stage(t, df)  # as it comes: the first upsert puts employees into buckets
        replace[t] = path
        replace[BASE_TABLES[t]] = path
    store.publish(
        replace=replace,
        reset=(*PUBLISHED_LOGS, *DERIVED, PENDING),
        meta={"step": "full_load", "published": True},
    )
    return report


# --------------------------------------------------------------------------
# incremental load
# --------------------------------------------------------------------------

def parse_upload_rows(upload_line: DataFrame, upload_file: DataFrame) -> DataFrame:
    """Every non-blank upload line parsed and checked in its target's layout.

    One row per line with the raw text, the key (field 1 as an integer), the
    typed columns, the row-level check flags of ``row_checks``, and
    ``key_rows``: how many rows of the file carry the same key.
    """
    checked = row_checks(scan_lines(upload_line, upload_file, keep_raw=True))
    is_emp = F.col("target") == EMPLOYEE.name
    rows = checked.select(
        "file_id", "line_no", "target", "raw", "n_fields", "key",
        field(2).alias("name"),
        F.when(is_emp, field(3)).alias("datetime"),
        F.when(is_emp, int_value(field(4))).alias("department_id"),
        F.when(is_emp, int_value(field(5))).alias("job_id"),
        "shape_bad", "id_bad", "required_null", "too_long",
    )
    keyed = F.col("key").isNotNull()
    repeated = rows.filter(keyed).groupBy("file_id", "key").agg(F.count("*").alias("key_rows")).filter("key_rows > 1")
    # stored, so that Spark knows how few they are and leaves the lines where they are
    joined = rows.join(stored(repeated, "repeated-keys"), ["file_id", "key"], "left")
    return joined.withColumn("key_rows", F.when(keyed, F.coalesce("key_rows", F.lit(1).cast("bigint"))))


def file_checks(rows: DataFrame) -> DataFrame:
    """Per file: non-blank rows and whether the schema and constraint steps fail."""
    return rows.groupBy("file_id").agg(
        F.count("*").alias("rows_read"),
        F.count_if(F.col("shape_bad") | F.col("id_bad")).alias("schema_bad"),
        F.count_if(
            F.col("key").isNull() | (F.col("key_rows") > 1) | F.col("required_null") | F.col("too_long")
        ).alias("constraint_bad"),
    )


def distinct_calls(load_request: DataFrame) -> DataFrame:
    """Calls: distinct (request_id, requested_at); a call logged twice is one call."""
    return load_request.select("request_id", "requested_at").distinct()


def _load_order() -> Column:
    return F.when(F.col("target") == "department", 0).when(F.col("target") == "job", 1).otherwise(2)


def _order() -> Column:
    """Position of a call's file among all files of all calls."""
    return F.struct(
        F.col("requested_at").alias("requested_at"),
        F.col("request_id").alias("request_id"),
        F.col("load_order").alias("load_order"),
    )


def _state_ids(state: LoadState) -> DataFrame:
    return state.department.select(F.lit("department").alias("target"), F.col("department_id").alias("id")).unionByName(
        state.job.select(F.lit("job").alias("target"), F.col("job_id").alias("id"))
    )


def _known_ids(state: LoadState, first_seen: DataFrame) -> DataFrame:
    """Each department and job id: is it ``stored`` in the starting tables, and where is it first seen (``avail``)?

    Stored, so that Spark knows how few they are and leaves the lines that refer to them where they are.
    """
    ids = _state_ids(state).withColumn("stored", F.lit(True)).unionByName(
        first_seen.withColumn("stored", F.lit(False)), allowMissingColumns=True
    )
    return stored(ids.groupBy("target", "id").agg(F.max("stored").alias("stored"), F.max("avail").alias("avail")), "known-ids")


class IncrementalLoader:
    """Applies sets of calls to the stored tables, one publish per set."""

    def __init__(self, spark: SparkSession, inputs: Inputs, store: TableStore):
        self.spark, self.inputs, self.store = spark, inputs, store
        # parse once and cut the lineage: every chunk and audit reuses the rows
        self.rows_path = store.stage("upload_rows", parse_upload_rows(inputs.upload_line, inputs.upload_file))
        self.rows = store.read_staged(self.rows_path)
        self.files = inputs.upload_file.select(
            "file_id", "request_id", "target", "byte_size", "arrived_at"
        ).join(file_checks(self.rows), "file_id", "left")

    def apply(self, state: LoadState, calls: DataFrame, materialize: bool = True) -> dict[str, str | list[str]]:
        """Stage the outcome of ``calls`` applied to ``state``; returns staged folders.

        With ``materialize`` the new employee table is staged too; otherwise
        the chunk's writes are only logged and applied on read.
        """
        store, rows = self.store, self.rows
        call_files = calls.join(self.files, "request_id").withColumn("load_order", _load_order())
        pre = (
            F.when(F.col("byte_size").isNull() | (F.col("arrived_at") > F.col("requested_at")), "missing")
            .when(F.coalesce(F.col("rows_read"), F.lit(0)) == 0, "empty")
            .when(F.col("schema_bad") > 0, "schema_mismatch")
            .when(F.col("constraint_bad") > 0, "constraint_violation")
        )
        call_files = call_files.withColumn("pre", pre)

        # first appearance of every dimension id added by this set of calls
        dims_ok = call_files.filter((F.col("target") != "employee") & F.col("pre").isNull())
        added = dims_ok.select("file_id", "requested_at", "request_id", "load_order").join(
            rows.select("file_id", "target", F.col("key").alias("id")), "file_id"
        )
        first_seen = added.groupBy("target", "id").agg(F.min(_order()).alias("avail"))
        known = _known_ids(state, first_seen)

        # per employee file: the latest first appearance among its ids
        emp_files = call_files.filter((F.col("target") == "employee") & F.col("pre").isNull()).select("file_id").distinct()
        emp_rows = rows.filter(F.col("target") == "employee").join(emp_files, "file_id", "left_semi")
        refs = emp_rows.select(
            "file_id",
            F.inline(F.array(
                F.struct(F.lit("department").alias("target"), F.col("department_id").alias("id")),
                F.struct(F.lit("job").alias("target"), F.col("job_id").alias("id")),
            )),
        ).filter(F.col("id").isNotNull()).distinct()
        refs = refs.join(known, ["target", "id"], "left").withColumn("stored", F.coalesce("stored", F.lit(False)))
        need = refs.groupBy("file_id").agg(
            F.count_if(~F.col("stored") & F.col("avail").isNull()).alias("unknown_refs"),
            F.max(F.when(~F.col("stored"), F.col("avail"))).alias("need"),
        )
        with_need = call_files.join(need, "file_id", "left")
        fk_ok = (F.coalesce(F.col("unknown_refs"), F.lit(0)) == 0) & (
            F.col("need").isNull() | (F.col("need") <= _order())
        )
        status = F.coalesce(
            F.col("pre"),
            F.when((F.col("target") == "employee") & ~fk_ok, "fk_violation"),
            F.lit("loaded"),
        )
        status_path = store.stage("call_status", with_need.select(
            "request_id", "requested_at", "file_id", "target", "load_order",
            status.alias("status"), F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
        ))
        call_status = store.read_staged(status_path)
        loaded = call_status.filter(F.col("status") == "loaded")

        # writes of accepted files, classified insert or update
        written = loaded.select("file_id", "requested_at", "request_id", "load_order", "target").join(
            rows.drop("target"), "file_id"
        )
        emp_writes = self._classify(
            written.filter(F.col("target") == "employee").select(
                F.col("key").alias("employee_id"), "name", "datetime", "department_id", "job_id",
                "requested_at", "request_id", "load_order", "file_id",
            ),
            ["employee_id"], state.employee.select("employee_id"),
        )
        dim_writes = self._classify(
            written.filter(F.col("target") != "employee").select(
                "target", F.col("key").alias("id"), "name", "requested_at", "request_id", "load_order", "file_id",
            ),
            ["target", "id"], _state_ids(state),
        )
        ew_path = store.stage("employee_writes", emp_writes.drop("load_order"))
        dw_path = store.stage("dimension_writes", dim_writes.drop("load_order"))
        ew, dw = store.read_staged(ew_path), store.read_staged(dw_path)

        # load report rows
        counts = ew.select("request_id", "requested_at", "file_id", "inserted").unionByName(
            dw.select("request_id", "requested_at", "file_id", "inserted")
        ).groupBy("request_id", "requested_at", "file_id").agg(
            F.count_if("inserted").alias("ins"), F.count_if(~F.col("inserted")).alias("upd")
        )
        report = call_status.join(counts, ["request_id", "requested_at", "file_id"], "left").select(
            "request_id", "requested_at", "file_id", "target", "status",
            F.when(F.col("status").isin("missing", "empty"), F.lit(0)).otherwise(F.col("rows_read")).cast("bigint").alias("rows_read"),
            F.coalesce("ins", F.lit(0)).cast("bigint").alias("rows_inserted"),
            F.coalesce("upd", F.lit(0)).cast("bigint").alias("rows_updated"),
        )

        # the tables after this set of calls: last accepted write per key
        order = F.struct("requested_at", "request_id")
        staged = {
            "load_report": store.stage("load_report", report),
            "employee_writes": ew_path,
            "dimension_writes": dw_path,
        }
        if materialize:
            pending = store.read(PENDING, EMPLOYEE_WRITES_SCHEMA).unionByName(ew)
            staged["employee"] = store.stage_writes("employee", pending, EMPLOYEE.key, order)
        for spec in DIMENSIONS:
            name_col = spec.value_columns[0]
            latest = latest_per_key(
                dw.filter(F.col("target") == spec.name).withColumnRenamed("id", spec.key)
                .withColumnRenamed("name", name_col),
                spec.key, order, [name_col],
            )
            staged[spec.name] = store.stage(spec.name, upsert(state.table(spec.name), latest, spec.key))
        staged["rejected_lines"] = store.stage("rejected_lines", self._rejected_lines(call_status, known))
        return staged

    @staticmethod
    def _classify(writes: DataFrame, keys: list[str], stored_keys: DataFrame) -> DataFrame:
        """Mark each write ``inserted`` when its key was not stored before it."""
        present = stored_keys.join(writes.select(*keys).distinct(), keys, "left_semi").withColumn("_stored", F.lit(True))
        first = writes.groupBy(*keys).agg(F.min(_order()).alias("_first"))
        return (
            writes.join(present, keys, "left").join(first, keys)
            .withColumn("inserted", F.col("_stored").isNull() & (_order() == F.col("_first")))
            .drop("_stored", "_first")
        )

    def _rejected_lines(self, call_status: DataFrame, known: DataFrame) -> DataFrame:
        """Lines of rejected files with whether each line on its own passes every check."""
        rejected = call_status.filter(F.col("status").isin(*REJECTIONS))
        lines = rejected.select("request_id", "requested_at", "file_id", "load_order", "status").join(
            self.rows, "file_id"
        )
        bad_ref = F.lit(False)
        for fk in EMPLOYEE.foreign_keys:
            at = f"_{fk.column}"
            found = known.filter(F.col("target") == fk.parent).select(F.col("id").alias(fk.column), F.struct("stored", "avail").alias(at))
            lines = lines.join(found, fk.column, "left")
            fits = F.col(f"{at}.stored") | (F.col(f"{at}.avail") <= _order())
            bad_ref |= F.col(fk.column).isNotNull() & ~F.coalesce(fits, F.lit(False))
        ok = ~(
            F.col("shape_bad") | F.col("id_bad") | F.col("key").isNull() | (F.col("key_rows") > 1)
            | F.col("required_null") | F.col("too_long") | bad_ref
        )
        return lines.select(
            "request_id", "requested_at", "file_id", "line_no", "target", "raw", "status", ok.alias("line_ok")
        )


PUBLISHED_LOGS = ("load_report", "employee_writes", "dimension_writes", "rejected_lines", "applied_calls")
APPLIED_CALLS_SCHEMA = "request_id BIGINT, requested_at TIMESTAMP_NTZ"


@dataclass
class Applied:
    """Tables before a set of calls, the folders staged for it, and whether calls applied before were applied again."""

    before: LoadState
    staged: dict[str, str | list[str]]
    repaired: bool


def _new_calls(store: TableStore, calls: DataFrame) -> DataFrame:
    applied = store.read("applied_calls", APPLIED_CALLS_SCHEMA)
    return distinct_calls(calls).join(applied, ["request_id", "requested_at"], "left_anti")


def _before(store: TableStore, since: Column) -> LoadState:
    """The current tables without the keys that writes from ``since`` on added.

    The names and employees in it are the current ones: a load looks up which
    keys are stored, and writes every key again that a later call wrote.
    """
    state = LoadState.read(store)
    added = store.read("employee_writes", EMPLOYEE_WRITES_SCHEMA).filter(since & F.col("inserted"))
    names = store.read("dimension_writes", DIMENSION_WRITES_SCHEMA).filter(since & F.col("inserted"))
    for spec in DIMENSIONS:
        ids = names.filter(F.col("target") == spec.name).select(F.col("id").alias(spec.key))
        setattr(state, spec.name, state.table(spec.name).join(ids, spec.key, "left_anti"))
    state.employee = state.employee.join(added.select("employee_id"), "employee_id", "left_anti")
    return state


def apply_new_calls(
    loader: IncrementalLoader, store: TableStore, calls: DataFrame, meta: dict, materialize: bool = False
) -> Applied | None:
    """Apply the calls not yet applied and publish the outcome; None if there are none.

    Calls later than all applied ones are applied to the current tables. If
    one is earlier, it and all calls after it are applied in order, and their
    outcome takes the place of what the logs held from that call on. An earlier
    call only adds ids, so whatever a later call wrote before, it writes again.
    """
    applied, new = store.read("applied_calls", APPLIED_CALLS_SCHEMA), _new_calls(store, calls)
    order = F.struct("requested_at", "request_id")
    last, first = applied.agg(F.max(order)).first()[0], new.agg(F.min(order)).first()[0]
    if first is None:
        return None
    repaired = last is not None and tuple(first) < tuple(last)
    state, narrow = LoadState.read(store), None
    if repaired:
        at = f"TIMESTAMP_NTZ '{first.requested_at}'"
        earlier = f"requested_at < {at} OR (requested_at = {at} AND request_id < {first.request_id})"
        since = F.expr(f"requested_at >= {at} AND NOT ({earlier})")
        state, new = _before(store, since), applied.filter(since).unionByName(new)
        narrow = dict.fromkeys(PUBLISHED_LOGS, earlier)
    staged = loader.apply(state, new, materialize=materialize)
    staged["applied_calls"] = store.stage("applied_calls", new)
    logs, replace, reset = {t: staged[t] for t in PUBLISHED_LOGS}, {t: staged[t] for t in ("department", "job")}, DERIVED
    replace["upload_rows"] = loader.rows_path
    if materialize:
        replace["employee"], reset = staged["employee"], (PENDING, *DERIVED)
    else:
        logs[PENDING] = staged["employee_writes"]
    store.publish(replace=replace, append=logs, reset=reset, meta=meta, narrow=narrow)
    return Applied(state, staged, repaired)


def incremental_load(
    spark: SparkSession, inputs: Inputs, store: TableStore,
    chunk_by: str | None = None, stop_after: int | None = None,
) -> DataFrame:
    """Apply every logged call not yet applied to the stored tables; returns the final employees.

    ``chunk_by=None`` applies them in one set-based pass. ``"month"`` (or
    ``"quarter"``, ``"year"``) applies the calls of each calendar month in turn,
    publishing after each. The store lists the calls it holds, so a rerun goes
    on after the last published month, and calls logged since are applied
    whatever their date. ``stop_after`` ends the run after that many chunks (to
    stop a run on purpose). Chunks log their employee writes and the table is
    rewritten once at the end. Starts from the tables the full load stored.
    """
    loader = IncrementalLoader(spark, inputs, store)
    if chunk_by is None:
        apply_new_calls(loader, store, inputs.load_request, {"step": "incremental"}, materialize=True)
        materialize_employee(store)
        return store.read("employee")
    unit = {"month": "month", "quarter": "quarter", "year": "year"}[chunk_by]
    chunk = F.date_trunc(unit, "requested_at")
    # the chunk list is bounded by the calendar span of the log, not its size
    chunks = sorted(row[0] for row in _new_calls(store, inputs.load_request).select(chunk).distinct().collect())
    for start in chunks[:stop_after]:
        apply_new_calls(loader, store, inputs.load_request.filter(chunk == F.lit(start)), {"step": "incremental"})
    if stop_after is not None and stop_after < len(chunks):
        return current_employee(store)
    materialize_employee(store)
    return store.read("employee")
