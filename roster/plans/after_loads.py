"""Questions about the stored tables and the history the loads left behind.

Each function reads a ``TableStore`` after ``full_load`` and
``incremental_load`` have published into it (plus the parsed upload rows
where lines are needed) and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster.functions.text import iso_instant, year_prefix
from roster.operators.history import valid_at, versions
from roster.operators.keys import flag_membership
from roster.operators.numbering import dense_numbers
from roster.plans import loads as L
from roster.sources.csv_lines import split_fields
from roster.sources.store import TableStore
from roster.specs import EMPLOYEE, TableSpec

# commit batches of the loader
BATCH_ROWS = 1000


def derived(store: TableStore, name: str, build: Callable[[TableStore], DataFrame]) -> DataFrame:
    """The stored table ``name``, one of ``loads.DERIVED``; written by ``build`` if calls were applied since."""
    if not store.has(name):
        store.publish(replace={name: store.stage(name, build(store))}, meta=store.meta)
    return store.read(name)


def employee_change_history(store: TableStore) -> DataFrame:
    """Every state of every employee with its validity, from the stored history table."""
    return derived(store, "employee_history", _employee_versions)


def dimension_history(store: TableStore) -> DataFrame:
    """Every name of every department and job with its validity, from the stored history table."""
    return derived(store, "dimension_history", _dimension_versions)


def _employee_versions(store: TableStore) -> DataFrame:
    base = store.read("base_employee", L.EMPLOYEE_SCHEMA)
    writes = store.read("employee_writes", L.EMPLOYEE_WRITES_SCHEMA)
    return versions(base, writes, ["employee_id"], list(EMPLOYEE.value_columns)).select(
        "employee_id", "version", *EMPLOYEE.value_columns, "valid_from", "valid_to"
    )


def _dimension_versions(store: TableStore) -> DataFrame:
    base = store.read("base_department", L.DEPARTMENT_SCHEMA).select(
        F.lit("department").alias("target"), F.col("department_id").alias("id"), F.col("department").alias("name")
    ).unionByName(store.read("base_job", L.JOB_SCHEMA).select(
        F.lit("job").alias("target"), F.col("job_id").alias("id"), F.col("job").alias("name")
    ))
    writes = store.read("dimension_writes", L.DIMENSION_WRITES_SCHEMA)
    return versions(base, writes, ["target", "id"], ["name"]).select(
        "target", "id", "version", "name", "valid_from", "valid_to"
    )


def names_at_write(store: TableStore, target: str) -> DataFrame:
    """Current employee versions with the ``target`` name valid when written and now.

    ``target`` is ``department`` or ``job``. Versions whose id is NULL are
    left out; a name is NULL when the id had no version at that moment.
    """
    id_col = f"{target}_id"
    current = employee_change_history(store).filter(
        F.col("valid_to").isNull() & F.col(id_col).isNotNull()
    ).select("employee_id", id_col, F.col("valid_from").alias("written_at"))
    dims = dimension_history(store).filter(F.col("target") == target)
    names = dims.select(F.col("id").alias("_id"), F.col("name").alias("name_then"), "valid_from", "valid_to")
    then = current.join(names, (F.col(id_col) == F.col("_id")) & valid_at(F.col("written_at")), "left")
    now = dims.filter(F.col("valid_to").isNull()).select(F.col("id").alias(id_col), F.col("name").alias("name_now"))
    return then.join(now, id_col, "left").select("employee_id", id_col, "name_then", "name_now")


def department_name_at_hire(store: TableStore) -> DataFrame:
    """Current employee versions with the department name valid when written."""
    return names_at_write(store, "department").select(
        "employee_id", "department_id",
        F.col("name_then").alias("department_then"), F.col("name_now").alias("department_now"),
    )


def rename_impact(store: TableStore) -> DataFrame:
    """Stored employees whose department or job name changed after they were written.

    Name-grouped reports count such an employee under the current name; this
    lists them with both names so a reader can see what moved.
    """
    parts = {}
    for target in ("department", "job"):
        parts[target] = names_at_write(store, target).select(
            "employee_id", f"{target}_id",
            F.col("name_then").alias(f"{target}_then"), F.col("name_now").alias(f"{target}_now"),
        )
    joined = parts["department"].join(parts["job"], "employee_id", "full")
    changed = ~F.col("department_then").eqNullSafe(F.col("department_now")) | ~F.col("job_then").eqNullSafe(
        F.col("job_now")
    )
    return joined.filter(changed).select(
        "employee_id", "department_id", "department_then", "department_now", "job_id", "job_then", "job_now"
    )


def quarter_ends(first_year: int = 2021, last_year: int = 2024) -> list[dt.datetime]:
    """The last microsecond of every calendar quarter of the years."""
    out = []
    for y in range(first_year, last_year + 1):
        for m in (3, 6, 9, 12):
            nxt = dt.datetime(y + (m == 12), 1 if m == 12 else m + 1, 1)
            out.append(nxt - dt.timedelta(microseconds=1))
    return out


def headcount_as_of(store: TableStore, instants: list[dt.datetime] | None = None) -> DataFrame:
    """Stored employees per department at each instant, from the change history.

    Versions are counted by department and validity first; only these counts
    are repeated for the (few) instants they cover.
    """
    instants = instants or quarter_ends()
    # built from text: a zone-free TIMESTAMP_NTZ whatever the session time zone
    arr = F.array(*[F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in instants])
    spans = employee_change_history(store).groupBy("department_id", "valid_from", "valid_to").agg(
        F.count("*").alias("employees"),
        F.count_if(year_prefix(F.col("datetime"), 2021)).alias("hired_2021"),
    )
    covered = F.filter(
        arr,
        lambda t: (F.col("valid_from").isNull() | (F.col("valid_from") <= t))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > t)),
    )
    rows = spans.select("department_id", "employees", "hired_2021", F.explode(covered).alias("as_of"))
    return rows.groupBy("as_of", "department_id").agg(
        F.sum("employees").alias("employees"), F.sum("hired_2021").alias("hired_2021")
    )


def migration_reconciliation(store: TableStore) -> DataFrame:
    """Per stored table: initial rows, inserted and updated keys, final rows, files."""
    spark = store.spark
    report = store.read("load_report", L.LOAD_REPORT_SCHEMA)
    files = report.groupBy(F.col("target").alias("table_name")).agg(
        F.count_if(F.col("status") == "loaded").alias("files_loaded"),
        F.count_if(F.col("status").isin(*L.REJECTIONS)).alias("files_rejected"),
    )
    ew = store.read("employee_writes", L.EMPLOYEE_WRITES_SCHEMA).select(
        F.lit("employee").alias("table_name"), F.col("employee_id").alias("id"), "inserted"
    )
    dw = store.read("dimension_writes", L.DIMENSION_WRITES_SCHEMA).select(
        F.col("target").alias("table_name"), "id", "inserted"
    )
    keys = ew.unionByName(dw).groupBy("table_name").agg(
        F.count_if("inserted").alias("inserted_keys"),
        F.count_distinct(F.when(~F.col("inserted"), F.col("id"))).alias("updated_keys"),
    )
    sizes = None
    for t in L.STATE_TABLES:
        one = store.read(L.BASE_TABLES[t], L.SCHEMAS[t]).agg(F.count("*").alias("initial_rows")).select(
            F.lit(t).alias("table_name"), "initial_rows",
            store.read(t, L.SCHEMAS[t]).agg(F.count("*")).scalar().alias("final_rows"),
        )
        sizes = one if sizes is None else sizes.unionByName(one)
    zero = F.lit(0).cast("bigint")
    return sizes.join(keys, "table_name", "left").join(files, "table_name", "left").select(
        "table_name", "initial_rows",
        F.coalesce("inserted_keys", zero).alias("inserted_keys"),
        F.coalesce("updated_keys", zero).alias("updated_keys"),
        "final_rows",
        F.coalesce("files_loaded", zero).alias("files_loaded"),
        F.coalesce("files_rejected", zero).alias("files_rejected"),
    )


def calls_by_status(store: TableStore) -> DataFrame:
    """Per call of the incremental load, its files counted by outcome."""
    report = store.read("load_report", L.LOAD_REPORT_SCHEMA)
    status = F.col("status")
    return report.groupBy("request_id", "requested_at").agg(
        F.count("*").alias("files"),
        F.count_if(status == "loaded").alias("loaded"),
        F.count_if(status == "missing").alias("missing"),
        F.count_if(status == "empty").alias("empty"),
        F.count_if(status.isin(*L.REJECTIONS)).alias("rejected"),
        F.sum("rows_inserted").alias("rows_inserted"),
        F.sum("rows_updated").alias("rows_updated"),
    )


def upsert_batches(store: TableStore, upload_rows: DataFrame) -> DataFrame:
    """Commit batches of at most 1,000 rows for every loaded employee file and call."""
    report = store.read("load_report", L.LOAD_REPORT_SCHEMA)
    loaded = report.filter((F.col("status") == "loaded") & (F.col("target") == "employee")).select(
        "request_id", "requested_at", "file_id"
    )
    lines = upload_rows.join(loaded.select("file_id").distinct(), "file_id", "left_semi").select("file_id", "line_no")
    numbered = dense_numbers(lines, "file_id", "line_no")
    batches = numbered.groupBy("file_id", (F.floor((F.col("rn") - 1) / BATCH_ROWS) + 1).cast("int").alias("batch_no")).agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"), F.count("*").alias("rows")
    )
    return loaded.join(batches, "file_id").select(
        "request_id", "requested_at", "file_id", "batch_no", "first_line", "last_line", "rows"
    )


def fk_violations(store: TableStore, upload_rows: DataFrame) -> DataFrame:
    """Employee upload rows whose department or job id is in no stored dimension."""
    emp = upload_rows.filter(F.col("target") == "employee").select(
        "file_id", "line_no", F.col("key").alias("employee_id"), "department_id", "job_id"
    )
    emp = flag_membership(emp, "department_id", store.read("department", L.DEPARTMENT_SCHEMA), "_d")
    emp = flag_membership(emp, "job_id", store.read("job", L.JOB_SCHEMA), "_j")
    bad_d = F.col("department_id").isNotNull() & ~F.col("_d")
    bad_j = F.col("job_id").isNotNull() & ~F.col("_j")
    return emp.filter(bad_d | bad_j).select(
        "file_id", "line_no", "employee_id", "department_id", "job_id",
        bad_d.alias("bad_department"), bad_j.alias("bad_job"),
    )


def file_rejection_reasons(store: TableStore, upload_rows: DataFrame) -> DataFrame:
    """Per upload file, rows breaking each check, not only the first that failed.

    Counts rows with the wrong field count, id text that is not an integer, a
    missing or unreadable key, a key shared with another row of the file, a
    missing dimension name, over-long text, and (employee files) a department
    or job id absent from the stored dimensions. Files breaking nothing are
    left out.
    """
    rows = flag_membership(upload_rows, "department_id", store.read("department", L.DEPARTMENT_SCHEMA), "_d")
    rows = flag_membership(rows, "job_id", store.read("job", L.JOB_SCHEMA), "_j")
    unknown = (F.col("department_id").isNotNull() & ~F.col("_d")) | (F.col("job_id").isNotNull() & ~F.col("_j"))
    counts = rows.groupBy("file_id", "target").agg(
        F.count("*").alias("rows"),
        F.count_if("shape_bad").alias("wrong_fields"),
        F.count_if("id_bad").alias("bad_ids"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("key_rows") > 1).alias("repeated_keys"),
        F.count_if("required_null").alias("missing_names"),
        F.count_if("too_long").alias("too_long"),
        F.count_if(unknown).alias("unknown_refs"),
    )
    checks = ["wrong_fields", "bad_ids", "null_keys", "repeated_keys", "missing_names", "too_long", "unknown_refs"]
    return counts.filter(F.greatest(*[F.col(c) for c in checks]) > 0)


def rejected_files(store: TableStore) -> DataFrame:
    """Files whose last call rejected them: ``file_id, requested_at, request_id, status`` of that call."""
    report = store.read("load_report", L.LOAD_REPORT_SCHEMA)
    last = report.groupBy("file_id").agg(F.max(F.struct("requested_at", "request_id", "status")).alias("_last"))
    return last.select("file_id", "_last.*").filter(F.col("status").isin(*L.REJECTIONS))


def quarantine_rows(store: TableStore) -> DataFrame:
    """Lines of files whose last call rejected them, with the reason and a per-line verdict."""
    lines = store.read("rejected_lines", L.REJECTED_LINES_SCHEMA)
    return lines.join(rejected_files(store), ["file_id", "requested_at", "request_id"], "left_semi").select(
        "file_id", "line_no", "target", "raw", "status", "line_ok"
    )


def late_hire_rows(store: TableStore) -> DataFrame:
    """Loaded employee rows per hire quarter, on time or after the quarter closed."""
    writes = store.read("employee_writes", L.EMPLOYEE_WRITES_SCHEMA)
    hired = writes.select("requested_at", iso_instant(F.col("datetime")).alias("hired_at")).filter(
        F.col("hired_at").isNotNull()
    )
    q_start = F.date_trunc("quarter", "hired_at")
    q_end = F.add_months(q_start, 3).cast("timestamp_ntz")
    late = F.col("requested_at") >= q_end
    return hired.groupBy(
        F.year("hired_at").alias("year"), F.quarter("hired_at").alias("quarter")
    ).agg(
        F.count_if(~late).alias("on_time"),
        F.count_if(late).alias("late"),
        F.max(F.when(late, F.timestamp_diff("DAY", F.col("hired_at"), F.col("requested_at")))).alias("max_lag_days"),
    )


def department_headcount(store: TableStore) -> DataFrame:
    """Stored employees per department, with the last call that changed the count.

    Every write moves at most one employee: an insert adds one to its
    department, an update that changes ``department_id`` moves one. The net
    move per department and call tells which calls changed a count.
    """
    base = store.read("base_employee", L.EMPLOYEE_SCHEMA).select(
        "employee_id", "department_id",
        F.lit(None).cast("timestamp_ntz").alias("requested_at"), F.lit(None).cast("bigint").alias("request_id"),
    )
    writes = store.read("employee_writes", L.EMPLOYEE_WRITES_SCHEMA)
    touched = writes.select("employee_id").distinct()
    seq = base.join(touched, "employee_id", "left_semi").unionByName(
        writes.select("employee_id", "department_id", "requested_at", "request_id")
    )
    w = Window.partitionBy("employee_id").orderBy(
        F.col("requested_at").asc_nulls_first(), F.col("request_id").asc_nulls_first()
    )
    steps = seq.select(
        "*", F.lag("department_id").over(w).alias("prev"), F.row_number().over(w).alias("pos")
    ).filter(F.col("requested_at").isNotNull())
    first = F.col("pos") == 1
    moved = ~F.col("department_id").eqNullSafe(F.col("prev"))
    deltas = steps.filter(first | moved).select(
        "requested_at", "request_id",
        F.inline(F.array(
            F.struct(F.col("department_id").alias("department_id"), F.lit(1).alias("delta")),
            F.struct(F.col("prev").alias("department_id"), F.when(first, 0).otherwise(-1).alias("delta")),
        )),
    )
    changes = (
        deltas.groupBy("department_id", "requested_at", "request_id").agg(F.sum("delta").alias("net"))
        .filter(F.col("net") != 0)
        .groupBy("department_id").agg(F.max("requested_at").alias("last_change"))
    )
    counts = L.current_employee(store).groupBy("department_id").agg(F.count("*").alias("employees"))
    # NULL is a department group too, so the join is null-safe
    joined = counts.join(
        changes.withColumnRenamed("department_id", "_d"),
        counts["department_id"].eqNullSafe(F.col("_d")), "left",
    )
    return joined.select("department_id", "employees", "last_change")


# -- exports ---------------------------------------------------------------

# One record: text up to a line break outside quotes.
_RECORD_PATTERN = r'(?:[^"\n]++|"(?:[^"]++|"")*+"?)++'


def _csv_field(c: Column) -> Column:
    """A value in CSV form: quoted (inner quotes doubled) when it needs it."""
    text = c.cast("string")
    needs = text.rlike('[,"\\r\\n]') | text.startswith(" ") | text.endswith(" ") | (text == "")
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs, quoted).otherwise(text)


def csv_records(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Each row as text in the source layout: NULL is an empty field, and text is quoted where it needs to be."""
    return table.select(F.concat_ws(",", *[_csv_field(F.col(c)) for c in spec.columns]).alias("value"))


def export_employees(employee: DataFrame, path: str) -> None:
    """Headerless CSV files in the source layout, at most 1,000 rows per file."""
    csv_records(employee, EMPLOYEE).write.option("maxRecordsPerFile", BATCH_ROWS).text(path)


def read_exported_employees(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with the upload reader's rules; quoted fields may span lines.

    The files are read whole, as none holds more than ``BATCH_ROWS`` rows.
    """
    files = spark.read.text(path, wholetext=True)
    records = files.select(F.explode(F.regexp_extract_all("value", F.lit(_RECORD_PATTERN), F.lit(0))).alias("record"))
    fields = records.select(split_fields(F.col("record")).alias("fields"))
    values = {name: F.get("fields", F.lit(i)) for i, name in enumerate(EMPLOYEE.columns)}
    return fields.select(*[(v.try_cast("long") if c in EMPLOYEE.id_columns else v).alias(c) for c, v in values.items()])


# Report CSV: NULL is written as \N and an empty string as "", so the two
# stay apart when read back; spaces are kept and embedded line breaks quoted.
_CSV_COMMON = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
REPORT_CSV_WRITE = {**_CSV_COMMON, "emptyValue": '""'}
REPORT_CSV_READ = {**_CSV_COMMON, "multiLine": "true"}


def export_report(report: DataFrame, path: str) -> None:
    """Write a sorted report as header-bearing CSV, one part file per sorted range.

    Part files are numbered in sort order by the writer, so the row order is
    the file-name order followed by the order inside each file.
    """
    writer = report.write.options(**REPORT_CSV_WRITE)
    writer.csv(path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an exported report back, in its written order."""
    df = spark.read.options(**REPORT_CSV_READ).schema(schema).csv(path)
    return (
        df.withColumn("_file", F.input_file_name())
        .withColumn("_pos", F.monotonically_increasing_id())
        .orderBy("_file", "_pos")
        .drop("_file", "_pos")
    )
