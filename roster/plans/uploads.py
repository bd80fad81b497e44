"""Audits of the load log: upload files, their raw lines and the calls.

All functions take the ``Inputs`` of a data folder (or the individual
tables) and return lazy DataFrames. Lines are parsed once by
``scan_lines``; per-file figures are partial aggregations by ``file_id``, so
a very large file spreads over many tasks before its counts are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster.functions.text import (
    datetime_quality,
    int_text_bad,
    int_value,
    iso_instant,
    rtrim_length,
    year_of,
)
from roster.operators.keys import flag_membership, latest_per_key, upsert
from roster.sources.csv_lines import (
    clean_line,
    field,
    is_blank,
    row_checks,
    scan_lines,
    typed_employee_rows,
)
from roster.sources.tables import Inputs
from roster.specs import EMPLOYEE, SPECS


def csv_scan(inputs: Inputs) -> DataFrame:
    return scan_lines(inputs.upload_line, inputs.upload_file)


def csv_scan_typed(inputs: Inputs) -> DataFrame:
    return typed_employee_rows(csv_scan(inputs))


def _line_flags(upload_line: DataFrame) -> DataFrame:
    text = clean_line(F.col("raw"), F.col("line_no"))
    return upload_line.select(
        "file_id", "line_no", "raw", text.alias("text"), is_blank(text).alias("blank")
    )


def non_blank_lines(upload_line: DataFrame) -> DataFrame:
    """Non-blank line count per file."""
    return (
        _line_flags(upload_line)
        .groupBy("file_id")
        .agg(F.count_if(~F.col("blank")).alias("lines"))
    )


def source_preflight(inputs: Inputs) -> DataFrame:
    """Every upload file as missing (never arrived), empty (no non-blank line) or present."""
    counts = non_blank_lines(inputs.upload_line)
    files = inputs.upload_file.select("file_id", "target", "byte_size").join(counts, "file_id", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("byte_size").isNull(), "missing").when(lines == 0, "empty").otherwise("present")
    )
    return files.select(
        "file_id", "target", status.alias("status"),
        F.when(status == "present", lines).otherwise(F.lit(0).cast("bigint")).alias("lines"),
    )


def _header_of_target() -> Column:
    expr = None
    for spec in SPECS.values():
        cond = F.col("target") == spec.name
        expr = F.when(cond, spec.header) if expr is None else expr.when(cond, spec.header)
    return expr


def file_format_audit(inputs: Inputs) -> DataFrame:
    """Per file with lines: mark, CR endings, header, blank and quoted lines."""
    lines = _line_flags(inputs.upload_line)
    per_file = lines.groupBy("file_id").agg(
        F.count("*").alias("lines"),
        F.coalesce(
            F.max(F.when(F.col("line_no") == 1, F.col("raw").startswith("\ufeff"))), F.lit(False)
        ).alias("has_bom"),
        F.count_if(F.col("raw").endswith("\r")).alias("crlf_lines"),
        F.min(F.when(~F.col("blank"), F.struct("line_no", "text"))).alias("first"),
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(F.col("raw").contains('"')).alias("quoted_lines"),
    )
    files = inputs.upload_file.select("file_id", "target")
    joined = per_file.join(files, "file_id")
    return joined.select(
        "file_id", "target", "lines", "has_bom", "crlf_lines",
        F.coalesce(F.col("first.text") == _header_of_target(), F.lit(False)).alias("has_header"),
        "blank_lines", "quoted_lines",
    )


def _id_columns(target: Column) -> list[tuple[str, int, Column]]:
    """(column name, field position, applies) for every id column of any target."""
    out = []
    for spec in SPECS.values():
        for name in spec.id_columns:
            out.append((name, spec.columns.index(name) + 1, target == spec.name))
    return out


def schema_check(inputs: Inputs) -> DataFrame:
    """Per file and column, rows whose id text is not an integer; ``_fields`` for layout."""
    rows = row_checks(csv_scan(inputs))
    target = F.col("target")
    names = [F.when(applies & int_text_bad(field(pos)), F.lit(name)) for name, pos, applies in _id_columns(target)]
    names.append(F.when(F.col("shape_bad"), F.lit("_fields")))
    bad = rows.select("file_id", F.explode(F.filter(F.array(*names), lambda c: c.isNotNull())).alias("column_name"))
    return bad.groupBy("file_id", "column_name").agg(F.count("*").alias("bad_rows"))


def pk_violations(inputs: Inputs) -> DataFrame:
    """Keys that are NULL or repeated within one upload file."""
    scanned = csv_scan(inputs)
    keyed = scanned.select(
        "file_id", int_value(field(1)).alias("key"), int_text_bad(field(1)).alias("bad")
    ).filter(~F.col("bad"))
    counts = keyed.groupBy("file_id", "key").agg(F.count("*").alias("copies"))
    return counts.filter(F.col("key").isNull() | (F.col("copies") >= 2))


def required_violations(inputs: Inputs) -> DataFrame:
    """Department and job rows whose name is missing."""
    scanned = csv_scan(inputs)
    return scanned.filter((F.col("target") != EMPLOYEE.name) & field(2).isNull()).select(
        "file_id", "line_no", "target", int_value(field(1)).alias("key")
    )


def domain_violations(inputs: Inputs) -> DataFrame:
    """Values outside their column's domain, one row per row and broken column."""
    scanned = csv_scan(inputs)
    target = F.col("target")
    checks = []
    for name, pos, applies in _id_columns(target):
        checks.append((name, pos, applies & int_text_bad(field(pos))))
    for spec in SPECS.values():
        for name, limit in spec.max_lengths.items():
            pos = spec.columns.index(name) + 1
            checks.append((name, pos, (target == spec.name) & F.coalesce(rtrim_length(field(pos)) > limit, F.lit(False))))
    found = F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("column_name"), field(pos).alias("value")))
        for name, pos, cond in checks
    ])
    return scanned.select(
        "file_id", "line_no", F.explode(F.filter(found, lambda c: c.isNotNull())).alias("v")
    ).select("file_id", "line_no", "v.column_name", "v.value")


def conflicting_upload_keys(inputs: Inputs) -> DataFrame:
    """Keys sent twice in one file with different field lists."""
    scanned = csv_scan(inputs)
    keyed = scanned.select("file_id", int_value(field(1)).alias("key"), "fields").filter(
        F.col("key").isNotNull()
    )
    per_key = keyed.groupBy("file_id", "key").agg(
        F.count("*").alias("rows"), F.count_distinct(F.to_json("fields")).alias("variants")
    )
    return per_key.filter(F.col("variants") > 1)


def duplicate_upload_rows(inputs: Inputs) -> DataFrame:
    """Rows sent more than once (same target and parsed fields)."""
    scanned = csv_scan(inputs)
    groups = scanned.groupBy("target", "fields").agg(
        F.count("*").alias("copies"),
        F.count_distinct("file_id").alias("files"),
        F.min(F.struct("file_id", "line_no")).alias("first"),
    )
    return groups.filter(F.col("copies") >= 2).select(
        "target", "fields",
        F.col("first.file_id").alias("first_file_id"),
        F.col("first.line_no").alias("first_line_no"),
        "copies", "files",
    )


def upsert_classify(inputs: Inputs) -> DataFrame:
    """Incoming employee keys marked insert (new) or update (already historical)."""
    typed = csv_scan_typed(inputs).filter(F.col("employee_id").isNotNull())
    keys = typed.groupBy("employee_id").agg(
        F.count_distinct("file_id").alias("files"), F.count("*").alias("rows")
    )
    flagged = flag_membership(keys, "employee_id", inputs.hire_hist, "stored")
    return flagged.select(
        "employee_id",
        F.when(F.col("stored"), "update").otherwise("insert").alias("action"),
        "files", "rows",
    )


def first_calls(load_request: DataFrame) -> DataFrame:
    """Earliest requested_at of every logged request."""
    return load_request.groupBy("request_id").agg(F.min("requested_at").alias("first_call"))


def late_files(inputs: Inputs) -> DataFrame:
    """Files that landed after their request's first call, and the call that took them."""
    files = inputs.upload_file.filter(F.col("arrived_at").isNotNull()).select(
        "file_id", "request_id", "target", "arrived_at"
    )
    calls = files.join(inputs.load_request.select("request_id", "requested_at"), "request_id")
    per_file = calls.groupBy("file_id", "request_id", "target", "arrived_at").agg(
        F.min("requested_at").alias("first_call"),
        F.min(F.when(F.col("requested_at") >= F.col("arrived_at"), F.col("requested_at"))).alias(
            "picked_up_at"
        ),
    )
    late = per_file.filter(F.col("arrived_at") > F.col("first_call"))
    return late.select(
        "file_id", "request_id", "target", "first_call", "arrived_at", "picked_up_at",
        F.timestamp_diff("SECOND", F.col("first_call"), F.col("arrived_at")).alias("delay_seconds"),
    )


def request_retry_audit(inputs: Inputs) -> DataFrame:
    """Requests called or logged more than once."""
    per = inputs.load_request.groupBy("request_id").agg(
        F.count("*").alias("logged_rows"),
        F.count_distinct("requested_at").alias("calls"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.count_distinct("requested_by").alias("callers"),
    )
    return per.filter(F.col("logged_rows") >= 2)


def _lines_per_file(upload_line: DataFrame) -> DataFrame:
    return upload_line.groupBy("file_id").agg(F.count("*").alias("lines"))


def caller_activity(inputs: Inputs) -> DataFrame:
    """Calls, files, lines and missing files per caller and month."""
    calls = inputs.load_request.select("request_id", "requested_at", "requested_by").distinct()
    files = inputs.upload_file.select("file_id", "request_id", "byte_size").join(
        _lines_per_file(inputs.upload_line), "file_id", "left"
    )
    per_request = files.groupBy("request_id").agg(
        F.count("*").alias("files"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.count_if(F.col("byte_size").isNull()).alias("missing_files"),
    )
    joined = calls.join(per_request, "request_id", "left")
    zero = F.lit(0)
    return joined.groupBy(
        "requested_by", F.trunc("requested_at", "month").cast("date").alias("month")
    ).agg(
        F.count("*").alias("calls"),
        F.coalesce(F.sum("files"), zero).cast("bigint").alias("files"),
        F.coalesce(F.sum("lines"), zero).cast("bigint").alias("lines"),
        F.coalesce(F.sum("missing_files"), zero).cast("bigint").alias("missing_files"),
    )


def upload_volume_by_day(inputs: Inputs) -> DataFrame:
    """Arriving files, lines and bytes per day and target, with late arrivals."""
    files = inputs.upload_file.filter(F.col("arrived_at").isNotNull())
    files = files.join(first_calls(inputs.load_request), "request_id", "left").join(
        _lines_per_file(inputs.upload_line), "file_id", "left"
    )
    return files.groupBy(F.to_date("arrived_at").alias("day"), "target").agg(
        F.count("*").alias("files"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.sum("byte_size").cast("bigint").alias("bytes"),
        F.count_if(F.col("arrived_at") > F.col("first_call")).alias("late_files"),
    )


def employee_latest_state(inputs: Inputs) -> DataFrame:
    """Historical employees with every well-formed upload row applied, latest winning."""
    typed = csv_scan_typed(inputs).filter(F.col("type_ok") & F.col("employee_id").isNotNull())
    files = inputs.upload_file.filter(F.col("byte_size").isNotNull()).select("file_id", "request_id")
    ordered = typed.join(files, "file_id").join(first_calls(inputs.load_request), "request_id")
    order = F.struct("first_call", "request_id", "line_no")
    values = list(EMPLOYEE.value_columns)
    latest = latest_per_key(ordered, "employee_id", order, values)
    return upsert(inputs.hire_hist.select(*EMPLOYEE.columns), latest, "employee_id")


def date_quality_profile(inputs: Inputs) -> DataFrame:
    """Datetime texts per source, class and year."""
    hist = inputs.hire_hist.select(F.lit("hist").alias("source"), "datetime")
    upload = csv_scan_typed(inputs).select(F.lit("upload").alias("source"), "datetime")
    values = hist.unionByName(upload)
    return values.groupBy(
        "source",
        datetime_quality(F.col("datetime")).alias("class"),
        year_of(F.col("datetime")).alias("year"),
    ).agg(F.count("*").alias("rows"))


def hire_datetime_parse(inputs: Inputs) -> DataFrame:
    """Historical hire times as timestamps where they are real instants."""
    instant = iso_instant(F.col("datetime"))
    return inputs.hire_hist.select(
        "employee_id", "datetime",
        instant.alias("hired_at"),
        F.to_date(instant).alias("hire_date"),
        datetime_quality(F.col("datetime")).alias("quality"),
    )


def column_profile(inputs: Inputs) -> DataFrame:
    """Nulls, distinct values and text lengths of each hire_hist column."""
    e = inputs.hire_hist
    limits = EMPLOYEE.max_lengths
    aggs = []
    for c in EMPLOYEE.columns:
        text = F.col(c).cast("string")
        over = F.count_if(rtrim_length(text) > limits[c]) if c in limits else F.lit(0).cast("bigint")
        aggs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.count("*").alias("rows"),
            F.count_if(F.col(c).isNull()).alias("nulls"),
            F.count_distinct(F.col(c)).alias("distinct_values"),
            F.min(F.length(text)).alias("min_length"),
            F.max(F.length(text)).alias("max_length"),
            over.alias("over_limit"),
        ).alias(c))
    one = e.agg(*aggs)
    return one.select(F.inline(F.array(*[F.col(c) for c in EMPLOYEE.columns])))
