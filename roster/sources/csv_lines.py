"""Headerless CSV read from a table of raw lines.

Upload files arrive as one row per line (``file_id, line_no, raw``). These
functions parse the lines the way the loaders read CSV files: a leading
byte-order mark and one trailing CR are dropped, blank lines are skipped,
fields split at commas outside double quotes, and the missing-value tokens of
``NULL_TOKENS`` become NULL. All of it is regular-expression and
higher-order-function work that stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster.functions.text import int_text_bad, int_value, rtrim_length
from roster.specs import EMPLOYEE, NULL_TOKENS, SPECS

# One field after a comma: a quoted run (closing quote optional, then any
# text up to the next comma) or plain text up to the next comma. Each line is
# parsed with a comma put in front, so no field match is ever empty.
# Possessive repeats keep long quoted fields off the matcher's stack.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'


def clean_line(raw: Column, line_no: Column) -> Column:
    """Drop a byte-order mark on line 1 and one trailing carriage return."""
    text = F.when(line_no == 1, F.regexp_replace(raw, "^\ufeff", "")).otherwise(raw)
    return F.regexp_replace(text, "\r\\z", "")


def is_blank(text: Column) -> Column:
    """Empty or only spaces."""
    return F.trim(text) == ""


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'(?s)^"((?:[^"]++|"")*+)', 1)
    rest = F.regexp_extract(field, r'(?s)^"(?:[^"]++|"")*+"?(.*+)\z', 1)
    value = F.when(
        field.startswith('"'), F.concat(F.regexp_replace(inner, '""', '"'), rest)
    ).otherwise(field)
    return F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def split_fields(text: Column) -> Column:
    """ARRAY<STRING> of the line's fields, unquoted, with NULL tokens as NULL."""
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw_fields, _unquote)


def scan_lines(upload_line: DataFrame, upload_file: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Every non-blank upload line as ``file_id, line_no, target, n_fields, fields``.

    With ``keep_raw`` the line's original text is kept as ``raw``.
    """
    text = clean_line(F.col("raw"), F.col("line_no"))
    extra = ["raw"] if keep_raw else []
    lines = (
        upload_line.select("file_id", "line_no", *extra, text.alias("text"))
        .filter(~is_blank(F.col("text")))
    )
    files = upload_file.select("file_id", "target")
    return lines.join(files, "file_id").withColumn("fields", split_fields(F.col("text"))).select(
        "file_id", "line_no", "target", *extra,
        F.size("fields").cast("int").alias("n_fields"), "fields",
    )


def field(i: int) -> Column:
    """Field ``i`` (1-based) of ``fields``, NULL when the row is shorter."""
    return F.get(F.col("fields"), i - 1)


def typed_employee_rows(scanned: DataFrame) -> DataFrame:
    """Employee rows with the employee schema and a ``type_ok`` flag."""
    rows = scanned.filter(F.col("target") == EMPLOYEE.name)
    ids = {"employee_id": 1, "department_id": 4, "job_id": 5}
    bad_id = F.lit(False)
    for pos in ids.values():
        bad_id = bad_id | int_text_bad(field(pos))
    return rows.select(
        "file_id", "line_no",
        int_value(field(1)).alias("employee_id"),
        field(2).alias("name"),
        field(3).alias("datetime"),
        int_value(field(4)).alias("department_id"),
        int_value(field(5)).alias("job_id"),
        ((F.col("n_fields") == 5) & ~bad_id).alias("type_ok"),
    )


def _expected_fields() -> Column:
    expr = None
    for spec in SPECS.values():
        cond = F.col("target") == spec.name
        expr = F.when(cond, len(spec.columns)) if expr is None else expr.when(cond, len(spec.columns))
    return expr


def row_checks(scanned: DataFrame) -> DataFrame:
    """Per-row check flags for rows of any target, in the target's layout.

    Adds ``key`` (field 1 as an integer), ``shape_bad`` (wrong field count),
    ``id_bad`` (an id field that is not integer text), ``required_null`` (a
    dimension name missing) and ``too_long`` (a name over 50 or an employee
    datetime over 20 characters once trailing spaces are removed).
    """
    is_emp = F.col("target") == EMPLOYEE.name
    id_bad = int_text_bad(field(1)) | (
        is_emp & (int_text_bad(field(4)) | int_text_bad(field(5)))
    )
    too_long = F.coalesce(rtrim_length(field(2)) > 50, F.lit(False)) | (
        is_emp & F.coalesce(rtrim_length(field(3)) > 20, F.lit(False))
    )
    return scanned.select(
        "*",
        int_value(field(1)).alias("key"),
        (F.col("n_fields") != _expected_fields()).alias("shape_bad"),
        id_bad.alias("id_bad"),
        ((~is_emp) & field(2).isNull()).alias("required_null"),
        too_long.alias("too_long"),
    )
