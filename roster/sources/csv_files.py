"""Headerless CSV files on storage, read into the raw-line layout.

The loaders work on raw lines (``file_id, line_no, raw``). This module turns
a folder or glob of CSV files into that layout, so files landing on storage
go through exactly the same reader and checks as logged uploads.

Line numbers are recovered without a per-file window: Spark splits a large
file into byte ranges read by separate tasks. Each line's position in its
split comes from the row id Spark assigns inside a task, per-split line
counts are prefix-summed per file (a small aggregate, one row per split), and
the two are added. No task ever holds more than one split.

A quoted field may span lines. Whether a line starts inside one depends on all
quotes before it in the file, so each line is read both ways: as if it started
outside a field and as if inside. Chaining these answers within a split, and
then from split to split, settles how each line really starts. Files in which no line
leaves a field open are spared this.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster.functions.text import int_text_bad, int_value
from roster.session import stored
from roster.sources.csv_lines import clean_line, is_blank, split_fields
from roster.sources.tables import Inputs
from roster.specs import SPECS, TableSpec


def csv_bytes(spark: SparkSession, path: str) -> int | None:
    """The size of the file or files at ``path``; None if there are none."""
    try:
        files = spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return files.agg(F.sum("length")).first()[0] or 0  # empty files give no row


# A line, after a comma, whose last field starts with a quote and is not closed.
_OPEN_PATTERN = r'^(?:,(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+))*+,"(?:[^"]++|"")*+\z'


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    # stored once: the positions belong to the way this one scan was split
    raw = stored(spark.read.option("lineSep", "\n").text(path).select(
        F.input_file_name().alias("path"),
        F.input_file_block_start().alias("split"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("raw"),
    ), "csv-lines")
    splits = raw.groupBy("path", "split").agg(F.count("*").alias("n"), F.min("pos").alias("first_pos"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    splits = stored(splits, "csv-splits")  # so that Spark knows how few they are and leaves the lines where they are
    line_no = (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).cast("int")
    return raw.join(splits, ["path", "split"]).select("path", "split", line_no.alias("line_no"), "raw")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path, file_id, line_no, raw`` for every line of the files under ``path``.

    ``file_id`` is a 64-bit hash of the file's path. Lines end with a line
    feed; a carriage return before it stays in ``raw``.
    """
    return _numbered_lines(spark, path).select("path", F.xxhash64("path").alias("file_id"), "line_no", "raw")


def _chain(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Turn each row's ``from_out, from_in`` into those of all rows of the group up to it.

    They tell whether one is inside a quoted field after the row, having
    started outside or inside one. Where both are equal the start no longer
    matters; a row that swaps them turns the answer round.
    """
    so_far = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    swaps = F.sum((F.col("from_out") & ~F.col("from_in")).cast("int")).over(so_far)
    settled = F.when(F.col("from_out") == F.col("from_in"), F.struct(F.col("from_out").alias("inside"), "_swaps"))
    rows = rows.withColumn("_swaps", swaps).withColumn("_settled", F.last(settled, ignorenulls=True).over(so_far))
    odd = (F.col("_swaps") - F.coalesce("_settled._swaps", F.lit(0))) % 2 == 1
    known = F.col("_settled.inside") != odd
    return rows.withColumns({"from_out": F.coalesce(known, odd), "from_in": F.coalesce(known, ~odd)}).drop("_swaps", "_settled")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``path, line_no, raw`` of every record; a quoted field may span lines and keeps its line breaks.

    ``line_no`` is the record's first line. A quote that is never closed up to
    the end of the file ends with its line.
    """
    lines = _numbered_lines(spark, path)
    text = clean_line(F.col("raw"), F.col("line_no"))
    opens = F.concat(F.lit(","), text).rlike(_OPEN_PATTERN)
    # the first line of a file starts outside a field, and so do all others if none leaves one open
    spanning = stored(lines.filter(opens).select("path").distinct(), "csv-spanning")
    plain = lines.join(spanning, "path", "left_anti").select("path", "line_no", "raw")
    lines = lines.join(spanning, "path", "left_semi").withColumns({
        "from_out": opens,
        "from_in": F.concat(F.lit(',"'), text).rlike(_OPEN_PATTERN),
    })
    split = ["path", "split"]
    lines = stored(_chain(lines, split, "line_no"), "csv-quotes")
    ends = lines.groupBy(*split).agg(*[F.max_by(c, "line_no").alias(c) for c in ("from_out", "from_in")])
    in_file, in_split = Window.partitionBy("path").orderBy("split"), Window.partitionBy(*split).orderBy("line_no")
    starts = _chain(ends, ["path"], "split").select(*split, F.lag("from_out", 1, False).over(in_file).alias("start"))
    lines = lines.join(starts, split).withColumn("ends_inside", F.when(F.col("start"), F.col("from_in")).otherwise(F.col("from_out")))
    starts_inside = F.coalesce(F.lag("ends_inside").over(in_split), F.col("start"))
    lines = stored(lines.select("path", "split", "line_no", "raw", "ends_inside", starts_inside.alias("starts_inside")), "csv-records")

    # the first line of the record that each line belongs to
    first = F.when(~F.col("starts_inside"), F.col("line_no"))
    latest = lines.groupBy(*split).agg(F.max(first).alias("last_first"), F.max_by("ends_inside", "line_no").alias("open"))
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("path")
    latest = latest.select(
        *split, F.max("last_first").over(before).alias("carried"),
        F.when(F.max_by("open", "split").over(whole), F.max("last_first").over(whole)).alias("unclosed"),
    )
    several = lines.filter(F.col("starts_inside") | F.col("ends_inside")).join(latest, split)
    record = F.coalesce(F.max(first).over(in_split), "carried")
    record = F.when(record == F.col("unclosed"), F.col("line_no")).otherwise(record)
    parts = several.select("path", record.alias("record"), "line_no", "raw").groupBy("path", "record").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "raw"))).alias("lines")
    )
    joined = parts.select("path", F.col("record").alias("line_no"), F.array_join("lines.raw", "\n").alias("raw"))
    single = lines.filter(~F.col("starts_inside") & ~F.col("ends_inside")).select("path", "line_no", "raw")
    return plain.unionByName(single).unionByName(joined)


def read_csv(spark: SparkSession, path: str, spec: TableSpec, multi_line: bool = False) -> DataFrame:
    """Rows of headerless CSV files in ``spec``'s column order.

    Missing trailing fields are NULL; id columns are parsed as 32-bit
    integer text (NULL when not integer text); ``_fields`` is the field count,
    ``_line`` the line number and ``_bad_ids`` tells whether an id is set but
    no integer, so layout faults stay visible. With ``multi_line`` a quoted
    field may span lines.
    """
    lines = read_records(spark, path) if multi_line else read_lines(spark, path)
    text = clean_line(F.col("raw"), F.col("line_no"))
    rows = lines.select("path", "line_no", text.alias("text")).filter(~is_blank(F.col("text")))
    rows = rows.withColumn("fields", split_fields(F.col("text")))
    cols, bad_ids = [], F.lit(False)
    for i, name in enumerate(spec.columns):
        value = F.get(F.col("fields"), i)
        if name in spec.id_columns:
            bad_ids = bad_ids | int_text_bad(value)
            value = int_value(value)
        cols.append(value.alias(name))
    about = {"_fields": F.size("fields"), "_path": F.col("path"), "_line": F.col("line_no"), "_bad_ids": bad_ids}
    return rows.select(*cols, *[value.alias(name) for name, value in about.items()])


def csv_call(spark: SparkSession, paths: dict[str, str], request_id: int, requested_at: dt.datetime) -> Inputs:
    """One load call whose CSV files lie on storage, laid out like the logged uploads.

    ``paths`` names one file for each table that the call brings rows for. A
    table without a path, or whose path holds nothing, is a missing file.
    """
    sizes = {target: csv_bytes(spark, paths[target]) if target in paths else None for target in SPECS}
    files = spark.createDataFrame(
        [(request_id, target, size, requested_at) for target, size in sizes.items()],
        "request_id BIGINT, target STRING, byte_size BIGINT, arrived_at TIMESTAMP_NTZ",
    ).withColumn("file_id", F.xxhash64("request_id", "target"))
    lines = spark.createDataFrame([], "file_id BIGINT, line_no INT, raw STRING")
    for target, size in sizes.items():
        if size is not None:
            file_id = F.xxhash64(F.lit(request_id).cast("long"), F.lit(target))
            lines = lines.unionByName(read_lines(spark, paths[target]).select(file_id.alias("file_id"), "line_no", "raw"))
    calls = files.select("request_id", F.col("arrived_at").alias("requested_at")).distinct()
    return Inputs(load_request=calls, upload_file=files, upload_line=lines)
