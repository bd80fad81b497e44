"""CSV files on storage read into raw lines with the right line numbers."""

from __future__ import annotations

import os
import random
import tempfile

from roster.sources import csv_files
from roster.sources.csv_files import read_csv, read_lines, read_records
from roster.specs import EMPLOYEE


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_lines_keep_numbers_and_text(spark):
    folder = tempfile.mkdtemp(prefix="roster-csv-", dir="/tmp")
    # made-up employee rows with the quirks real files carry
    _write(folder, "a.csv", '\ufeff1,Ann,2021-01-01T00:00:00Z,1,2\r\n\r\n2,"Lee, Bo",,NA,3\r\n')
    _write(folder, "b.csv", "7,x,2021-05-01T00:00:00Z,1\n8,y,bad,2.0, 4")
    got = sorted((os.path.basename(r.path), r.line_no, r.raw) for r in read_lines(spark, folder).collect())
    assert [(f, n) for f, n, _ in got] == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("b.csv", 1), ("b.csv", 2)]
    rows = sorted(tuple(r)[:6] for r in read_csv(spark, folder, EMPLOYEE).collect())
    assert rows == [
        (1, "Ann", "2021-01-01T00:00:00Z", 1, 2, 5),
        (2, "Lee, Bo", None, None, 3, 5),
        (7, "x", "2021-05-01T00:00:00Z", 1, None, 4),
        (8, "y", "bad", 2, 4, 5),
    ]


def test_line_numbers_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="roster-csv-", dir="/tmp")
    n = 30000
    _write(folder, "big.csv", "".join(f"{i},name {i},2021-01-01T00:00:00Z,1,1\n" for i in range(1, n + 1)))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        from pyspark.sql import functions as F

        splits = spark.read.text(folder).select(F.input_file_block_start()).distinct().count()
        assert splits > 1
        df = read_csv(spark, folder, EMPLOYEE)
        bad = df.filter("_line <> employee_id").count()
        assert bad == 0 and df.count() == n
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def _python_records(text):
    """Records of CSV text read character by character; an unclosed last quote ends with its line."""
    lines, found, k = text.split("\n"), [], 0
    if lines[-1] == "":
        lines.pop()

    def is_open(record):
        inside, at_start, i = False, True, 0
        while i < len(record):
            c = record[i]
            if inside:
                if c == '"' and record[i + 1 : i + 2] == '"':
                    i += 1
                elif c == '"':
                    inside = False
            elif c == '"' and at_start:
                inside, at_start = True, False
            else:
                at_start = c == ","
            i += 1
        return inside

    while k < len(lines):
        end = k
        while is_open("\n".join(lines[k : end + 1])) and end + 1 < len(lines):
            end += 1
        if is_open("\n".join(lines[k : end + 1])):
            found += [(n + 1, lines[n]) for n in range(k, len(lines))]
            break
        found.append((k + 1, "\n".join(lines[k : end + 1])))
        k = end + 1
    return found


def test_quoted_fields_span_lines_and_splits(spark):
    rng = random.Random(3)
    # made-up text of nothing but the characters that matter
    texts = ["".join(rng.choices('",a\n\r', (3, 2, 4, 2, 1), k=size)) for size in (0, 1, 40, 300, 300, 3000, 3000)]
    texts += ['1,"a\nb"\n2,"never closed\n3,c\n', '"\n' * 999, 'x,"' + "long\n" * 2000 + '",y\nz\n']
    folder = tempfile.mkdtemp(prefix="roster-csv-", dir="/tmp")
    for k, text in enumerate(texts):
        _write(folder, f"{k}.csv", text)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows = read_records(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    for k, text in enumerate(texts):
        found = sorted((r.line_no, r.raw) for r in rows if r.path.endswith(f"/{k}.csv"))
        assert found == _python_records(text)


def test_only_files_with_a_field_left_open_are_chained(spark, monkeypatch):
    chained, chain = [], csv_files._chain

    def seen(rows, group, order):
        chained.append(rows.count())
        return chain(rows, group, order)

    monkeypatch.setattr(csv_files, "_chain", seen)
    folder = tempfile.mkdtemp(prefix="roster-csv-", dir="/tmp")
    # made-up rows
    _write(folder, "plain.csv", "".join(f'{i},"name, {i}"\n' for i in range(100)))
    _write(folder, "spans.csv", '1,"a\nb"\n2,c\n')
    found = [(os.path.basename(r.path), r.line_no, r.raw) for r in read_records(spark, folder).collect()]
    assert len(found) == 102 and {r for r in found if r[0] == "spans.csv"} == {("spans.csv", 1, '1,"a\nb"'), ("spans.csv", 3, "2,c")}
    assert chained == [3, 1]  # lines, then splits
