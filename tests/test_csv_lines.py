"""The Spark CSV line reader against a plain-Python reading of the same rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roster.plans import upload_queries as UQ
from roster.sources.csv_lines import split_fields
from roster.specs import NULL_TOKENS
from tests.conftest import assert_same_rows, folder


def python_fields(raw: str, line_no: int):
    """Split one line by hand: quotes, doubled quotes, unclosed quotes, tokens."""
    text = raw
    if line_no == 1 and text.startswith("\ufeff"):
        text = text[1:]
    if text.endswith("\r"):
        text = text[:-1]
    if text.strip(" ") == "":
        return None
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            k = text.find(",", j)
            k = n if k < 0 else k
            value = "".join(buf) + text[j:k]
        else:
            k = text.find(",", i)
            k = n if k < 0 else k
            value = text[i:k]
        fields.append(None if value in NULL_TOKENS else value)
        if k >= n:
            break
        i = k + 1
    return fields


def python_int(text):
    if text is None:
        return None, False
    t = text.strip(" ")
    sign = ""
    if t[:1] in "+-" and t:
        sign, t = t[0], t[1:]
    whole, _, frac = t.partition(".")
    ok = whole.isdigit() and whole.isascii() and (frac == "" or set(frac) <= {"0"})
    if not ok:
        return None, True
    value = int(sign + whole)
    if not -2147483648 <= value <= 2147483647:
        return None, True
    return value, False


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_scan_matches_python_reading(spark, scale):
    path = folder(scale)
    lines = spark.read.parquet(f"{path}/upload_line.parquet").collect()
    targets = {r.file_id: r.target for r in spark.read.parquet(f"{path}/upload_file.parquet").collect()}
    expected = []
    for r in lines:
        f = python_fields(r.raw, r.line_no)
        if f is not None:
            expected.append((r.file_id, r.line_no, targets[r.file_id], len(f), tuple(f)))
    actual = [
        (r.file_id, r.line_no, r.target, r.n_fields, tuple(r.fields))
        for r in UQ.csv_scan(spark, path).collect()
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_scan_typed_matches_python_reading(spark, scale):
    path = folder(scale)
    expected = []
    for r in UQ.csv_scan(spark, path).filter("target = 'employee'").collect():
        f = list(r.fields) + [None] * (5 - len(r.fields))
        ids = [python_int(f[i]) for i in (0, 3, 4)]
        ok = r.n_fields == 5 and not any(bad for _, bad in ids)
        expected.append((r.file_id, r.line_no, ids[0][0], f[1], f[2], ids[1][0], ids[2][0], ok))
    actual = [tuple(r) for r in UQ.csv_scan_typed(spark, path).collect()]
    assert_same_rows(actual, expected)


def test_parser_edge_cases(spark):
    # made-up lines covering quoting, tokens and spacing rules
    cases = [
        ('a,,"b,c",d', ["a", None, "b,c", "d"]),
        (",", [None, None]),
        ('"x ""y"" z",NA', ['x "y" z', None]),
        ('"unclosed, still one', ["unclosed, still one"]),
        (" 12 , n/a ,null", [" 12 ", " n/a ", None]),
        ('"NA",""', [None, None]),
        ("\ufeffid,name\r", ["id", "name"]),
    ]
    from pyspark.sql import functions as F

    from roster.sources.csv_lines import clean_line, split_fields

    df = spark.createDataFrame([(t, 1) for t, _ in cases], "raw string, line_no int")
    got = [r.f for r in df.select(split_fields(clean_line(F.col("raw"), F.col("line_no"))).alias("f")).collect()]
    assert got == [e for _, e in cases]
    assert [python_fields(t, 1) for t, _ in cases] == [e for _, e in cases]


def test_long_quoted_fields(spark):
    long, doubled = "a" * 100_000, '""' * 10_000
    df = spark.createDataFrame([(f'1,"{long}, b",x',), (f'2,"{doubled}",y',)], "t string")
    rows = [r[0] for r in df.select(split_fields(F.col("t"))).collect()]
    assert rows == [["1", f"{long}, b", "x"], ["2", '"' * 10_000, "y"]]
