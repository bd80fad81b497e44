"""Column expressions over text: integer parsing, date slicing, name folding.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it runs inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roster.specs import INT32_MAX, INT32_MIN

# Integer text: optional sign, digits, optionally a point followed only by zeros.
INT_TEXT_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"
# Hire times in full: yyyy-MM-ddTHH:mm:ssZ.
ISO_SHAPE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def int_value(text: Column) -> Column:
    """The 32-bit integer written by ``text``, or NULL when it is not integer text.

    Surrounding spaces are ignored; ``12.0`` and `` 12`` read as 12, while
    ``x``, ``2.5``, ``1e3``, ``0x1F``, ``-`` and out-of-range values do not parse.
    """
    t = F.trim(text)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("bigint")
    return F.when(t.rlike(INT_TEXT_PATTERN) & whole.between(INT32_MIN, INT32_MAX), whole)


def int_text_bad(text: Column) -> Column:
    """True when ``text`` is set but is not integer text."""
    return text.isNotNull() & int_value(text).isNull()


def rtrim_length(text: Column) -> Column:
    """Length in characters once trailing spaces are removed."""
    return F.length(F.rtrim(text))


def year_prefix(datetime_text: Column, year: int) -> Column:
    """Does the text start with the four year digits? NULL for NULL text.

    Used as a filter, NULL drops the row; kept as a bare ``startswith`` so
    Parquet scans receive it as a pushed ``StringStartsWith`` filter.
    """
    return datetime_text.startswith(f"{year:04d}")


def year_of(datetime_text: Column) -> Column:
    """First four characters as an int when they are four digits, else NULL."""
    head = F.substring(datetime_text, 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


def month_number(datetime_text: Column) -> Column:
    """Characters 6 and 7 read as a whole number (NULL when not a number)."""
    return F.substring(datetime_text, 6, 2).try_cast("int")


def calendar_month(datetime_text: Column) -> Column:
    """Characters 6 and 7 as a month 1..12 when they are two digits 01..12."""
    mm = F.substring(datetime_text, 6, 2)
    return F.when(mm.rlike(r"^(0[1-9]|1[0-2])$"), mm.cast("int"))


def quarter_of_month(month: Column) -> Column:
    """Quarter 1..4 of a month number, NULL outside 1..12."""
    return F.when(month.between(1, 12), F.ceil(month / 3).cast("int"))


def _part(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def datetime_quality(text: Column) -> Column:
    """Class of a hire datetime text: missing, iso, impossible or other.

    ``iso`` is exactly ``yyyy-MM-ddTHH:mm:ssZ`` naming a real Gregorian instant;
    ``impossible`` has that shape but a month, day or time out of range.
    """
    y, m, d = _part(text, 1, 4), _part(text, 6, 2), _part(text, 9, 2)
    hh, mi, ss = _part(text, 12, 2), _part(text, 15, 2), _part(text, 18, 2)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days = (
        F.when(m.isin(1, 3, 5, 7, 8, 10, 12), 31)
        .when(m.isin(4, 6, 9, 11), 30)
        .when(m == 2, F.when(leap, 29).otherwise(28))
    )
    valid = (
        m.between(1, 12) & d.between(1, days)
        & hh.between(0, 23) & mi.between(0, 59) & ss.between(0, 59)
    )
    shaped = text.rlike(ISO_SHAPE_PATTERN)
    return (
        F.when(text.isNull(), "missing")
        .when(shaped & valid, "iso")
        .when(shaped, "impossible")
        .otherwise("other")
    )


def iso_instant(text: Column) -> Column:
    """The instant of an ``iso`` hire datetime as TIMESTAMP_NTZ (UTC), else NULL."""
    return F.when(
        datetime_quality(text) == "iso",
        F.to_timestamp_ntz(F.substring(text, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss")),
    )


def with_normalized_name(df: DataFrame, name: str, out: str) -> DataFrame:
    """Add ``out``, the normalised form of column ``name``.

    Only names holding non-ASCII characters can carry accents, so only those
    rows pass through the Python step; the rest stay on the JVM.
    """
    collapsed = F.regexp_replace(F.trim(F.col(name)), " +", " ")
    plain = F.col(name).isNull() | ~F.col(name).rlike("[^\\x00-\\x7F]")
    ascii_rows = df.filter(plain).withColumn(out, F.lower(collapsed))
    other_rows = df.filter(~plain).withColumn(out, fold_name(collapsed))
    return ascii_rows.unionByName(other_rows)


@F.pandas_udf(StringType())
def fold_name(texts: pd.Series) -> pd.Series:
    """Decompose (NFD), drop combining marks and fold case: ``Straße`` and ``STRASSE`` become equal."""

    def one(text):
        if text is None:
            return None
        return "".join(
            ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch)
        ).casefold()

    return texts.map(one, na_action="ignore")
