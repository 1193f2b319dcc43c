"""Column builders on hand-made values: dates, money, bands and text typing."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import (
    chosen_layout,
    float_from_text,
    format_cents,
    int_from_text,
    other_reading,
    parse_date,
    price_cents,
)
from shelfwise.functions.dates import DATE_LAYOUTS, standardize_dates

D = dt.date

DATE_CASES = [
    ("March 05, 2023", D(2023, 3, 5)),
    ("march 05, 2023", D(2023, 3, 5)),
    ("MARCH 05, 2023", D(2023, 3, 5)),
    ("2023-03-05", D(2023, 3, 5)),
    ("2023/03/05", D(2023, 3, 5)),
    ("03/05/2023", D(2023, 3, 5)),
    ("03-05-2023", D(2023, 5, 3)),
    ("03-25-2023", D(2023, 3, 25)),
    ("29-02-2024", D(2024, 2, 29)),
    ("29-02-2023", None),
    ("2023-02-30", None),
    ("25/03/2023", None),
    ("Mar 05, 2023", None),
    ("2023-03-05 10:00:00", None),
    ("n/a", None),
    ("", None),
    (None, None),
    ("March 5, 2023", None),
    ("2023-3-5", None),
    (" 2023-03-05", None),
    ("2023-03-05 ", None),
    ("03-05-23", None),
    ("12023-03-05", None),
    ("02.11.2023", None),
    ("20230513", None),
]


def test_parse_date_edge_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    got = [r["d"] for r in df.select(parse_date("t").alias("d")).collect()]
    assert got == [d for _, d in DATE_CASES]


def test_layout_and_ambiguity(spark):
    rows = [("03-05-2023",), ("13-05-2023",), ("05-05-2023",), ("03/05/2023",), ("x",)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(chosen_layout("t").alias("k"), other_reading("t").alias("o")).collect()
    assert [r["k"] for r in out] == [5, 5, 5, 4, None]
    # Only a dashed date whose month-first reading is another real day is ambiguous.
    assert [r["o"] for r in out] == [D(2023, 3, 5), None, None, None, None]


def test_shape_guards_never_change_a_reading(spark, odd_dir):
    """The guarded parse equals trying every layout on the raw text (brute force over all odd texts)."""
    texts = spark.read.parquet(f"{odd_dir}/transactions.parquet").select("transaction_date").distinct()
    raw = F.coalesce(*[F.try_to_date("transaction_date", layout) for layout in DATE_LAYOUTS])
    differing = texts.where(~parse_date("transaction_date").eqNullSafe(raw))
    assert differing.count() == 0


def test_standardize_dates_checks_columns(spark):
    df = spark.createDataFrame([("2023-01-02", "x")], "d string, other string")
    assert standardize_dates(df, ["d"]).first()["d"] == D(2023, 1, 2)
    with pytest.raises(ValueError):
        standardize_dates(df, ["missing"])
    with pytest.raises(ValueError):
        standardize_dates(df, [])
    assert standardize_dates(df, ["d", "missing"], ignore_missing=True).columns == ["d", "other"]


def test_price_cents_rounds_half_away_from_zero(spark):
    vals = [15.19, 0.125, -0.125, 19.999, 0.0, None, math.nan, math.inf, 1.995]
    df = spark.createDataFrame([(v,) for v in vals], "p float")
    got = [r["c"] for r in df.select(price_cents("p").alias("c")).collect()]
    assert got == [1519, 13, -13, 2000, 0, None, None, None, 200]


def test_format_cents(spark):
    vals = [123456780, 5, -1200, 0, None, -123456789012]
    df = spark.createDataFrame([(v,) for v in vals], "c long")
    got = [r["t"] for r in df.select(format_cents("c").alias("t")).collect()]
    assert got == ["1,234,567.80", "0.05", "-12.00", "0.00", None, "-1,234,567,890.12"]


@pytest.mark.parametrize(
    "text,expected",
    [("3", 3), (" 3", 3), ("-2", -2), ("007", 7), ("3.0", None), ("1e1", None), ("x", None), ("NULL", None),
     ("", None), (None, None), ("+3", None), ("99999999999", None), ("\t3", None)],
)
def test_int_from_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(int_from_text("t")).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [("4.99", 4.99), ("19.20 ", 19.2), ("-0.79", -0.79), ("3", 3.0), ("1.995", 1.995), ("NaN", "nan"),
     ("$4.99", None), ("4,99", None), ("free", None), ("", None), (None, None), ("4.", None), (".5", None), ("1e1", None)],
)
def test_float_from_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(float_from_text("t")).first()[0]
    if expected == "nan":
        assert math.isnan(got)
    elif expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, rel=1e-6)


def test_signed_years_and_trailing_newlines_are_refused(spark):
    from shelfwise.functions.dates import parse_date
    from shelfwise.functions.text_types import float_from_text, int_from_text

    dates = spark.createDataFrame([("March 05, +12023",), ("March 05, -2023",), ("March 05, 2023\n",), ("-023-01-02",), ("March 05, 2023",)], "d string")
    assert [r[0] is None for r in dates.select(parse_date("d")).collect()] == [True] * 4 + [False]
    row = spark.createDataFrame([("12\n", "1.5\n")], "i string, f string").select(int_from_text("i"), float_from_text("f")).first()
    assert tuple(row) == (None, None)
