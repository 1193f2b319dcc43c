"""Checks of the sale-date text: which layout reads it and which texts are ambiguous.

Both checks first count rows per distinct date text (map-side, so the shuffle
carries a few thousand texts, not the sales), then parse each distinct text
once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import DATE_LAYOUTS, chosen_layout, other_reading, parse_date

UNPARSEABLE = "unparseable"
MISSING = "null"


def _text_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("_text")).agg(F.count(F.lit(1)).alias("_rows"))


def date_format_profile(df: DataFrame, column: str = "transaction_date", layouts: Sequence[str] = DATE_LAYOUTS) -> DataFrame:
    """Rows per layout that first reads the text, plus unparseable and null rows.

    ambiguous_rows counts, per layout, rows whose text a later layout reads as
    a different real day. Every layout is listed, with zero counts.
    """
    texts = _text_counts(df, column).select(
        "_rows",
        F.col("_text").isNull().alias("_missing"),
        chosen_layout(F.col("_text"), layouts).alias("_layout"),
        other_reading(F.col("_text"), layouts).isNotNull().alias("_ambiguous"),
    )
    classes = list(layouts) + [UNPARSEABLE, MISSING]
    aggs = []
    for i, name in enumerate(classes, start=1):
        if name == MISSING:
            hit = F.col("_missing")
        elif name == UNPARSEABLE:
            hit = ~F.col("_missing") & F.col("_layout").isNull()
        else:
            hit = F.col("_layout") == i
        aggs.append(F.sum(F.when(hit, F.col("_rows")).otherwise(0)).alias(f"rows_{i}"))
        aggs.append(F.sum(F.when(hit & F.coalesce(F.col("_ambiguous"), F.lit(False)), F.col("_rows")).otherwise(0)).alias(f"amb_{i}"))
    counts = texts.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("layout"),
            F.coalesce(F.col(f"rows_{i}"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.col(f"amb_{i}"), F.lit(0)).cast("bigint").alias("ambiguous_rows"),
        )
        for i, name in enumerate(classes, start=1)
    ]
    return counts.select(F.inline(F.array(*rows)))


def ambiguous_dates(df: DataFrame, column: str = "transaction_date", layouts: Sequence[str] = DATE_LAYOUTS) -> DataFrame:
    """Distinct date texts that a later layout reads as a different day.

    chosen_date is the first layout's reading, other_date the next different
    one, rows the number of rows holding the text.
    """
    texts = _text_counts(df, column).where(F.col("_text").isNotNull())
    return (
        texts.select(
            F.col("_text").alias(column),
            parse_date(F.col("_text"), layouts).alias("chosen_date"),
            other_reading(F.col("_text"), layouts).alias("other_date"),
            F.col("_rows").cast("bigint").alias("rows"),
        )
        .where(F.col("other_date").isNotNull())
    )
