"""Joins by time: the last entry before a day, and the days within a period.

Both cut time into stretches and join within them, so that a key with very many rows is spread over tasks and no plan
compares all rows of a key with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _stretch(day: Column | str, days: int) -> Column:
    return F.floor(F.unix_date(day) / days)


def as_of_join(rows: DataFrame, history: DataFrame, key: str, day: str, history_day: str, stretch_days: int = 90) -> DataFrame:
    """Each of ``rows`` with the latest ``history`` entry of its ``key`` before ``day``, null if there is none.

    ``history`` has one row per ``key`` and ``history_day``; its other columns are added to the rows, along with the day. Both are
    sorted together within each key and stretch of time. The last entry of a stretch is carried on to the later ones.
    Rows without key or day find nothing and aren't shuffled.
    """
    found = [c for c in history.columns if c != key]
    entries = history.where(F.col(key).isNotNull() & F.col(history_day).isNotNull()).select(
        F.col(key).alias("_key"), _stretch(history_day, stretch_days).alias("_stretch"), F.col(history_day).alias("_day"), F.struct(*found).alias("_entry")
    )
    row = F.struct(*rows.columns).alias("_row")
    has_both = F.col(key).isNotNull() & F.col(day).isNotNull()
    asked = rows.where(has_both).select(F.col(key).alias("_key"), _stretch(day, stretch_days).alias("_stretch"), F.col(day).alias("_day"), row)

    last = entries.groupBy("_key", "_stretch").agg(F.max_by("_entry", "_day").alias("_entry"))
    stretches = last.unionByName(asked.select("_key", "_stretch").distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy("_key").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        stretches.groupBy("_key", "_stretch")
        .agg(F.first("_entry", ignorenulls=True).alias("_entry"))
        .select("_key", "_stretch", F.last("_entry", ignorenulls=True).over(earlier).alias("_entry"))
        .where(F.col("_entry").isNotNull())
    )
    # What is carried on has no day and comes first; on the same day, rows come before entries.
    in_time = (
        Window.partitionBy("_key", "_stretch")
        .orderBy(F.col("_day").asc_nulls_first(), F.col("_row").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    together = asked.unionByName(entries, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    joined = together.select("_row", F.last("_entry", ignorenulls=True).over(in_time).alias("_entry")).where(F.col("_row").isNotNull())
    left_out = rows.where(~has_both).select(row)
    return joined.unionByName(left_out, allowMissingColumns=True).select("_row.*", "_entry.*")


def days_in_periods(days: DataFrame, periods: DataFrame, key: str, day: str, first: str, last: str, stretch_days: int = 28) -> DataFrame:
    """Every pair of a row of ``periods`` and one of ``days`` with its ``key`` whose ``day`` lies from ``first`` to ``last``.

    A period is listed once for each stretch of time that it touches, so this is a plain equi-join.
    """
    touched = F.explode(F.sequence(_stretch(first, stretch_days), _stretch(last, stretch_days)))
    pairs = periods.withColumn("_stretch", touched).join(days.withColumn("_stretch", _stretch(day, stretch_days)), [key, "_stretch"])
    return pairs.where(F.col(day).between(F.col(first), F.col(last))).drop("_stretch")
