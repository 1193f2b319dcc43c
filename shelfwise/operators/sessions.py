"""Visits: runs of one user's events with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_COLUMNS = ("user_id", "session_start", "session_end", "event_count", "purchase_count")


def merge_sessions(parts: DataFrame, by: list[str], quiet_minutes: int = 30) -> DataFrame:
    """Join parts of sessions that lie at most ``quiet_minutes`` apart, among those equal in ``by``."""
    in_time = Window.partitionBy(*by).orderBy("session_start", "session_end")
    before = F.max("session_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("session_start") > before + F.make_dt_interval(mins=F.lit(quiet_minutes))
    numbered = parts.withColumn("_starts", F.coalesce(starts, F.lit(False))).withColumn("_number", F.count_if("_starts").over(in_time))
    return numbered.groupBy(*by, "_number").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
        F.sum("purchase_count").alias("purchase_count"),
    ).drop("_number")


def sessions_within_days(events: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """Parts of sessions that don't reach over midnight. They spread the events of a busy user over tasks."""
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    single = known.select(
        "user_id",
        F.to_date("ts").alias("_day"),
        F.col("ts").alias("session_start"),
        F.col("ts").alias("session_end"),
        F.lit(1).cast("bigint").alias("event_count"),
        F.when(F.col("event_type") == "purchase", 1).otherwise(0).cast("bigint").alias("purchase_count"),
    )
    return merge_sessions(single, ["user_id", "_day"], quiet_minutes).select(*SESSION_COLUMNS)


def user_sessions(events: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """Sessions of ``events`` (``user_id``, ``ts``, ``event_type``): first and last event, events and purchases.

    A pause of exactly ``quiet_minutes`` doesn't end a session. Events without user or time are left out.
    """
    return merge_sessions(sessions_within_days(events, quiet_minutes), ["user_id"], quiet_minutes).select(*SESSION_COLUMNS)
