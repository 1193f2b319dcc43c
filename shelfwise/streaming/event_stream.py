"""Streams of user events: visits, and purchases soon after a click.

Event files are read in the order of their events' times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.sessions import SESSION_COLUMNS, merge_sessions, sessions_within_days
from shelfwise.sources.schemas import EVENTS_SCHEMA

_STORED = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint, purchase_count bigint, closed boolean"


def read_landed_events(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed event files (Parquet) as a stream, oldest first."""
    stream = spark.readStream.schema(EVENTS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).option("latestFirst", False)
    return stream.parquet(landing_dir).select(*EVENTS_SCHEMA.fieldNames())


def start_session_stream(events: DataFrame, sessions_path: str, checkpoint_path: str, quiet_minutes: int = 30):
    """Start grouping events into sessions; returns the streaming query.

    Every micro-batch merges its events with the sessions that were open before it, just as a stored table is merged, and
    writes the result to a folder of its own: sessions that later events can't reach as closed, the others as open. Only open ones
    are read again. A micro-batch that is replayed writes the same folder, so nothing is lost or repeated.
    """

    def step(batch: DataFrame, number: int) -> None:
        parts = sessions_within_days(batch, quiet_minutes)
        if number:
            earlier = batch.sparkSession.read.schema(_STORED).parquet(f"{sessions_path}/batch={number - 1}")
            parts = parts.unionByName(earlier.where(~F.col("closed")).select(*SESSION_COLUMNS))
        latest = batch.select(F.max("ts")).scalar()
        closed = F.col("session_end") + F.make_dt_interval(mins=F.lit(quiet_minutes)) < latest
        merged = merge_sessions(parts, ["user_id"], quiet_minutes).withColumn("closed", F.coalesce(closed, F.lit(False)))
        merged.write.mode("overwrite").partitionBy("closed").parquet(f"{sessions_path}/batch={number}")

    return events.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()


def stored_sessions(spark: SparkSession, sessions_path: str) -> DataFrame:
    """All sessions that a stream has found so far: closed ones, and those open after the last micro-batch."""
    stored = spark.read.schema(f"{_STORED}, batch bigint").parquet(sessions_path)
    return stored.where(F.col("closed") | (F.col("batch") == stored.select(F.max("batch")).scalar())).select(*SESSION_COLUMNS)


def _instant(local: Column) -> Column:
    """A time without zone as an instant, as if it were UTC, whatever the session's time zone. Watermarks need instants."""
    seconds = F.hour(local) * 3600 + F.minute(local) * 60
    micros = F.unix_date(F.to_date(local)).cast("bigint") * 86_400_000_000 + seconds.cast("bigint") * 1_000_000
    return F.timestamp_micros(micros + (F.extract(F.lit("SECOND"), local) * 1_000_000).cast("bigint"))


def purchases_after_click(clicks: DataFrame, purchases: DataFrame, minutes: int = 60, delay: str = "10 minutes") -> DataFrame:
    """Each purchase with the same user's clicks of the ``minutes`` before it, both ends included; on streams or tables.

    On streams, a click or purchase leaves the state once the watermarks of both streams rule out a partner. ``delay`` is how far
    events may arrive behind later ones.
    """
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    left = clicks.where(known & (F.col("event_type") == "click")).select(
        "user_id", F.col("event_id").alias("click_id"), F.col("ts").alias("click_ts"), _instant(F.col("ts")).alias("clicked")
    )
    right = purchases.where(known & (F.col("event_type") == "purchase")).select(
        F.col("user_id").alias("buyer"), F.col("event_id").alias("purchase_id"), F.col("ts").alias("purchase_ts"),
        F.col("value").alias("purchase_value"), _instant(F.col("ts")).alias("bought"),
    )
    soon = (F.col("bought") >= F.col("clicked")) & (F.col("bought") <= F.col("clicked") + F.make_dt_interval(mins=F.lit(minutes)))
    pairs = left.withWatermark("clicked", delay).join(right.withWatermark("bought", delay), (F.col("user_id") == F.col("buyer")) & soon)
    return pairs.select("user_id", "click_id", "click_ts", "purchase_id", "purchase_ts", "purchase_value")
