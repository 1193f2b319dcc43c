"""Jobs over the stored table of user events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import sessions
from shelfwise.sources.readers import read_table, table_path
from shelfwise.sources.schemas import EVENTS_SCHEMA
from shelfwise.streaming import event_stream


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events table under ``data_dir``, with declared types."""
    return read_table(spark, table_path(data_dir, "events"), "parquet", EVENTS_SCHEMA)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user that end after 30 quiet minutes."""
    return sessions.user_sessions(read_events(spark, data_dir))


def purchases_after_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the same user's clicks of the hour before it."""
    events = read_events(spark, data_dir)
    return event_stream.purchases_after_click(events, events)
