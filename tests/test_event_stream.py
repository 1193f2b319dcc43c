"""Streams of events give the same as the stored table, across a stop, and forget what is past. Events are made up."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shelfwise.operators.sessions import user_sessions
from shelfwise.sources.schemas import EVENTS_SCHEMA
from shelfwise.streaming.event_stream import purchases_after_click, read_landed_events, start_session_stream, stored_sessions
from shelfwise.streaming.feed_stream import run_to_end, write_append_stream

START = datetime(2024, 3, 9, 22)


def made_up_events(n=400, seed=8):
    """Events in order of time, with pauses around the limit of 30 minutes, ties and missing users."""
    rng, at, rows = random.Random(seed), START, []
    for i in range(n):
        at += timedelta(minutes=rng.choice([0, 1, 5, 10, 15, 30, 60 if i % 50 == 0 else 2]))
        rows.append((i, at, rng.choice([1, 1, 1, 2, 3, None]), rng.choice(["click", "purchase", "view", None]), rng.choice([1.5, None]), None))
    return rows


def land(spark, rows, folder, number):
    """One file per call, younger than those before it."""
    path = os.path.join(folder, f"part={number}")
    spark.createDataFrame(rows, EVENTS_SCHEMA).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (1_700_000_000 + number,) * 2)


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_sessions_across_a_restart(spark, scratch_dir):
    rows, landing, out = made_up_events(), f"{scratch_dir}/in", f"{scratch_dir}/sessions"
    table = spark.createDataFrame(rows, EVENTS_SCHEMA)
    start = lambda: run_to_end(start_session_stream(read_landed_events(spark, landing), out, f"{scratch_dir}/checkpoint"))
    for number in range(3):
        land(spark, rows[number * 50 : number * 50 + 50], landing, number)
    start()
    assert rows_of(stored_sessions(spark, out)) == rows_of(user_sessions(table.where("event_id < 150")))
    for number in range(3, 8):
        land(spark, rows[number * 50 : number * 50 + 50], landing, number)
    start()
    assert rows_of(stored_sessions(spark, out)) == rows_of(user_sessions(table))
    # Only sessions within reach of the last events stay open.
    still_open = spark.read.parquet(out).where("NOT closed AND batch = 7")
    assert still_open.count() <= 3
    assert still_open.agg(F.min("session_end")).first()[0] >= rows[-1][1] - timedelta(minutes=30)


def test_purchases_across_a_restart(spark, scratch_dir):
    rows, landing, out = made_up_events(seed=9), f"{scratch_dir}/in", f"{scratch_dir}/pairs"
    table = spark.createDataFrame(rows, EVENTS_SCHEMA)

    def start():
        read = lambda: read_landed_events(spark, landing)
        query = write_append_stream(purchases_after_click(read(), read()), out, f"{scratch_dir}/checkpoint")
        run_to_end(query)
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    for number in range(8):
        land(spark, rows[number * 50 : number * 50 + 50], landing, number)
        if number == 3:
            start()
    kept = start()
    assert rows_of(spark.read.parquet(out)) == rows_of(purchases_after_click(table, table))
    assert kept < sum(r[3] in ("click", "purchase") for r in rows) / 2
