"""Streaming jobs over a made-up landing folder, with a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from shelfwise.sources.schemas import FEED_SCHEMA
from shelfwise.streaming import feed_stream as fs

T0 = dt.datetime(2025, 10, 10, 8, 0)


def _line(batch, line, tid, at, day="2025-10-10", q="1", p="1.00", store="s1"):
    return (batch, f"f{batch}.csv", line, at, tid, store, "p1", q, day, p)


# Made-up landed lines over four files: re-sends within and across files and
# past the 72-hour horizon, late and on-time sales, and a line without an id.
LINES = [
    _line(0, 2, "a", T0),
    _line(0, 3, "a", T0),
    _line(0, 4, "b", T0, day="2025-09-20"),
    _line(0, 5, None, T0),
    _line(1, 2, "a", T0 + dt.timedelta(hours=50)),
    _line(1, 3, "c", T0 + dt.timedelta(hours=50), q="2", p="2.50"),
    _line(2, 2, "a", T0 + dt.timedelta(hours=130)),
    _line(2, 3, "b", T0 + dt.timedelta(hours=130), store=None),
    _line(3, 2, "a", T0 + dt.timedelta(hours=250)),
    _line(3, 3, None, T0 + dt.timedelta(hours=250), q="x"),
]


@pytest.fixture()
def landing(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    df = spark.createDataFrame(LINES, FEED_SCHEMA)
    df.repartition("batch_id").write.partitionBy("batch_id").parquet(root)
    for batch in range(4):
        folder = os.path.join(root, f"batch_id={batch}")
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (1_700_000_000 + batch, 1_700_000_000 + batch))
    return root


def _expected_dedup():
    kept = []
    for r in LINES:
        tid, at = r[4], r[3]
        earlier = [s for s in LINES if s[4] == tid and (s[0], s[2]) < (r[0], r[2])]
        if tid is None or not any(at - s[3] <= dt.timedelta(hours=72) for s in earlier):
            kept.append((r[0], r[2]))
    return sorted(kept)


def test_dedup_survives_a_restart(spark, landing, scratch_dir):
    out, chk = os.path.join(scratch_dir, "dedup"), os.path.join(scratch_dir, "dedup-chk")
    first = fs.write_append_stream(fs.drop_resent_lines(fs.read_landed_feed(spark, landing, 1)), out, chk)
    while first.isActive and (first.lastProgress is None or first.lastProgress["batchId"] < 1):
        time.sleep(0.1)
    first.stop()
    second = fs.write_append_stream(fs.drop_resent_lines(fs.read_landed_feed(spark, landing, 1)), out, chk)
    fs.run_to_end(second)
    got = sorted((r["batch_id"], r["line_no"]) for r in spark.read.schema(FEED_SCHEMA).parquet(out).collect())
    assert got == _expected_dedup()
    # Ids whose latest line is more than 72 hours behind the arrival watermark are evicted:
    # of a, b and c only a (last landed in the final file) is still held.
    state_rows = [op["numRowsTotal"] for op in second.lastProgress["stateOperators"]]
    assert state_rows == [1]


def test_many_stray_headers_in_one_micro_batch(spark, scratch_dir):
    """Made-up lines: two files full of header lines, split over several Arrow batches, and lines without an id."""
    root = os.path.join(scratch_dir, "headers")
    lines = [_line(b, n, "transaction_id" if n % 50 else None, T0 + dt.timedelta(hours=80 * b)) for b in (0, 1) for n in range(2000, 1, -1)]
    spark.createDataFrame(lines, FEED_SCHEMA).repartition(3).write.parquet(root)
    out, chk = os.path.join(scratch_dir, "headers-out"), os.path.join(scratch_dir, "headers-chk")
    fs.run_to_end(fs.write_append_stream(fs.drop_resent_lines(fs.read_landed_feed(spark, root, 10)), out, chk))
    got = sorted((r["batch_id"], r["line_no"]) for r in spark.read.schema(FEED_SCHEMA).parquet(out).collect())
    assert got == sorted((b, n) for b in (0, 1) for n in range(2, 2001) if n == 2 or n % 50 == 0)


def test_repeats_within_a_file_go_before_the_shuffle(spark):
    feed = spark.createDataFrame([LINES[1], LINES[0], *LINES[2:5], LINES[3]], FEED_SCHEMA).coalesce(1)
    left = feed.mapInArrow(fs.first_of_each_file, feed.schema).collect()
    assert [(r["batch_id"], r["line_no"]) for r in left] == [(0, 2), (0, 4), (0, 5), (1, 2), (0, 5)]


def test_revenue_stream_drops_late_sales(spark, landing, scratch_dir):
    log, chk = os.path.join(scratch_dir, "rev"), os.path.join(scratch_dir, "rev-chk")
    first = fs.write_revenue_stream(fs.read_landed_feed(spark, landing, 1), log, chk)
    while first.isActive and (first.lastProgress is None or first.lastProgress["batchId"] < 1):
        time.sleep(0.1)
    first.stop()
    fs.run_to_end(fs.write_revenue_stream(fs.read_landed_feed(spark, landing, 1), log, chk))
    got = {(r["store_id"], str(r["sale_date"])): (r["revenue"], r["units"]) for r in fs.revenue_by_store_day_final(spark, log).collect()}
    # Lines dated more than 7 days before landing (b in file 0, a in file 3) are late and
    # dropped; every on-time line counts, re-sends included; a null store is its own group.
    assert got == {("s1", "2025-10-10"): (10.0, 7), (None, "2025-10-10"): (1.0, 1)}


def test_late_rows_side_output(spark, landing, scratch_dir):
    out, chk = os.path.join(scratch_dir, "late"), os.path.join(scratch_dir, "late-chk")
    late = fs.late_sales(fs.read_landed_feed(spark, landing, 2))
    fs.run_to_end(fs.write_append_stream(late, out, chk))
    rows = spark.read.parquet(out).collect()
    assert sorted((r["transaction_id"], r["days_late"]) for r in rows) == [("a", 10), ("b", 20)]


def test_incremental_load_restarts_without_loss_or_repeat(spark, landing, scratch_dir):
    args = (spark, landing, os.path.join(scratch_dir, "typed"), os.path.join(scratch_dir, "quar"), os.path.join(scratch_dir, "load-chk"), 1)
    first = fs.start_feed_load(*args)
    while first.isActive and (first.lastProgress is None or first.lastProgress["batchId"] < 1):
        time.sleep(0.1)
    first.stop()
    fs.run_to_end(fs.start_feed_load(*args))
    fs.run_to_end(fs.start_feed_load(*args))
    typed = spark.read.parquet(os.path.join(scratch_dir, "typed"))
    assert sorted((r["batch_id"], r["line_no"]) for r in typed.collect()) == sorted(
        (r[0], r[2]) for r in LINES if r[7] != "x"
    )
    assert spark.read.parquet(os.path.join(scratch_dir, "quar")).select("reject_reason").first()[0] == "quantity"


def test_a_batch_in_two_files_is_loaded_whole(spark, scratch_dir):
    root = os.path.join(scratch_dir, "split-batch")
    for number in (0, 1):
        lines = [_line(7, 2 + 10 * number + k, f"n{number}{k}", T0) for k in range(3)]
        spark.createDataFrame(lines, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(root)
        time.sleep(1.1)
    args = (spark, root, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q"), os.path.join(scratch_dir, "c"), 1)
    fs.run_to_end(fs.start_feed_load(*args))
    fs.run_to_end(fs.start_feed_load(*args))
    assert sorted(r["line_no"] for r in spark.read.parquet(args[2]).collect()) == [2, 3, 4, 12, 13, 14]


def test_monthly_quantity_stream_keeps_no_state(spark, landing, scratch_dir):
    """A product listed twice counts twice; a line without a store or of bad quantity doesn't count."""
    products = spark.createDataFrame([("p1", "Tea"), ("p1", "Drinks")], "product_id string, category string")
    stores = spark.createDataFrame([("s1",)], "store_id string")
    log, chk = os.path.join(scratch_dir, "months"), os.path.join(scratch_dir, "months-chk")
    query = fs.write_monthly_quantity_stream(fs.read_landed_feed(spark, landing, 1), products, stores, log, chk)
    fs.run_to_end(query)
    assert query.lastProgress["stateOperators"] == []
    got = sorted(tuple(r) for r in fs.monthly_quantity_final(spark, log).collect())
    assert got == [(2025, 9, "Drinks", 1), (2025, 9, "Tea", 1), (2025, 10, "Drinks", 8), (2025, 10, "Tea", 8)]


def test_dedup_state_is_shared_by_ids_and_split_by_core(spark, scratch_dir):
    """Made-up lines: 1,000 ids landed twice, 50 hours apart, then once more after 73 hours."""
    root = os.path.join(scratch_dir, "many-ids")
    for batch, hours in enumerate((0, 50, 123)):
        lines = [_line(batch, n, f"id{n}", T0 + dt.timedelta(hours=hours)) for n in range(1000)]
        spark.createDataFrame(lines, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(root)
        time.sleep(1.1)
    query = fs.write_append_stream(fs.drop_resent_lines(fs.read_landed_feed(spark, root, 1)), f"{scratch_dir}/many", f"{scratch_dir}/many-chk")
    fs.run_to_end(query)
    kept = spark.read.schema(FEED_SCHEMA).parquet(f"{scratch_dir}/many").groupBy("batch_id").count().collect()
    assert sorted(tuple(r) for r in kept) == [(0, 1000), (2, 1000)]
    state = query.lastProgress["stateOperators"][0]
    assert state["numRowsTotal"] <= 256
    assert state["numShufflePartitions"] <= spark.sparkContext.defaultParallelism


def test_long_backlog_is_taken_in_few_micro_batches(spark, scratch_dir):
    landed = dt.datetime(2025, 10, 20, 8)
    lines = [_line(i, 2, f"t{i}", landed, day="2025-10-01") for i in range(60)]  # made up
    landing = f"{scratch_dir}/backlog"
    spark.createDataFrame(lines, FEED_SCHEMA).repartitionByRange(60, "batch_id").write.parquet(landing)
    share = fs.backlog_share(spark, landing, micro_batches=3, at_least=4)
    assert share == 20 and fs.backlog_share(spark, landing, micro_batches=30, at_least=4) == 4
    late = fs.late_sales(fs.read_landed_feed(spark, landing, share))
    query = fs.write_append_stream(late, f"{scratch_dir}/late", f"{scratch_dir}/late-checkpoint")
    fs.run_to_end(query)
    assert spark.read.parquet(f"{scratch_dir}/late").count() == 60
    assert query.lastProgress["batchId"] <= 3
