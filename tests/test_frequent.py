"""Frequent values within their stated bounds, and their summaries. All values are made up."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

from shelfwise.operators.frequent import FrequentValues, frequent_values
from shelfwise.plans.feed_jobs import frequent_feed_values, read_feed
from shelfwise.sources.schemas import FEED_TEXT_FIELDS


def assert_within_bounds(found: dict, exact: Counter, rows: int) -> None:
    assert all(value in found for value, n in exact.items() if n > 0.01 * rows)
    assert all(exact[value] >= 0.008 * rows and 0 <= exact[value] - n <= 0.002 * rows for value, n in found.items())


def test_summaries_keep_their_bound_when_merged():
    """Many rare values, in an order that keeps pushing the frequent ones out."""
    rng = random.Random(3)
    values = ["often"] * 900 + ["null"] * 500 + [f"v{i}" for i in range(60_000)]
    rng.shuffle(values)
    merged = Counter()
    for part in range(4):
        summary = FrequentValues(100)
        own = values[part::4]
        for k in range(0, len(own), 700):
            summary.add(pa.array(own[k : k + 700]))
            assert len(summary.counts) <= 100
        merged.update(summary.counts)
    exact = Counter(values)
    assert all(0 <= exact[v] - merged[v] <= len(values) / 100 for v in exact)


def test_feed_fields(spark, odd_dir):
    feed = read_feed(spark, odd_dir).select(*FEED_TEXT_FIELDS).toPandas().astype(object)
    found = {name: {} for name in FEED_TEXT_FIELDS}
    for row in frequent_feed_values(spark, odd_dir).collect():
        found[row.column_name][row.value] = row.approx_rows
    for name in FEED_TEXT_FIELDS:
        exact = Counter(None if v is None or v != v else v for v in feed[name])
        assert_within_bounds(found[name], exact, len(feed))
    assert "quantity" in found["quantity"]  # stray header lines


def test_many_different_values_and_no_rows(spark):
    rows = spark.range(0, 200_000, 1, 7).selectExpr("IF(id % 60 = 0, 'hot', IF(id % 70 = 1, NULL, CAST(id AS STRING))) AS text")
    found = {r.value: r.approx_rows for r in frequent_values(rows, ["text"]).collect()}
    exact = Counter("hot" if i % 60 == 0 else None if i % 70 == 1 else str(i) for i in range(200_000))
    assert_within_bounds(found, exact, 200_000)
    assert set(found) == {"hot", None}
    assert frequent_values(rows.limit(0), ["text"]).count() == 0
