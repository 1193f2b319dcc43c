"""Feed typing, merge, change audit and per-file quality on made-up landed lines."""

from __future__ import annotations

import os

import datetime as dt
import math

from shelfwise.operators import feed
from tests.test_plans import plan_text

FEED_DDL = (
    "batch_id long, file_name string, line_no int, received_at timestamp, transaction_id string, store_id string, "
    "product_id string, quantity string, transaction_date string, price string"
)
SALES_DDL = "transaction_id string, store_id string, product_id string, quantity int, transaction_date string, price float"
T0 = dt.datetime(2025, 10, 10, 8, 0)


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_DDL)


def _line(batch, line, tid, q="1", d="2025-10-10", p="1.00", store="s1", product="p1", at=T0):
    return (batch, f"f{batch}.csv", line, at, tid, store, product, q, d, p)


def test_reject_reason_is_first_failing_field(spark):
    rows = [
        _line(0, 2, "a"),
        _line(0, 3, "b", q="x", p="free", d="n/a"),
        _line(0, 4, "c", p="$1", d="n/a"),
        _line(0, 5, "d", d="n/a"),
        _line(0, 6, "e", q=None, p=None, d=None),
        _line(0, 7, "transaction_id", q="quantity", d="transaction_date", p="price", store="store_id", product="product_id"),
    ]
    typed = feed.typed_feed(_feed(spark, rows))
    got = {r["transaction_id"]: r["reject_reason"] for r in typed.collect()}
    assert got == {"a": None, "b": "quantity", "c": "price", "d": "transaction_date", "e": None, "transaction_id": "quantity"}
    assert feed.kept_rows(typed).count() == 2 and feed.quarantined_rows(typed).count() == 4


def test_merge_newest_wins_and_is_idempotent(spark):
    history = spark.createDataFrame(
        [("a", "s1", "p1", 1, "old", 1.0), ("a", "s1", "p1", 1, "old", 1.0), ("b", "s1", "p1", 2, "old", 2.0), (None, "s1", "p1", 3, "old", 3.0)],
        SALES_DDL,
    )
    rows = [_line(1, 2, "a", q="5"), _line(2, 2, "a", q="7"), _line(1, 3, None, q="9"), _line(1, 4, "c", q="x")]
    typed = feed.typed_feed(_feed(spark, rows))
    merged = feed.merge_into_history(history, typed)
    got = sorted((r["transaction_id"] or "", r["quantity"], r["source"]) for r in merged.collect())
    assert got == [("", 3, "history"), ("", 9, "feed"), ("a", 7, "feed"), ("b", 2, "history")]
    again = feed.merge_into_history(merged.drop("source"), typed)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_change_audit_lists_changed_fields(spark):
    history = spark.createDataFrame(
        [("a", "s1", "p1", 1, "d", 1.0), ("a", "s1", "p1", 1, "d", 1.0), ("b", "s1", "p1", 2, "d", math.nan), ("c", "s1", "p1", None, "d", 1.0)],
        SALES_DDL,
    )
    rows = [_line(1, 2, "a", q="2", store="s2"), _line(1, 3, "b", q="2", p="NaN"), _line(1, 4, "c", q=None, p="1.0")]
    audit = feed.change_audit(history, feed.typed_feed(_feed(spark, rows))).collect()
    assert sorted((r["transaction_id"], tuple(r["changed_columns"])) for r in audit) == [
        ("a", ("store_id", "quantity")),
        ("a", ("store_id", "quantity")),
    ]


def test_change_audit_shuffles_the_history_once(spark):
    history = spark.createDataFrame([("a", "s1", "p1", 1, "d", 1.0)] * 3, SALES_DDL)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        audit = feed.change_audit(history, feed.typed_feed(_feed(spark, [_line(1, 2, "a", q="2")])))
        plan = audit._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert plan.count("Exchange hashpartitioning") == 2
    assert audit.count() == 3


def test_batch_quality_counts(spark):
    late_day = "2025-10-01"
    rows = [
        _line(0, 2, "a"),
        _line(0, 3, "a"),
        _line(0, 4, "b", d=late_day),
        _line(1, 2, "a", at=T0 + dt.timedelta(hours=2)),
        _line(1, 3, "transaction_id", q="quantity", d="transaction_date", p="price", store="store_id", product="product_id", at=T0 + dt.timedelta(hours=2)),
        _line(1, 4, "c", q="x", at=T0 + dt.timedelta(hours=2)),
    ]
    got = {r["batch_id"]: r for r in feed.batch_quality(feed.typed_feed(_feed(spark, rows))).collect()}
    assert (got[0]["row_count"], got[0]["rejected_rows"], got[0]["header_lines"], got[0]["resent_lines"], got[0]["late_rows"]) == (3, 0, 0, 1, 1)
    assert (got[1]["row_count"], got[1]["rejected_rows"], got[1]["header_lines"], got[1]["resent_lines"], got[1]["late_rows"]) == (3, 2, 1, 1, 0)


def test_conversion_audit_adds_up(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/transaction_feed.parquet")
    n = raw.count()
    for r in feed.conversion_audit(raw).collect():
        assert r["converted_values"] + r["failed_values"] + r["null_values"] == n


def test_merge_job_run_on_its_own_result_changes_nothing(spark, odd_dir, scratch_dir):
    from shelfwise.plans.feed_jobs import feed_upsert_transactions

    folder = os.path.join(scratch_dir, "merged")
    for name in ("products", "stores", "transaction_feed"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    once = feed_upsert_transactions(spark, odd_dir, os.path.join(scratch_dir, "one"))
    spark.read.parquet(os.path.join(scratch_dir, "one", "sales")).write.parquet(f"{folder}/transactions.parquet")
    twice = feed_upsert_transactions(spark, folder, os.path.join(scratch_dir, "two"))
    columns = [c for c in once.columns if c != "source"]
    assert once.count() == twice.count() and once.select(columns).exceptAll(twice.select(columns)).count() == 0


def test_merge_shuffles_only_history_rows_that_the_feed_may_name(spark, monkeypatch):
    ids = [None, "a", "b", "b", "c", "d", ""]
    history = spark.createDataFrame([(i, "s", "p", n, "2024-01-01", 1.0) for n, i in enumerate(ids)], SALES_DDL)
    landed = feed.typed_feed(_feed(spark, [_line(1, n, i, q="9") for n, i in enumerate(["b", "x", None, "b"])]))
    merged = lambda: feed.merge_into_history(history, landed)
    assert "getbit" in plan_text(merged())
    expected = sorted([("", 6), ("None", 0), ("a", 1), ("c", 4), ("d", 5), ("b", 9), ("x", 9), ("None", 9)])
    for bits in (feed._ID_BITS, 1):  # With one bit every id seems to match, and the join alone decides.
        monkeypatch.setattr(feed, "_ID_BITS", bits)
        assert sorted((str(row["transaction_id"]), row["quantity"]) for row in merged().collect()) == expected
