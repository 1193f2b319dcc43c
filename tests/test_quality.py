"""Quality checks on small made-up tables, including nulls, NaN and repeats."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import quality
from shelfwise.sources.readers import load_retail_tables
from tests.test_plans import plan_text

SALES_DDL = "transaction_id string, store_id string, product_id string, quantity int, transaction_date string, price float"


def test_null_profile_counts_only_nulls(spark):
    df = spark.createDataFrame([("", math.nan, 1), (" ", None, None), (None, 1.0, 2)], "a string, b double, c int")
    got = {r["column_name"]: (r["null_count"], r["has_nulls"]) for r in quality.null_profile(df).collect()}
    assert got == {"a": (1, True), "b": (1, True), "c": (1, True)}
    subset = quality.null_profile(df, ["a"]).collect()
    assert [(r["column_name"], r["null_count"]) for r in subset] == [("a", 1)]


def test_null_profile_of_empty_table(spark):
    df = spark.createDataFrame([], "a string, b int")
    assert {(r["column_name"], r["null_count"], r["has_nulls"]) for r in quality.null_profile(df).collect()} == {
        ("a", 0, False),
        ("b", 0, False),
    }


@pytest.mark.parametrize("columns", [["missing"], []])
def test_checks_refuse_bad_column_lists(spark, columns):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        quality.null_profile(df, columns)
    with pytest.raises(ValueError):
        quality.duplicate_summary(df, columns)


def test_duplicate_summary_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, None), (3, 4)], "a int, b int")
    row = quality.duplicate_summary(df).first()
    assert (row["row_count"], row["distinct_count"], row["has_duplicates"]) == (4, 3, True)
    assert quality.has_duplicates(df, ["b"]) is True
    assert quality.has_duplicates(df.limit(0)) is False
    empty = quality.duplicate_summary(df.limit(0)).first()
    assert (empty["row_count"], empty["distinct_count"], empty["has_duplicates"]) == (0, 0, False)


def test_whole_rows_are_shuffled_before_they_are_collapsed(spark, small_dir):
    sales = load_retail_tables(spark, small_dir).sales
    for df in (quality.deduplicate(sales), quality.duplicate_summary(sales)):
        tree = plan_text(df).split("\n\n")[0]
        below_shuffle = tree[tree.rindex("Exchange"):]
        assert "Aggregate" not in below_shuffle and "Scan parquet" in below_shuffle


def test_equal_numbers_written_differently_meet_after_the_shuffle(spark):
    rows = [(0.0, float("nan"), None), (-0.0, float("nan"), None), (0.0, -float("nan"), None)] * 5
    df = spark.createDataFrame(rows, "a double, b double, c string").repartition(5)
    assert quality.deduplicate(df).count() == 1
    assert quality.duplicate_summary(df).first()["distinct_count"] == 1


def test_duplicate_summary_nan_equals_nan(spark):
    df = spark.createDataFrame([(math.nan,), (math.nan,), (1.0,)], "p float")
    assert quality.duplicate_summary(df).first()["distinct_count"] == 2


def test_deduplicate_is_idempotent(spark, odd_dir):
    sales = spark.read.parquet(f"{odd_dir}/transactions.parquet")
    once = quality.deduplicate(sales)
    assert once.count() == sales.distinct().count()
    assert quality.deduplicate(once).exceptAll(once).count() == 0


def test_deduplicate_by_key_keeps_one_input_row_per_key(spark, odd_dir):
    sales = spark.read.parquet(f"{odd_dir}/transactions.parquet")
    once = quality.deduplicate(sales, keys=["transaction_id"])
    assert once.count() == sales.select("transaction_id").distinct().count()
    assert once.exceptAll(sales).count() == 0
    again = quality.deduplicate(once, keys=["transaction_id"])
    assert again.exceptAll(once).count() == 0 and once.exceptAll(again).count() == 0
    # The same input gives the same survivors, whatever the partitioning.
    shuffled = quality.deduplicate(sales.repartition(7), keys=["transaction_id"])
    assert shuffled.exceptAll(once).count() == 0


def test_table_profile(spark):
    rows = [("k1", "a"), ("k1", "a"), ("k1", "b"), ("k2", None), (None, "c"), (None, "c")]
    df = spark.createDataFrame(rows, "id string, v string")
    got = {r["column_name"]: r for r in quality.table_profile(df, "t").collect()}
    assert got["id"]["null_count"] == 2 and got["v"]["null_count"] == 1
    assert got["id"]["row_count"] == 6 and got["id"]["distinct_rows"] == 4 and got["id"]["has_duplicates"]
    assert got["id"]["key_duplicates"] == 1 and got["v"]["key_duplicates"] is None


def test_table_profile_tells_nulls_apart_and_shuffles_once(spark):
    rows = [("k1", None, "a", 0.0), ("k1", "a", None, 0.0), ("k2", "a", "b", -0.0), ("k2", "a", "b", 0.0), ("k3", "a", "b", math.nan)]
    df = spark.createDataFrame([*rows, (None, None, "a", 1.0), (None, "a", None, 1.0)], "id string, v string, w string, p float")
    profile = quality.table_profile(df, "t")
    got = {r["column_name"]: r for r in profile.collect()}
    assert got["id"]["row_count"] == 7 and got["id"]["distinct_rows"] == 6 and got["id"]["key_duplicates"] == 2
    assert [got[c]["null_count"] for c in ("id", "v", "w", "p")] == [2, 2, 2, 0]
    # Rows are shuffled once, as hashes; the other exchange gathers the totals.
    plan = profile._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange ") == 2


def test_dimension_key_conflicts(spark):
    rows = [("p1", "x", "c"), ("p1", "x", "c"), ("p2", "y", "c"), ("p2", "y", "d"), ("p3", "z", "c"), (None, "n", "c"), (None, "n", "d")]
    df = spark.createDataFrame(rows, "product_id string, product_name string, category string")
    got = {(r["key_value"], r["row_count"], r["versions"]) for r in quality.dimension_key_conflicts(df, "products", "product_id").collect()}
    assert got == {("p1", 2, 1), ("p2", 2, 2)}


def test_text_variants(spark):
    rows = [("Snacks",), (" Snacks",), ("snacks ",), ("Dairy",), (None,), ("Snacks",)]
    df = spark.createDataFrame(rows, "category string")
    got = {(r["normalized"], r["category"], r["product_rows"]) for r in quality.text_variants(df, "category").collect()}
    assert got == {("snacks", "Snacks", 2), ("snacks", " Snacks", 1), ("snacks", "snacks ", 1)}


def test_column_profile_counts_nan_once(spark):
    df = spark.createDataFrame([(math.nan, "a"), (math.nan, "a"), (1.0, None), (-0.0, "b"), (0.0, "b")], "p float, s string")
    got = {r["column_name"]: (r["non_null"], r["distinct_values"]) for r in quality.column_profile(df).collect()}
    assert got == {"p": (5, 3), "s": (4, 2)}


def test_null_rows_keeps_repeats(spark):
    rows = [("t1", None), ("t1", None), ("t2", math.nan), ("t3", 0.0)]
    df = spark.createDataFrame(rows, "transaction_id string, price float")
    assert [r["transaction_id"] for r in quality.null_rows(df, "price").collect()] == ["t1", "t1"]


def test_deduplicate_by_key_with_an_order(spark):
    rows = [("a", 1, 5.0), ("a", 2, 1.0), ("a", 2, 1.0), ("b", None, 3.0), ("b", 7, None)]
    df = spark.createDataFrame(rows, "k string, q int, p double")
    newest = quality.deduplicate(df, keys=["k"], order_by=[F.col("q").desc_nulls_last()])
    assert sorted(tuple(r) for r in newest.collect()) == [("a", 2, 1.0), ("b", 7, None)]
    smallest = quality.deduplicate(df, keys=["k"])
    assert sorted(tuple(r) for r in smallest.collect()) == [("a", 1, 5.0), ("b", None, 3.0)]
