"""Repaired values one by one, and the tables that a repair leaves behind. The odd texts are made up."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from shelfwise.operators.feed_repair import whole_number, written_day, written_price
from shelfwise.plans.feed_jobs import feed_repair_rejects, feed_validate_quarantine


def read_each(spark, repair, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", repair(F.col("text")).alias("value"))
    return [r.value for r in rows.orderBy("i").collect()]


def test_values(spark):
    numbers = {"3.0": 3, "1e1": 10, "-2.00": -2, "25e-1": None, "3.5": None, "x": None, "quantity": None, "99999999999": None, "1,000": None}
    assert read_each(spark, whole_number, numbers) == list(numbers.values())
    prices = {"$4.50": 4.5, "4,25": 4.25, "$1234,50": 1234.5, "$$4.50": None, "1,234.50": None, "4,5": None, "free": None, "4.50 EUR": None}
    assert read_each(spark, written_price, prices) == list(prices.values())
    days = {
        "2024-03-05 10:11:12": date(2024, 3, 5), "3/5/2024": date(2024, 3, 5), "2024-3-5": date(2024, 3, 5), "Mar 5, 2024": date(2024, 3, 5),
        "dec 31, 2024 00:00:00": date(2024, 12, 31), "May 07, 2024": date(2024, 5, 7), "29-02-2023": None, "3/5/24": None, "05.03.2024": None, "soon": None,
    }
    assert read_each(spark, written_day, days) == list(days.values())


def test_tables_and_a_second_run(spark, odd_dir, scratch_dir):
    every = feed_validate_quarantine(spark, odd_dir).select("batch_id", "line_no", "reject_reason").toPandas()
    for _ in range(2):
        rows = feed_repair_rejects(spark, odd_dir, scratch_dir).toPandas()
        assert len(rows) == every["reject_reason"].notna().sum()
        assert rows["open_reason"].isna().any() and rows["open_reason"].notna().any()
        loaded = spark.read.parquet(f"{scratch_dir}/typed_sales")
        assert loaded.where("origin = 'repaired'").count() == rows["open_reason"].isna().sum()
        assert loaded.count() + spark.read.parquet(f"{scratch_dir}/quarantine").count() == len(every)
    assert spark.read.parquet(f"{scratch_dir}/quarantine").where("quantity = 'quantity' AND open_reason = 'quantity'").count() > 0
