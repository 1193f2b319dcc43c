"""Sketches and sampling against exact brute-force answers."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfwise.operators import approx
from shelfwise.plans import retail_reports
from shelfwise.sources.readers import load_retail_tables


def test_distinct_estimate_within_bounds(spark, data_root):
    sales = load_retail_tables(spark, os.path.join(data_root, "sf0.01")).sales
    est = {r["store_id"]: r["n"] for r in approx.approx_distinct_per_group(sales, "store_id", "product_id", name="n").collect()}
    exact = {
        r["store_id"]: r["n"]
        for r in sales.groupBy("store_id").agg(F.count_distinct("product_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for store, n in exact.items():
        if n < 10:
            assert est[store] == n
        else:
            assert abs(est[store] - n) <= 0.05 * n


def test_small_groups_are_exact(spark):
    rows = [(g, f"v{g}-{i}") for g in range(200) for i in range(g % 12)] + [(999, None)]
    df = spark.createDataFrame(rows, "g int, v string")
    got = {r["g"]: r["n"] for r in approx.approx_distinct_per_group(df, "g", "v", name="n").collect()}
    assert all(got[g] == g % 12 for g in range(200) if g % 12) and got[999] == 0


def test_key_check(spark, odd_dir):
    sales = load_retail_tables(spark, odd_dir).sales
    row = approx.approx_key_check(sales, "transaction_id").first()
    exact = sales.agg(F.count_distinct("transaction_id"), F.count(F.lit(1)), F.count_if(F.col("transaction_id").isNull())).first()
    assert row["row_count"] == exact[1] and row["null_ids"] == exact[2]
    assert abs(row["approx_distinct_ids"] - exact[0]) <= 0.02 * exact[0]


def test_quantiles_are_close_in_rank(spark, odd_dir):
    got = retail_reports.approx_price_quantiles_by_category(spark, odd_dir).collect()
    enriched = retail_reports.enriched_sales(spark, odd_dir).where(F.col("price").isNotNull() & ~F.isnan("price"))
    prices = defaultdict(list)
    for r in enriched.select("category", "price").collect():
        prices[r["category"]].append(r["price"])
    assert {r["category"] for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r["category"]])
        n = len(values)
        for q, col in zip(approx.QUANTILES, ["p25", "p50", "p75", "p95"]):
            lo = sum(1 for v in values if v < r[col])
            hi = sum(1 for v in values if v <= r[col])
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_stratified_and_repeatable(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    sample = retail_reports.sample_sales_by_category(spark, data_dir)
    kept = Counter(r["category"] for r in sample.select("category").collect())
    totals = Counter(r["category"] for r in retail_reports.enriched_sales(spark, data_dir).select("category").collect())
    for category, n in totals.items():
        assert abs(kept.get(category, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = retail_reports.sample_sales_by_category(spark, data_dir)
        assert again.exceptAll(sample).count() == 0 and sample.exceptAll(again).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    other_seed = retail_reports.sample_sales_by_category(spark, data_dir, seed=11)
    assert other_seed.exceptAll(sample).count() > 0


def test_empty_text_is_a_value(spark):
    from shelfwise.operators.approx import approx_distinct_per_group

    rows = spark.createDataFrame([("s", ""), ("s", None), ("t", None)], "store string, product string")
    assert {tuple(r) for r in approx_distinct_per_group(rows, "store", "product").collect()} == {("s", 1), ("t", 0)}
