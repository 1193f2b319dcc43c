"""Enrichment joins and reports: hand-made cases and invariants over the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.money import line_cents
from shelfwise.operators import enrich, reports
from shelfwise.sources.readers import load_retail_tables

SALES_DDL = "transaction_id string, store_id string, product_id string, quantity int, transaction_date string, price float"


@pytest.fixture()
def star(spark):
    products = spark.createDataFrame(
        [("p1", "Apple", "Fruit"), ("p2", "Milk", "Dairy"), ("p2", "Milk 2", "Dairy"), ("p3", "Bread", None)],
        "product_id string, product_name string, category string",
    )
    stores = spark.createDataFrame([("s1", "One", "Town"), ("s2", "Two", "City")], "store_id string, store_name string, location string")
    sales = spark.createDataFrame(
        [
            ("t1", "s1", "p1", 2, "2024-01-05", 1.25),
            ("t2", "s1", "p2", 1, "05-01-2024", 2.0),
            ("t3", "s2", "p3", None, "n/a", 3.0),
            ("t4", "s9", "p1", 1, "2024-01-05", 1.0),
            ("t5", None, "p1", 1, "2024-01-05", 1.0),
            ("t6", "s1", "p9", 1, "2024-01-05", 1.0),
            ("t7", "s1", None, 1, "2024-01-05", 1.0),
            ("t8", "s2", "p1", 3, "2024-02-01", None),
        ],
        SALES_DDL,
    )
    return sales, products, stores


def test_enrich_drops_unknown_and_null_keys_and_multiplies_repeated(star):
    sales, products, stores = star
    enriched = enrich.enrich_sales(sales, products, stores)
    ids = sorted(r["transaction_id"] for r in enriched.collect())
    assert ids == ["t1", "t2", "t2", "t3", "t8"]
    t2 = enriched.where("transaction_id = 't2'").first()
    assert str(t2["transaction_date"]) == "2024-01-05"
    assert enriched.columns == list(enrich.ENRICHED_COLUMNS)
    details = enrich.enrich_sales(sales, products, stores, with_store_details=True)
    assert details.columns == list(enrich.STORE_DETAIL_COLUMNS)


def test_orphans_and_coverage(star):
    sales, products, stores = star
    orphans = {(r["transaction_id"], r["missing_product"], r["missing_store"]) for r in enrich.orphan_sales(sales, products, stores).collect()}
    assert orphans == {("t4", False, True), ("t5", False, True), ("t6", True, False), ("t7", True, False)}
    c = enrich.join_coverage(sales, products, stores).first().asDict()
    assert c == {"sale_rows": 8, "no_product": 2, "no_store": 2, "no_match": 4, "matched_sales": 4, "enriched_rows": 5}


def test_revenue_report_cases(star):
    sales, products, stores = star
    got = {(r["store_id"], r["category"]): r["total_revenue"] for r in reports.revenue_by_store_category(sales, products, stores).collect()}
    # t2 is doubled by the repeated product; t3 has no quantity and t8 no price, so their groups are null.
    assert got == {("s1", "Fruit"): 2.5, ("s1", "Dairy"): 4.0, ("s2", None): None, ("s2", "Fruit"): None}


def test_monthly_quantity_orders_nulls_first(star):
    sales, products, stores = star
    rows = [tuple(r) for r in reports.monthly_quantity(sales, products, stores).collect()]
    assert rows == [(None, None, None, None), (2024, 1, "Dairy", 2), (2024, 1, "Fruit", 2), (2024, 2, "Fruit", 3)]


def test_rollup_levels(star):
    sales, products, stores = star
    rows = {(r["level"], r["store_id"], r["category"]): r["revenue"] for r in reports.revenue_rollup(sales, products, stores).collect()}
    assert rows[(0, "s2", None)] is None
    assert rows[(1, "s1", None)] == 6.5
    assert rows[(2, None, None)] == 6.5


def test_star_totals_equal_row_level_totals(spark, odd_dir):
    """Grouped revenue adds up to line revenue, against a plain row-level aggregation."""
    t = load_retail_tables(spark, odd_dir)
    keys = ["store_id", "category"]
    fast = reports.star_totals(t.sales, t.products, t.stores, keys)
    enriched = enrich.join_stores(enrich.join_products(t.sales, t.products), t.stores)
    slow = enriched.groupBy(*keys).agg(
        F.sum(line_cents("quantity", "price")).alias("revenue_cents"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.count(F.lit(1)).alias("sale_lines"),
    )
    assert fast.exceptAll(slow.select(*fast.columns)).count() == 0
    assert slow.select(*fast.columns).exceptAll(fast).count() == 0
    line_total = enriched.agg(F.sum(line_cents("quantity", "price"))).first()[0]
    assert fast.agg(F.sum("revenue_cents")).first()[0] == line_total


def test_top_products_ranks_are_consecutive(spark, odd_dir):
    t = load_retail_tables(spark, odd_dir)
    top = reports.top_products_by_revenue(t.sales, t.products, t.stores).collect()
    by_category = {}
    for r in top:
        by_category.setdefault(r["category"], []).append(r)
    for rows in by_category.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= 10
        assert all(a["revenue"] >= b["revenue"] for a, b in zip(rows, rows[1:]))


def test_pivot_columns_follow_categories(star):
    sales, products, stores = star
    pivot = reports.monthly_quantity_pivot(sales, products, stores)
    assert pivot.columns[:2] == ["year", "month"]
    assert set(pivot.columns[2:]) == {"Dairy", "Fruit", "null"}
