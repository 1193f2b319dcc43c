"""Cleaning of the product master on small made-up rows."""

from __future__ import annotations

from shelfwise.operators.masters import clean_product_master


def test_one_row_per_product_and_one_spelling_per_category(spark):
    rows = [
        ("p1", "Tea", "Drinks"),
        ("p1", "Tea", "Drinks"),
        ("p2", "Rum", " DRINKS"),
        ("p3", None, "drinks "),
        ("p3", "Gin", "drinks"),
        ("p4", "Pie", None),
        ("p5", "Jam", "épicerie"),
        ("p6", "Oil", "Épicerie"),
        (None, "Lost", "Drinks"),
    ]
    cleaned = clean_product_master(spark.createDataFrame(rows, "product_id string, product_name string, category string"))
    assert sorted(tuple(r) for r in cleaned.collect()) == [
        ("p1", "Tea", "Drinks", 1),
        ("p2", "Rum", "Drinks", 1),
        ("p3", "Gin", "Drinks", 2),
        ("p4", "Pie", None, 1),
        ("p5", "Jam", "Épicerie", 1),
        ("p6", "Oil", "Épicerie", 1),
    ]
