"""Versions of master rows over several deliveries."""

from __future__ import annotations

from datetime import date

from shelfwise.operators.master_history import load_delivery

DELIVERIES = {
    "2024-01-01": [("a", "Tea", "Hot"), ("b", "Ice", None), ("c", "Pie", "Food"), (None, "Lost", "Food")],
    "2024-02-01": [("a", "Tea", "Hot"), ("b", "Ice", "Cold"), ("d", None, None)],
    "2024-03-01": [("a", "Tea", "Hot"), ("b", "Ice", "Cold"), ("c", "Pie", "Food"), ("d", None, None)],
}


def test_versions_and_a_repeated_delivery(spark, scratch_dir):
    for day in [*DELIVERIES, "2024-03-01"]:
        delivery = spark.createDataFrame(DELIVERIES[day], "item string, name string, kind string")
        history = load_delivery(spark, f"{scratch_dir}/history", delivery, "item", day)
    first, second, third = (date(2024, month, 1) for month in (1, 2, 3))
    assert sorted(map(tuple, history.collect()), key=lambda r: (r[0], r[3])) == [
        ("a", "Tea", "Hot", first, None),
        ("b", "Ice", None, first, second),
        ("b", "Ice", "Cold", second, None),
        ("c", "Pie", "Food", first, second),
        ("c", "Pie", "Food", third, None),
        ("d", None, None, second, None),
    ]
