"""Joins by time against plain loops, and their plans. All rows are made up."""

from __future__ import annotations

import random
from datetime import date, timedelta

from shelfwise.operators.time_joins import as_of_join, days_in_periods

START = date(2024, 1, 1)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_as_of_join_carries_entries_over_stretches(spark):
    """A key with nearly all rows, keys without history, and gaps much longer than a stretch."""
    rng = random.Random(1)
    day = lambda: START + timedelta(rng.choice([rng.randrange(40), rng.randrange(900)]))
    rows = [(i, rng.choice(["hot"] * 8 + ["rare", "new", None]), rng.choice([day(), day(), day(), None])) for i in range(600)]
    prices = {("hot", day()): k for k in range(40)} | {("rare", START): 99, ("gone", START): 1}
    history = spark.createDataFrame([(k, d, p) for (k, d), p in prices.items()] + [(None, START, 5), ("hot", None, 6)], "item string, seen date, price int")
    asked = spark.createDataFrame(rows, "n int, item string, day date")
    for stretch in (7, 90):
        got = {r.n: (r.seen, r.price) for r in as_of_join(asked, history, "item", "day", "seen", stretch).collect()}
        assert len(got) == len(rows)
        for n, item, when in rows:
            earlier = [(d, p) for (k, d), p in prices.items() if k == item and when and d < when]
            assert got[n] == max(earlier, default=(None, None))


def test_days_in_periods_is_an_equi_join(spark):
    rng = random.Random(2)
    days = [(rng.choice("ab"), START + timedelta(rng.randrange(200)), i) for i in range(300)]
    periods = [(rng.choice("abc"), n, START + timedelta(first), START + timedelta(first + rng.choice([0, 3, 90]))) for n, first in enumerate(rng.sample(range(200), 30))]
    joined = days_in_periods(
        spark.createDataFrame(days, "item string, day date, i int"), spark.createDataFrame(periods, "item string, n int, first date, last date"),
        "item", "day", "first", "last",
    )
    want = sorted((n, i) for k, n, first, last in periods for item, day, i in days if k == item and first <= day <= last)
    assert sorted((r.n, r.i) for r in joined.collect()) == want
    assert "NestedLoop" not in plan_of(joined) and "Cartesian" not in plan_of(joined)
