"""Nearest vectors against a comparison with every vector."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfwise.llm import metric_tree


def expected(rows, every, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q, query in whole.items():
        if q % every == 0:
            scored = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in whole.items() if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


@pytest.mark.parametrize("shard", [20_000, 150])
def test_exact_results_with_ties_and_odd_vectors(spark, monkeypatch, shard):
    monkeypatch.setattr(metric_tree, "SHARD_VECTORS", shard)
    monkeypatch.setattr(metric_tree, "PAGE", 16)
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in np.float32(centers[i % 6] + 0.2 * rng.normal(size=8))]) for i in range(600)]
    rows += [(1000 + i, rows[5][1]) for i in range(90)]
    rows += [(3000, [9e4, -7e4] + [1.0 / 3] * 6), (3020, [5e3] * 8)]  # too long for single precision
    rows += [(2000, None), (2020, [1.0, None] + [0.0] * 6), (2040, [float("nan")] * 8), (2060, [float("inf")] * 8), (2080, [0.0] * 8)]
    table = spark.createDataFrame([*rows, rows[0]], "vec_id long, embedding array<float>")
    got = {tuple(r) for r in metric_tree.nearest_vectors(table).collect()}
    assert got == expected(rows, 20, 20)


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (3, [0.5, 0.5]), (None, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in metric_tree.nearest_vectors(table).collect()] == [(0, 1, 3, 96 * 64)]
    assert metric_tree.nearest_vectors(table.where("false")).count() == 0
