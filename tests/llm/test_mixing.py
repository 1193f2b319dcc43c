"""Copies per source against target weights."""

from __future__ import annotations

from collections import Counter

from shelfwise.llm.mixing import mix_sources
from tests.llm.texts import SCHEMA, documents, odd_corpus


def test_shares_follow_the_weights_and_runs_repeat(spark):
    sizes = {"big": 6000, "mid": 1500, None: 500, "tiny": 10}
    rows, at = [], 0
    for source, n in sizes.items():
        rows += [(at + i, f"text {at + i}", "en", source, 1) for i in range(n)]
        at += n
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, {"big": 1.0, "mid": 1.0, None: 2.0}).collect()
    counts = Counter(r.source for r in mixed)
    assert "tiny" not in counts
    for source, share in (("big", 0.25), ("mid", 0.25), (None, 0.5)):
        assert abs(counts[source] - share * len(rows)) < 6 * (share * len(rows)) ** 0.5
    copies = Counter(Counter(r.doc_id for r in mixed if r.source is None).values())
    assert 5 < sum(k * n for k, n in copies.items()) / 500 < 11
    again = mix_sources(docs.repartition(3), {"big": 1.0, "mid": 1.0, None: 2.0}).collect()
    assert Counter((r.doc_id, r.copy) for r in again) == Counter((r.doc_id, r.copy) for r in mixed)


def test_odd_rows_and_empty_table(spark):
    rows = odd_corpus()
    mixed = mix_sources(documents(spark, rows).selectExpr("*", "1 as copy", "2 as key", "3 as rate")).collect()
    assert {(r.doc_id, r.text) for r in mixed} <= set(rows) and mixed[0].rate == 3
    assert mix_sources(documents(spark, [])).count() == 0
