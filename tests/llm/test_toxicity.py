"""Toxicity scores of held-out texts, and the index against all examples. Slurs are invented words."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm.toxicity import VOTERS, index_examples, score_toxicity, text_terms
from tests.llm.texts import documents, odd_corpus, prose

SLURS = ["grobnik", "zarvush", "plonkter"]


def letters(text):
    return text.translate(str.maketrans("0123456789", "abcdefghij"))


def labelled(rng, n):
    """Texts of which every fourth holds some inflected slurs; long clean ones may hold one."""
    rows = []
    for i in range(n):
        toxic = i % 4 == 0 and i % 10 != 0
        words = letters(prose(rng, rng.randrange(30, 120) if i % 10 else 2000, 900)).split()
        for _ in range(rng.randrange(3, 7) if toxic else int(i % 10 == 0)):
            words.insert(rng.randrange(len(words)), (rng.choice(SLURS) + rng.choice(["", "en", "ost"])).title())
        rows.append((i, " ".join(words), int(toxic), "kept"))
    return rows


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


def test_held_out_texts(spark):
    docs = table(spark, labelled(random.Random(5), 900))
    got = score_toxicity(docs, docs.where("doc_id % 5 != 1")).where("doc_id % 5 == 1").collect()
    assert len(got) == 180 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert sum(r.predicted == r.toxic for r in got) >= 0.97 * len(got)
    assert np.mean([(r.score - r.toxic) ** 2 for r in got]) < 0.03
    assert all(any(e.toxic > 0.5 for e in r.evidence) for r in got if r.predicted)


def test_nearest_examples_are_exact(spark):
    """The blocks that are read hold the best cosines of all examples."""
    index = index_examples(*[table(spark, labelled(random.Random(6), 700))] * 2)
    dense = np.zeros((len(index.own), len(index.keys)))
    for row, (columns, weights) in zip(dense, index.own):
        row[list(columns)] = weights
    assert index.blocks > 1
    for columns, weights in index.own[::7]:
        places, cosines = index.nearest(np.array(columns), np.array(weights))
        query = np.zeros(len(index.keys))
        query[list(columns)] = weights
        np.testing.assert_allclose(cosines, np.sort(dense @ query)[::-1][:VOTERS].clip(max=1), atol=1e-9)
        np.testing.assert_allclose((dense @ query)[places], cosines, atol=1e-8)


def test_terms_are_words_and_stems():
    text, keys, words = text_terms(["Grobnik, grobniken", "", "GROBNIK"])
    assert words.tolist() == [2, 0, 1]
    first, last = set(keys[text == 0].tolist()), set(keys[text == 2].tolist())
    assert len(first) == 7 and last < first  # 4, 5, 6, 7 and 8 letters, and both words


def test_odd_texts_and_nothing_to_learn_from(spark):
    examples = table(spark, [(1000 + i, *rest) for i, *rest in labelled(random.Random(7), 200)])
    odd = documents(spark, odd_corpus()).selectExpr("doc_id", "text", "0 AS toxic", "source AS score")
    docs = odd.union(examples)
    labels = examples.union(table(spark, [(1000, None, 1, None), (None, "", 0, None), (2, "", None, None), (2, "", 7, None), (9999, "", 1, None)]))
    got = score_toxicity(docs, labels).where("doc_id < 1000 OR doc_id IS NULL").collect()
    assert len(got) == odd.count()
    assert len({r.score for r in got if not r.text}) == 1 and all(r.predicted == 0 for r in got)
    unlabelled = score_toxicity(docs, labels.where(F.lit(False))).select("score", "predicted").distinct().collect()
    assert [tuple(r) for r in unlabelled] == [(0.0, 0)]
    assert score_toxicity(docs, labels.where("toxic = 0")).agg(F.max("score")).first()[0] < 0.5
    assert score_toxicity(odd.limit(0), labels).count() == 0
