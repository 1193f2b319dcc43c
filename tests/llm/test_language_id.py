"""Languages of held-out texts made from different syllables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shelfwise.llm.language_id import identify_languages
from tests.llm.texts import SCHEMA, documents, odd_corpus

SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "shi"], "bb": ["sch", "ung", "ein", "ber", "keit"], "cc": ["ión", "os", "que", "la", "ñe"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 5))) for _ in range(n))


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, lang, rng.randrange(3, 200)), lang, "s", 0) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    rows += [(900, None, "aa", "s", 0), (901, "12 !?", "bb", "s", 0), (902, "", None, None, None), (903, text(rng, "bb", 9000), None, "s", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") % 4 != 2).collect()}
    assert len(got) == len(rows)
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "bb"]
    held = [r for i, r in got.items() if i < 900 and i % 4 == 2]
    assert sum(r.lang_pred == r.lang for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_to_learn_from_and_empty_table(spark):
    unlabelled = identify_languages(documents(spark, odd_corpus(), lang=None))
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}
    assert identify_languages(documents(spark, [])).count() == 0
