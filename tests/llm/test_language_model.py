"""Counts and base scores against plain Python; the model against word frequencies on held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.language_model import held_out, score_texts, train
from tests.llm.texts import documents, odd_corpus


def tokens(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*text.encode().split(), None]


def test_counts_and_base_scores(spark):
    rows = odd_corpus()
    docs = documents(spark, rows).withColumn("held_out", held_out(2, 7))
    got = score_texts(docs, train(docs.where("not held_out"))).collect()
    learned = {r.doc_id for r in docs.where("not held_out").collect()}
    seen = Counter(w for i, t in rows if i in learned for w in tokens(t))
    total = sum(seen.values())
    want = Counter()
    for i, text in rows:
        own = tokens(text)
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own)
        want[i, len(own), sum(seen[w] > 0 for w in own), total, round(base, 4)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 for r in got)


def test_model_beats_word_frequencies_on_held_out_text(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(30)]

    def sentence():
        word, out = rng.choice(words), []
        for _ in range(40):
            out.append(word)
            word = words[(words.index(word) * 7 + rng.randrange(4)) % 30]
        return " ".join(out)

    model = train(documents(spark, [sentence() for _ in range(60)]))
    held = score_texts(documents(spark, [sentence() for _ in range(20)]), model).agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > 0.7 * held[1]


@pytest.mark.parametrize("texts", [[], [None], ["one"]])
def test_little_to_learn_from(spark, texts):
    scored = score_texts(documents(spark, ["one two", None]), train(documents(spark, texts))).collect()
    assert len(scored) == 2 and all(math.isfinite(r.score) for r in scored)
