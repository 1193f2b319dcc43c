"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shelfwise.llm import near_dedup
from shelfwise.llm.graph import components
from tests.llm.texts import documents, odd_corpus, prose


def shingle_set(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = text.encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingle_set(t) for _, t in rows]
    label = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(i):
                both = len(sets[i] & sets[j])
                if label[i] != label[j] and both and 100 * both >= 75 * len(sets[i] | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    least = {}
    for (i, _), group in zip(rows, label):
        if i is not None:
            least[group] = min(least.get(group, i), i)
    return Counter((i, len(s), least.get(g), i == least.get(g)) for (i, _), s, g in zip(rows, sets, label))


def edited(rng, text, share):
    return " ".join(f"e{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split())


def test_components_against_all_pairs(spark):
    rng = random.Random(5)
    base = [prose(rng, 150) for _ in range(4)]
    rows = odd_corpus() + [(100 + i, edited(rng, base[i % 4], rng.choice([0.01, 0.02, 0.04, 0.1]))) for i in range(80)]
    rows += [(300, base[0].upper()), (301, base[0]), (302, "two words"), (303, "Two  words"), (304, "three of them")]
    got = near_dedup.near_duplicates(documents(spark, rows))
    assert Counter(tuple(r)[1:5] for r in got.collect()) == expected(rows)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 9)
    monkeypatch.setattr(near_dedup, "POOL_SETS", 5)
    rng = random.Random(6)
    base = prose(rng, 200)
    rows = [(i, edited(rng, base, rng.choice([0.01, 0.03, 0.05]))) for i in range(60)]
    got = near_dedup.near_duplicates(documents(spark, rows))
    assert Counter(tuple(r)[1:5] for r in got.collect()) == expected(rows)


@pytest.mark.parametrize("edges, want", [([], {}), ([(1, 2), (2, 3), (9, 8), (3, 4), (4, 1), (5, 5)], {1: 1, 2: 1, 3: 1, 4: 1, 8: 8, 9: 8}),
                                         ([(i, i + 1) for i in range(40)], dict.fromkeys(range(41), 0))])
def test_graph_components(spark, edges, want):
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len(want) and dict(map(tuple, found)) == want


def test_empty_table(spark):
    assert near_dedup.near_duplicates(documents(spark, [])).count() == 0


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(11)
    base = prose(rng, 200)
    rows = [(i, edited(rng, base, 0.01)) for i in range(5, 25)] + [(1, base), (1, base), (2, None), (3, ""), (None, base), (4, prose(rng, 50))]
    left = near_dedup.without_near_duplicates(documents(spark, rows)).collect()
    assert Counter(r.doc_id for r in left) == Counter([1, 2, 3, 4])
