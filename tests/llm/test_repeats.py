"""Removal of repeated byte strings and passages, against plain searches over all windows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from shelfwise.llm import repeats
from shelfwise.llm.substring_dedup import remove_repeated_passages
from shelfwise.llm.suffix_dedup import byte_symbols, remove_repeated_bytes, repeated_by_buckets
from tests.llm.texts import documents, odd_corpus, prose


def bytes_left(texts, window):
    seen = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - window + 1):
            if seen[t[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        yield bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), sum(1 for part in bytes(gone).split(b"\0") if part)


@pytest.mark.parametrize("window", [400, 60])
def test_repeated_bytes_against_all_windows(spark, window):
    rows = odd_corpus()
    got = remove_repeated_bytes(documents(spark, rows), window).collect()
    want = [(i, *r) for (i, _), r in zip(rows, bytes_left([(t or "").encode() for _, t in rows], window))]
    assert Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got) == Counter(want)


def words_left(rows, window):
    """Rows alike in id and text are one document; ids are distinct otherwise."""
    docs = sorted({(i, t or "") for i, t in rows})
    first = {}
    for i, t in docs:
        words = t.encode().split()
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k : k + window]), (i, k))
    out = defaultdict(list)
    for i, t in docs:
        words = t.encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] != (i, k):
                gone[k : k + window] = [True] * window
        out[i, t] = (i, b" ".join(w for w, g in zip(words, gone) if not g).decode(), len(words), sum(gone))
    return Counter(out[i, t or ""] for i, t in rows)


@pytest.mark.parametrize("window", [20, 9])
def test_repeated_passages_against_all_windows(spark, window):
    rows = [r for r in odd_corpus() if r[0] is not None and r[0] not in (5, 7)]
    rows += rows[:2]
    got = remove_repeated_passages(documents(spark, rows), window).collect()
    assert Counter(map(tuple, got)) == words_left(rows, window)


def test_passages_with_null_and_repeated_ids_lose_no_row(spark):
    rows = odd_corpus()
    got = remove_repeated_passages(documents(spark, rows)).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)


def test_passage_in_many_texts_is_not_left_to_one_shard(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_STRETCHES", 20)
    rng = random.Random(5)
    shared = prose(rng, 40)
    rows = [(i, f"{prose(rng, 20)} {shared} {prose(rng, 20)}") for i in range(300)]
    docs = documents(spark, rows + rows[:1])

    def refine(stretches):
        assert len(stretches) < 150
        return repeated_by_buckets(stretches, 60)

    runs, _ = repeats.repeated_windows(repeats.keyed(docs), byte_symbols, 60, 30, refine, keep_first=False)
    assert runs.count() == 300
    got = remove_repeated_bytes(docs, 60).collect()
    want = [(i, *r) for (i, _), r in zip(rows + rows[:1], bytes_left([t.encode() for _, t in rows + rows[:1]], 60))]
    assert Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got) == Counter(want)
    assert Counter(map(tuple, remove_repeated_passages(docs, 9).collect())) == words_left(rows + rows[:1], 9)


def test_empty_table(spark):
    none = documents(spark, [])
    assert remove_repeated_bytes(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
