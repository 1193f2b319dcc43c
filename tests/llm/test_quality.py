"""Quality counts against plain Python, and verdicts on made-up junk."""

from __future__ import annotations

import random
import re
from collections import Counter

from shelfwise.llm.quality import common_words, document_quality, judge_documents
from tests.llm.texts import SCHEMA, documents, odd_corpus, prose

SENTENCES = "the cat of the house is in a garden and it was on the way to that town for a while, they said".split()


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_counts_against_plain_python(spark):
    rng = random.Random(1)
    rows = odd_corpus() + [(500, "# a\n# a\n\n\n# a | <b> $%&*\x0b x"), (501, " lead\tand trail \n"), (502, "a b " * 7 + "c"), (503, "\x85 \xa0 b")]
    phrase = prose(rng, 11)
    rows += [(600 + k, f"{prose(rng, 9)} {phrase} {prose(rng, k)} {phrase} {prose(rng, 40)}") for k in range(6)]
    got = judge_documents(documents(spark, rows)).collect()
    assert Counter(tuple(r)[:7] for r in got) == Counter((i, *plain_counts(t or "")) for i, t in rows)


def test_junk_goes_and_prose_stays(spark):
    rng = random.Random(2)
    clean = [" ".join(rng.choice(SENTENCES) + rng.choice(["", "", "ly", "ing", "."]) for _ in range(120)) for _ in range(30)]
    junk = [" ".join(w + "$$$&&&###" for w in text.split()) for text in clean[:4]]
    kept = {r.doc_id for r in judge_documents(documents(spark, clean + junk)).where("kept").collect()}
    assert kept == set(range(len(clean)))


def test_long_texts_without_common_words_go(spark):
    """Both kinds of text are made up; the junk has the letters of words, but none that its language uses often."""
    rng = random.Random(4)
    clean = [" ".join(rng.choice(SENTENCES) for _ in range(150)) for _ in range(30)]
    junk = [" ".join("".join(rng.choices("aehinorst", k=7)) for _ in range(150)) for _ in range(4)]
    docs = documents(spark, clean + junk)
    assert {r.doc_id for r in judge_documents(docs).where("kept").collect()} == set(range(len(clean)))
    # Nothing is known of the common words of a language that isn't listed.
    foreign = documents(spark, [(100 + i, t) for i, t in enumerate(junk)], lang="fi")
    assert judge_documents(docs.union(foreign)).where("kept and doc_id >= 100").count() == len(junk)


def test_no_known_language_and_empty_table(spark):
    unknown = judge_documents(documents(spark, [prose(random.Random(3), 60), None], lang=None)).collect()
    assert [r.kept for r in sorted(unknown, key=lambda r: r.doc_id)] == [True, False]
    assert judge_documents(documents(spark, [])).count() == 0


def test_any_script_is_judged_by_its_own_documents(spark):
    """Made-up texts of common words and random ones in scripts without capital letters; junk has random words only."""
    rng = random.Random(6)
    scripts = {"ar": "ابتثجحخدرسشعفقكلمنهوي", "he": "אבגדהוזחטיכלמנסעפצקרשת", "hi": "कखगचजटतदनपबमयरलवसह"}
    rows = []
    for lang, alphabet in scripts.items():
        word = lambda: "".join(rng.choices(alphabet, k=rng.randrange(2, 8)))
        common = [word() for _ in range(10)]
        clean = [" ".join(rng.choice(common) if rng.random() < 0.4 else word() for _ in range(150)) + "." for _ in range(30)]
        junk = [" ".join(word() for _ in range(150)) for _ in range(3)]
        rows += [(len(rows) + i, text, lang, "s" if text in clean else "junk", 0) for i, text in enumerate(clean + junk)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert set(common_words(docs)) == set(scripts)
    kept = {r.doc_id for r in judge_documents(docs).where("kept").collect()}
    assert kept == {i for i, _, _, source, _ in rows if source == "s"}


def test_job_returns_plain_counts(spark, scratch_dir):
    rows = odd_corpus()
    documents(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    got = document_quality(spark, scratch_dir)
    assert got.columns[:7] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"] and "kept" in got.columns
    assert Counter(tuple(r)[:7] for r in got.collect()) == Counter((i, *plain_counts(t or "")) for i, t in rows)
