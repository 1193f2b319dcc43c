"""Certain spans against the patterns as they stand; added spans and redaction on made-up personal data."""

from __future__ import annotations

import hashlib
import random
import re
import time

from shelfwise.llm.personal_data import KINDS, candidate_spans, certain_spans, document_personal_data, find_personal_data, luhn, redact
from tests.llm.texts import documents, odd_corpus, prose

# Personal data and credentials in these texts are invented for the test.
SECRET = 'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"'


def plain_spans(text):
    def found(pattern, ok):
        return [m.span() for m in re.finditer(pattern, text) if ok(m[0], re.sub(r"[^0-9]", "", m[0]))]

    yield from ((0, *s) for s in found(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True))
    yield from ((1, *s) for s in found(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))))
    yield from ((2, *s) for s in found(r"[0-9]([\x20-]?[0-9])+", lambda m, d: 13 <= len(d) <= 19 and luhn(d)))
    yield from ((3, *s) for s in found(r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15))


def test_certain_spans_equal_plain_patterns():
    rng = random.Random(7)
    parts = ["a@b.co", "@", ".", "_", "x.y+z", "4111111111111111", "4111 1111-1111 1111", "0", "12", "10.0.0.255", "1.2.3.400", "+1 (555) 010-0199", "+49", "-", " ", "é", "..", "7.7.7.7.7"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert certain_spans(text) == list(plain_spans(text)), text


def test_secrets_are_added_and_prose_is_left_alone(spark):
    rng = random.Random(9)
    clean = [prose(rng, 80) + " extraordinarilylongcompoundword and-a-hyphenated-long-word" for _ in range(40)]
    texts = clean + [f"{prose(rng, 20)} {SECRET.replace('9f', f'{k:02d}')} {prose(rng, 20)} me@example.org" for k in range(12)]
    got = {r.doc_id: r for r in find_personal_data(documents(spark, texts)).collect()}
    assert all(not got[i].spans for i in range(40))
    assert all([KINDS[s.kind] for s in got[i].spans] == ["email", "secret"] for i in range(40, 52))
    safe = {r.doc_id: r.text for r in redact(documents(spark, texts)).collect()}
    assert all(safe[i] == texts[i] for i in range(40))
    assert all('token = "<secret>"' in safe[i] and safe[i].endswith(" <email>") for i in range(40, 52))


def test_odd_rows(spark):
    rows = odd_corpus()
    docs = documents(spark, rows)
    assert find_personal_data(docs).count() == redact(docs).count() == len(rows)
    assert find_personal_data(documents(spark, [])).count() == 0


def test_candidates_never_overlap():
    """A number with many secrets behind it, and random mixtures."""
    rng = random.Random(3)
    secrets = " ".join(hashlib.sha1(bytes([k])).hexdigest() for k in range(20))
    parts = ["555-123-4567", "tel=", "123-45-6789", "a1b2c3d4e5f6a7b8c9", "/", "me@example.org", " ", "=", "4111111111111111"]
    for text in [f"tel=555-123-4567 {secrets}", *("".join(rng.choices(parts, k=12)) for _ in range(500))]:
        certain = certain_spans(text)
        found = candidate_spans(text, certain)
        spans = sorted((s, e) for _, s, e, *_ in found)
        assert all(end <= start for (_, end), (start, _) in zip(spans, spans[1:])), text
        assert not any(s < end and start < e for start, end in spans for _, s, e in certain), text
    assert len(candidate_spans(f"call 555-123-4567 {secrets}", [])) == 21


def test_long_texts_take_time_in_proportion():
    line = "write to me@example.org or 10.0.0.1, tel=555-123-4567, token=9f86d081884c7d659a2feaa0c55ad015 "
    begin = time.process_time()
    text = line * 50_000
    assert len(candidate_spans(text, certain_spans(text))) == 100_000
    assert time.process_time() - begin < 60


def test_redaction_keeps_columns_of_any_name(spark):
    row = ("kept", 5, "me@example.org", [1], "x.y")
    docs = spark.createDataFrame([row, (None, None, None, None, None)], "candidates string, spans int, text string, certain array<int>, `own_0` string")
    got = redact(docs)
    assert got.schema == docs.schema
    assert [tuple(r) for r in got.orderBy("spans").collect()] == [(None,) * 5, ("kept", 5, "<email>", [1], "x.y")]


def test_job_digests_plain_spans(spark, scratch_dir):
    """Counts and digest of the certain spans, from the patterns as they stand."""
    texts = ["me@example.org, 10.0.0.1 and 4111 1111 1111 1111", "call +1 (555) 010-0199", "é me@example.org a@b.co", None, "", "nothing"]
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    for row in document_personal_data(spark, scratch_dir).collect():
        spans = list(plain_spans(texts[row.doc_id] or ""))
        assert tuple(row)[1:5] == tuple(sum(k == kind for k, *_ in spans) for kind in range(4))
        written = ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert row.spans == written
