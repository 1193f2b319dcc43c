"""Aligned tokens against a plain walk over the bytes of each text."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm.alignment import align_tokens, document_alignments, last_of_group
from tests.llm.texts import documents, odd_corpus

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def plain_tokens(text):
    """Ids and bytes of both tokenizers, the first from its other published form."""
    import sentencepiece
    import tokenizers

    first = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = dict(zip(map(chr, visible), visible)) | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    a = [(i, bytes(shown[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    spell = lambda p: bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
    b = [(i, spell(second.id_to_piece(i))) for i in second.encode(text)]
    return a, b


def plain_groups(text):
    if not text:
        return []
    a, b = plain_tokens(text)
    if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == b" " + text.encode():
        return []
    groups, own, a_end, b_end = [], ([], []), 0, 0
    while a or b:
        if a_end <= b_end:
            own[0].append(a[0][0])
            a_end += len(a.pop(0)[1])
        else:
            own[1].append(b[0][0])
            b_end += len(b.pop(0)[1])
        if a_end == b_end:
            groups.append(own)
            own = ([], [])
    return groups


@pytest.mark.skipif(not FOLDER, reason="needs the folder of vocabularies")
def test_against_plain_walk(spark):
    odd = [t for t in odd_corpus() if not isinstance(t, tuple) or t[1] is None or len(t[1]) < 5000]
    texts = [t[1] if isinstance(t, tuple) else t for t in odd]
    texts += ["<|endoftext|> </s> <0x41>", "a▁b", "été 漢字 \U0001f642\x00", "aaaaaaaaaaaaaaaaa  \n\n  x", "1234567 12345.678", " lead", "tail  ", "ab́cﬁ"]
    docs = documents(spark, texts).withColumnRenamed("source", "n_links")
    got = {r.doc_id: r for r in align_tokens(docs, *FILES).collect()}
    groups = [plain_groups(t) for t in texts]
    held = Counter(pair for own in groups for pair in {(a, b) for left, right in own for a in left for b in right})
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    assert len(got) == len(texts)
    for i, own in enumerate(groups):
        links = [(a, b) for left, right in own for a in left for b in right]
        assert got[i].groups == ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in own), texts[i]
        assert (got[i].n_a, got[i].n_b, got[i].n_groups) == (sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own))
        assert (got[i].n_links, got[i].count_sum) == (len(links), sum(held[p] for p in links))
        assert got[i].n_best == sum(held[p] == most[p[0]] for p in links)
    assert sum(map(bool, groups)) > 20


@pytest.mark.skipif(not FOLDER, reason="needs the folder of vocabularies")
def test_job_and_empty_table(spark, scratch_dir):
    documents(spark, ["one two", None, ""]).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = document_alignments(spark, scratch_dir).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows[1:]] == [(0, 0, 0, 0, 0, 0, "")] * 2
    assert rows[0].n_groups == 2 and len(rows[0].groups_sha256) == 64
    assert align_tokens(documents(spark, []), *FILES).count() == 0


def test_pointers_reach_the_end_of_long_groups():
    """Tokens of three and of four bytes meet every twelve; shifted ones only at the end."""
    a = np.append(np.arange(3, 3000, 4), 3001)
    b = np.arange(1, 3002, 4)
    assert set(last_of_group(a, b).tolist()) == {len(a) + len(b) - 1}
    assert len(set(last_of_group(np.arange(3, 25, 3), np.arange(4, 25, 4)).tolist())) == 2
