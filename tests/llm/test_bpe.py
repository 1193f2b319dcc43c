"""Encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import tiktoken

from shelfwise.llm.bpe import encode_documents, read_ranks
from tests.llm.texts import documents, odd_corpus

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_ids_equal_those_of_tiktoken_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(read_ranks(path))}, special_tokens={})
    rng = random.Random(8)
    signs = ["'", "s", "t", "re", "ve", "ll", "d", "m", " ", "  ", "\n", "\t", "é", "漢", "🙂", "9", "12", "!", "''", " ", " ", "Z", "\x00", "²"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(400)]
    texts += ["Don't they'll we've 'sand ''s 's", "<|endoftext|>", "x" * 3000, "\x85\x1c　 a"]
    rows = [*odd_corpus(), *((1000 + i, t) for i, t in enumerate(texts))]
    got = encode_documents(documents(spark, rows), path).select("doc_id", "ids", "n_tokens", "decoded").collect()
    want = Counter()
    for i, text in rows:
        ids = library.encode_ordinary(text or "")
        want[i, np.array(ids, "<u4").tobytes(), len(ids), (text or "").encode()] += 1
    assert Counter((r.doc_id, bytes(r.ids), r.n_tokens, bytes(r.decoded)) for r in got) == want


def test_empty_table(spark):
    assert encode_documents(documents(spark, [])).count() == 0
