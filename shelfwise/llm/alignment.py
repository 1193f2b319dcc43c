"""Align the tokens of two tokenizers over the same texts.

Both cut a text into tokens, at different places. Tokens that overlap belong to one group, and a group ends where both
cut. To find the groups of many texts at once, every token points to the token that reaches farthest right among those
it overlaps. Doubling these pointers again and again brings every token to the last one of its group.

Tokens of one group are linked. Links are counted over the corpus, by documents, so that the usual partner of a token can be
told from a chance one. The counts lie in sorted hash arrays that workers memory-map.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import read_documents, store, text_blocks
from shelfwise.llm.hash_store import HashStore, new_store, slot_bits, write_slot
from shelfwise.llm.hashing import mix

#: The split pattern that belongs to the vocabulary of the byte-level tokenizer.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Links that a task counts in memory before it hands the counts on.
COUNTED_LINKS = 1 << 22
#: Places of an id pair in a key: both vocabularies have fewer ids.
ID_BITS = 24


def gather(source: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``source`` that begin and are as long as given, joined."""
    shift = begins - (np.cumsum(sizes) - sizes)
    return source[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


def running(sizes: np.ndarray) -> np.ndarray:
    """Sums of all sizes before each place, and of all."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


class Tokens:
    """Byte strings of a vocabulary, joined."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens])
        self.begins = running(self.sizes)[:-1]

    def spell(self, texts: list[bytes], ids: list[list[int]]) -> list[bool]:
        """Whether the tokens of each text, joined, are the text."""
        every = np.fromiter((i for own in ids for i in own), np.int64)
        cuts = running(self.sizes[every])[running(np.array([len(own) for own in ids]))]
        joined = gather(self.data, self.begins[every], self.sizes[every]).tobytes()
        return [joined[b:e] == text for text, b, e in zip(texts, cuts[:-1].tolist(), cuts[1:].tolist())]


@lru_cache(maxsize=1)
def tokenizers(ranks: bytes, model: bytes):
    """Both tokenizers from their files' contents: a function each from texts to ids, and their tokens. Once for each worker."""
    import sentencepiece
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    first = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [
        bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(second.id_to_piece(list(range(second.get_piece_size()))))
    ]
    return (
        (lambda texts: [first.encode_ordinary(" " + text) for text in texts], Tokens(sorted(merges, key=merges.get))),
        (lambda texts: second.encode(texts, num_threads=1), Tokens(pieces)),
    )


def tokenized(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """``docs`` with ``a_ids`` and ``b_ids``: the ids of both tokenizers as 16- or 32-bit numbers, joined.

    Both are empty for a text that is null, empty or not what its tokens spell.
    """
    files = docs.sparkSession.sparkContext.broadcast((ranks, model))
    kept = [c for c in docs.columns if c != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(*files.value)
        for batch in batches:
            for row, data, bounds in text_blocks(batch["text"]):
                raw = data.tobytes()
                own = [raw[b:e] for b, e in zip(bounds[:-1], bounds[1:])]
                texts, padded = [t.decode("utf-8", "replace") for t in own], [b" " + t for t in own]
                ids = [split(texts) for split, _ in both]
                sound = [bool(t) and all(s) for t, *s in zip(own, *(tokens.spell(padded, i) for (_, tokens), i in zip(both, ids)))]
                columns = [
                    pa.array([np.array(i if ok else [], id_type(len(tokens.sizes))).tobytes() for i, ok in zip(found, sound)], pa.binary())
                    for (_, tokens), found in zip(both, ids)
                ]
                part = batch.slice(row, len(own))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *columns], [*kept, "a_ids", "b_ids"])

    schema = docs.select(*kept, F.lit(b"").alias("a_ids"), F.lit(b"").alias("b_ids")).schema
    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(encode, schema)


def id_type(vocabulary: int) -> type:
    """The smallest type for the ids of a vocabulary of that size."""
    return np.uint16 if vocabulary <= 1 << 16 else np.uint32


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For each token of A, then each of B, the last token of its group; given the bytes at which tokens end.

    The farthest-reaching neighbour of a token is the one that covers its last byte. Where both end, it is that of B, which points to itself.
    """
    n = len(a_ends)
    over = np.searchsorted(b_ends, a_ends)
    under = np.searchsorted(a_ends, b_ends)
    place = np.arange(len(b_ends)) + n
    to = np.concatenate((over + n, np.where(a_ends[under] == b_ends, place, under) if n else place))
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return to
        to = farther


class Aligned:
    """Groups and links of a block of texts, from the ids of both tokenizers (``a`` and ``b``) and how many each text has."""

    def __init__(self, a: np.ndarray, b: np.ndarray, a_counts: np.ndarray, b_counts: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.a, self.b = a.astype(np.int64), b.astype(np.int64)
        self.a_cuts, self.b_cuts = running(a_counts), running(b_counts)
        last = last_of_group(np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b]))
        ends = np.flatnonzero(last[len(a) :] == np.arange(len(b)) + len(a))
        self.a_group = np.searchsorted(ends, last[: len(a)] - len(a))
        self.b_group = np.searchsorted(ends, last[len(a) :] - len(a))
        self.groups = len(ends)
        self.group_cuts = np.searchsorted(ends, self.b_cuts)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, key of the id pair and number of links, for each pair of different ids in each group."""
        sides = []
        for ids, group in ((self.a, self.a_group), (self.b, self.b_group)):
            keys, n = np.unique(group << ID_BITS | ids, return_counts=True)
            sides.append((keys & ((1 << ID_BITS) - 1), n, np.bincount(keys >> ID_BITS, minlength=self.groups)))
        (a, a_n, a_size), (b, b_n, b_size) = sides
        group = np.repeat(np.arange(self.groups), a_size)
        partners = b_size[group]
        left = np.repeat(np.arange(len(a)), partners)
        right = np.repeat(running(b_size)[group] - running(partners)[:-1], partners) + np.arange(int(partners.sum()))
        text = np.searchsorted(self.group_cuts, group[left], "right") - 1
        return text, a[left] << ID_BITS | b[right], a_n[left] * b_n[right]

    def written(self, a_names: np.ndarray, b_names: np.ndarray) -> list[str]:
        """The groups of each text: ids of A joined by commas, a bar and those of B; groups parted by semicolons."""
        a_place = np.arange(len(self.a)) + np.searchsorted(self.b_group, self.a_group)
        b_place = np.arange(len(self.b)) + np.searchsorted(self.a_group, self.b_group, "right")
        names = np.empty(len(self.a) + len(self.b), object)
        ends = lambda group: np.append(group[1:] != group[:-1], True).astype(np.int64)[: len(group)]
        names[a_place] = a_names[ends(self.a_group), self.a]
        names[b_place] = b_names[ends(self.b_group), self.b]
        cuts = self.a_cuts + self.b_cuts
        return ["".join(names[b:e])[:-1] for b, e in zip(cuts[:-1], cuts[1:])]


def aligned_blocks(batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, int, Aligned]]:
    """First row, number of rows and alignment of each block of rows of ``tokenized``."""
    a_wide, b_wide = (np.dtype(id_type(len(s))) for s in sizes)
    for row, a, a_bounds in text_blocks(batch["a_ids"]):
        count = len(a_bounds) - 1
        b_rows = batch["b_ids"].slice(row, count)
        b = np.frombuffer(b"".join(b_rows.to_pylist()), b_wide)
        b_counts = np.array([len(x) for x in b_rows.to_pylist()]) // b_wide.itemsize
        yield row, count, Aligned(np.frombuffer(a.tobytes(), a_wide), b, np.diff(a_bounds) // a_wide.itemsize, b_counts, *sizes)


def count_links(tokens: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> tuple[str, int]:
    """Count the documents that hold each id pair; returns the address and slot bits of the stored counts.

    A pair's column ``best`` is 1 if no other pair of its first id occurs in more documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n, pa.int64())], ["pair", "n"])

        for batch in batches:
            for _, _, block in aligned_blocks(batch, sizes):
                text, key, _ = block.links()
                order = np.lexsort((text, key))
                text, key = text[order], key[order]
                new = np.append(True, (text[1:] != text[:-1]) | (key[1:] != key[:-1]))[: len(key)]
                waiting.append(key[new])
                size += len(waiting[-1])
                if size > COUNTED_LINKS:
                    yield counted()
                    size = 0
        if waiting:
            yield counted()

    pairs = store(tokens.select("a_ids", "b_ids").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    first = F.shiftright("pair", ID_BITS)
    most = pairs.groupBy(first.alias("a")).agg(F.max("n").alias("most"))  # no more rows than the vocabulary has ids
    bits, path = slot_bits(pairs.count()), new_store(tokens.sparkSession)

    def write(table: pa.Table) -> pa.Table:
        keys = mix(table["pair"].to_numpy().view(np.uint64))
        order = np.argsort(keys)
        columns = {"n": table["n"].to_numpy()[order], "best": table["best"].to_numpy()[order]}
        write_slot(path, table["slot"][0].as_py(), {"keys": keys[order], **columns})
        return pa.table({"n": pa.array([len(keys)], pa.int64())})

    def with_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = (mix(batch["pair"].to_numpy().view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int32)
            yield batch.append_column("slot", pa.array(slots))

    rows = pairs.join(most, first == most["a"]).select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    rows.mapInArrow(with_slots, "pair long, n long, best long, slot int").groupBy("slot").applyInArrow(write, "n long").agg(F.sum("n")).collect()
    return path, bits


def align_tokens(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """``docs`` without ``text``, and how two tokenizers cut each text.

    ``ranks_path`` is a byte-level vocabulary (``.tiktoken``), A, which gets each text with a space before it; ``model_path`` is
    a SentencePiece model, B, which adds that space itself. The driver reads both. No special tokens are used.

    Adds ``a_ids`` and ``b_ids`` (binary), ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of one token of A and one of B in a
    group), ``n_best`` (links whose id pair occurs in as many documents as any of its A id), ``count_sum`` (documents of the id pair,
    summed over links) and ``groups`` (``a1,a2|b1;a3|b2,b3``); these replace columns of such names. Null and empty texts have no
    tokens, nor have those that either tokenizer can't spell.
    """
    with open(ranks_path, "rb") as ranks, open(model_path, "rb") as model:
        files = ranks.read(), model.read()
    sizes = tuple(tokens.sizes for _, tokens in tokenizers(*files))
    added = ["a_ids", "b_ids", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    kept = [c for c in docs.columns if c not in (*added, "text")]
    tokens = store(tokenized(docs.select(*kept, "text"), *files))
    path, bits = count_links(tokens, sizes)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = HashStore(path, bits, {"n": np.int64, "best": np.int64})
        names = [np.array([[f"{i}{end}" for i in range(len(s))] for end in ends], object) for s, ends in zip(sizes, (",|", ",;"))]
        for batch in batches:
            for row, size, block in aligned_blocks(batch, sizes):
                text, pairs, times = block.links()
                hashes, which = np.unique(mix(pairs.view(np.uint64)), return_inverse=True)
                _, known = counts.find(hashes)
                total = lambda weights: np.bincount(text, weights, size).astype(np.int64)
                numbers = [
                    np.diff(block.a_cuts), np.diff(block.b_cuts), np.diff(block.group_cuts),
                    total(times), total(known["best"][which] * times), total(known["n"][which] * times),
                ]
                part = batch.slice(row, size)
                columns = [*(part[c] for c in (*kept, "a_ids", "b_ids")), *(pa.array(n, pa.int64()) for n in numbers)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(block.written(*names), pa.string())], [*kept, *added])

    zero = F.lit(0).cast("long")
    schema = tokens.select(*kept, "a_ids", "b_ids", *(zero.alias(c) for c in added[2:-1]), F.lit("").alias("groups")).schema
    return tokens.mapInArrow(align, schema)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a word-piece tokenizer cut every document of ``folder``: counts, and the digest of the groups."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    aligned = align_tokens(read_documents(spark, folder).select("doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
