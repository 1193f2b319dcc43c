"""Byte-level byte-pair encoding and decoding with a given vocabulary.

Texts are split into pieces that merges never cross. Every distinct piece of the corpus is encoded once, by
a fold over its bytes that joins the pair of lowest rank again and again. The encoded pieces are stored as sorted hash
arrays; texts are then encoded by looking their pieces up. Decoding joins the byte strings of the ids.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import read_documents, text_blocks
from shelfwise.llm.hash_store import HashStore, new_store, slot_bits, slot_of, write_slot
from shelfwise.llm.hashing import Spans, mix

#: Pieces that a task remembers, so as not to send them again; it may forget them at any time.
REMEMBERED_PIECES = 500_000
#: Distinct pieces that a text adds to the corpus, about; it only sets the number of files.
PIECES_OF_TEXT = 20
_LETTER, _NUMBER, _OTHER, _WHITE = 0, 1, 2, 3


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a ``.tiktoken`` file in the order of their ranks."""
    with open(path, "rb") as lines:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    return [token for _, token in pairs]


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    import regex

    points = np.arange(0x110000, dtype=np.uint32)
    every = points[(points >> 11) != 27].tobytes().decode("utf-32-le")  # all but surrogates
    found = np.full(0x110000, _OTHER, np.uint8)
    for number, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_WHITE, r"\s+")):
        for match in regex.finditer(pattern, every):
            begin, end = ord(match[0][0]), ord(match[0][-1])
            found[begin : end + 1] = np.where((np.arange(begin, end + 1) >> 11) == 27, _OTHER, number)
    return found


def piece_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mask of the characters at which pieces start, for texts whose code points lie between ``bounds``.

    A piece is an English contraction ending ('s, 't, 're, 've, 'm, 'll, 'd), or a run of letters, of numbers or of
    other signs with at most one space before it, or white space; the last of several white spaces before a word
    stands apart from the others.
    """
    n = len(points)
    if not n:
        return np.zeros(0, bool)
    kind = _classes()[points]
    first = np.zeros(n + 1, bool)
    first[bounds] = True
    last = first[1:]
    before, after = np.append(_WHITE, kind[:-1]), np.append(kind[1:], _WHITE)
    change = first[:n] | (kind != before)
    joined = np.append(False, points[:-1] == 32) & ~first[:n]  # a space before it belongs to the piece
    white = kind == _WHITE
    start = np.where(white, change | (~last & (after != _WHITE)), change & ~joined)
    quote = np.flatnonzero((points == 39) & start & ~last & (after == _LETTER))
    padded = np.append(points, [0, 0, 0])
    one, two = padded[quote + 1], padded[quote + 2]
    two = np.where(last[np.minimum(quote + 1, n - 1)], 0, two)
    size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
    for a, b in ("re", "ve", "ll"):
        size = np.where((one == ord(a)) & (two == ord(b)), 2, size)
    quote, size = quote[size > 0], size[size > 0]
    start[quote + 1] = False
    following = quote + 1 + size
    following = following[(following < n)]
    start[following[(kind[following] == _LETTER)]] = True
    return start


def split_pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of the pieces of a block of texts, and where each text's pieces start."""
    heads = np.flatnonzero((data & 0xC0) != 0x80)  # bytes that begin a character
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = heads[piece_starts(points, np.searchsorted(heads, bounds))]
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, bounds)


def piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix(Spans(data).hash(starts, ends) + (ends - starts).astype(np.uint64))


def merged_ids(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: a fold of merges over its bytes, always of the neighbours whose joined bytes rank lowest.

    Equal ranks go from left to right. A queue of pairs keeps long pieces cheap.
    """
    size = len(piece)
    if piece in ranks:
        return [ranks[piece]]
    end = list(range(1, size + 1))  # where the part that starts here ends; 0 once it belongs to another
    before = list(range(-1, size - 1))  # where the part before it starts
    queue: list[tuple[int, int, int]] = []

    def offer(start: int, stop: int) -> None:
        rank = ranks.get(piece[start:stop])
        if rank is not None:
            heapq.heappush(queue, (rank, start, stop))

    for start in range(size - 1):
        offer(start, start + 2)
    while queue:
        _, start, stop = heapq.heappop(queue)
        middle = end[start]
        if not middle or middle == size or end[middle] != stop:
            continue  # one of the two has been merged since
        end[start], end[middle] = stop, 0
        if start:
            offer(before[start], stop)
        if stop < size:
            before[stop] = start
            offer(start, end[stop])
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : end[start]]])
        start = end[start]
    return ids


class Codec:
    """Encodes blocks of texts from stored pieces, and decodes ids."""

    def __init__(self, tokens: list[bytes], path: str, bits: int):
        self.store = HashStore(path, bits, {"begin": np.int64, "count": np.int32})
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens])
        self.begins = np.cumsum(self.sizes) - self.sizes

    @staticmethod
    def gather(source: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The stretches of ``source`` that begin and are as long as given, joined."""
        shift = begins - (np.cumsum(sizes) - sizes)
        return source[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts of a block, joined, and where each text's ids start."""
        starts, ends, marks = split_pieces(data, bounds)
        keys, which = np.unique(piece_hashes(data, starts, ends), return_inverse=True)
        found, values = self.store.find(keys)
        if not found.all():
            raise ValueError("a piece of the text isn't among the encoded pieces")
        slots = (keys >> np.uint64(64 - self.store.bits)).astype(np.int64)
        parts = [np.zeros(0, np.uint32)]
        for slot in np.unique(slots):
            own = slots == slot
            parts.append(self.gather(self.store.column(int(slot), "ids", np.uint32), values["begin"][own], values["count"][own]))
        known, sizes = np.concatenate(parts), values["count"].astype(np.int64)
        ids = self.gather(known, (np.cumsum(sizes) - sizes)[which], sizes[which])
        return ids, np.concatenate(([0], np.cumsum(sizes[which])))[marks]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of the ids, joined."""
        return self.gather(self.bytes, self.begins[ids], self.sizes[ids])


def encoded_pieces(docs: DataFrame, tokens: list[bytes]) -> tuple[str, int]:
    """Encode every distinct piece of the texts once; returns the address and slot bits of the stored result."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, data, bounds in text_blocks(batch["text"]):
                starts, ends, _ = split_pieces(data, bounds)
                keys, at = np.unique(piece_hashes(data, starts, ends), return_index=True)
                new = np.fromiter((key not in seen for key in keys.tolist()), bool, len(keys))
                keys, at = keys[new], at[new]
                if len(seen) > REMEMBERED_PIECES:
                    seen.clear()
                seen.update(keys.tolist())
                raw = data.tobytes()
                found = [raw[b:e] for b, e in zip(starts[at].tolist(), ends[at].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(found, pa.binary())], ["key", "piece"])

    bits, path = max(6, slot_bits(docs.count() * PIECES_OF_TEXT)), new_store(docs.sparkSession)

    vocabulary = docs.sparkSession.sparkContext.broadcast({token: rank for rank, token in enumerate(tokens)})

    def write(table: pa.Table) -> pa.Table:
        keys, at = np.unique(table["key"].to_numpy().view(np.uint64), return_index=True)
        ids = [merged_ids(piece, vocabulary.value) for piece in table["piece"].take(pa.array(at)).to_pylist()]
        counts = np.array([len(i) for i in ids], np.int32)
        write_slot(path, table["slot"][0].as_py(), {
            "keys": keys, "count": counts, "begin": np.cumsum(counts, dtype=np.int64) - counts,
            "ids": np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum())),
        })
        return pa.table({"n": pa.array([len(keys)], pa.int64())})

    found = docs.select("text").mapInArrow(pieces, "key long, piece binary").withColumn("slot", slot_of(F.col("key"), bits))
    found.groupBy("slot").applyInArrow(write, "n long").agg(F.sum("n")).collect()
    return path, bits


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token ids of every text, and the text decoded from them again.

    ``ranks_path`` names a ``.tiktoken`` file that the driver can read (default: ``byte_bpe_50k.tiktoken`` in the folder
    that the environment variable TOKENIZER_DIR names). Returns the columns of ``docs`` with ``ids`` (binary: unsigned
    32-bit little-endian numbers), ``n_tokens`` and ``decoded`` (binary), which replace columns of those names. No
    special tokens are used. Null and empty texts have no tokens.
    """
    tokens = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    path, bits = encoded_pieces(docs, tokens)
    kept = [c for c in docs.columns if c not in ("ids", "n_tokens", "decoded")]
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokens)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary.value, path, bits)
        for batch in batches:
            for row, data, bounds in text_blocks(batch["text"]):
                ids, marks = codec.encode(data, bounds)
                cuts = list(zip(marks[:-1].tolist(), marks[1:].tolist()))
                part = batch.slice(row, len(cuts))
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in kept), pa.array([ids[b:e].tobytes() for b, e in cuts], pa.binary()), pa.array(np.diff(marks)),
                     pa.array([codec.decode(ids[b:e]).tobytes() for b, e in cuts], pa.binary())],
                    [*kept, "ids", "n_tokens", "decoded"],
                )

    rows = docs.select(*kept)
    schema = rows.select("*", F.lit(b"").alias("ids"), F.lit(0).cast("long").alias("n_tokens"), F.lit(b"").alias("decoded")).schema
    return rows.mapInArrow(encode, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of the tokens of every document of ``folder``, and the digest of the text they decode to."""
    encoded = encode_documents(read_documents(spark, folder).select("doc_id", "text"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
