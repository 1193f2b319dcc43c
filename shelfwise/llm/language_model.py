"""An interpolated modified Kneser-Ney model of word pairs.

Spark counts the pairs. The counts are kept as sorted hash arrays that workers memory-map to score texts, so no worker
holds the model in its own memory. A pair's probability is its discounted count over that of its first word, and what
discounting frees goes to the second word by the number of different words it follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import hashing
from shelfwise.llm.common import read_documents, store, text_blocks
from shelfwise.llm.hash_store import HashStore, new_store, slot_bits, slot_of, write_slot

#: Stand for the start and the end of a text among the hashes of words.
START, END = np.uint64(0x5354415254000001), np.uint64(0x454E440000000001)
#: Pairs are counted in memory up to so many tokens before they are shuffled.
COUNTED_TOKENS = 1 << 22
#: Words are known by the top 40 bits of their hash where pairs are counted.
SHORT = np.uint64(24)


def token_pairs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token before each token of a block of texts, the tokens, and where each text's tokens start.

    Tokens are hashes of words, with A-Z in lower case, and one end for each text.
    """
    data = hashing.lower(data)
    starts, ends, marks = hashing.words(data, bounds)
    marks = marks + np.arange(len(marks))
    token = np.full(marks[-1], END, np.uint64)
    is_word = np.ones(len(token), bool)
    is_word[marks[1:] - 1] = False
    token[is_word] = hashing.word_hashes(data, starts, ends)
    before = np.append(START, token[:-1]) if len(token) else token
    before[marks[:-1]] = START
    return before, token, marks


def pair_keys(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Keys of pairs; pairs with one first word lie together."""
    return (before >> np.uint64(32) << np.uint64(32)) | (token >> np.uint64(32))


def counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the place of one of each, and the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else np.zeros(0, np.int64)
    if not len(keys):
        return keys, first, first
    return ordered[first], order[first], np.add.reduceat(np.ones(len(keys), np.int64) if counts is None else counts[order], first)


def word_counts(texts: DataFrame) -> DataFrame:
    """``key`` (hash) and ``n`` of every token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [token_pairs(data, bounds)[1] for _, data, bounds in text_blocks(batch["text"])]
            keys, _, n = counted(np.concatenate([np.zeros(0, np.uint64), *found]))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], ["key", "n"])

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def packed(values: np.ndarray) -> bytes:
    """Numbers below 2**40 in five bytes each."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def unpacked(data: list[bytes]) -> np.ndarray:
    """The numbers of ``packed``."""
    short = np.frombuffer(b"".join(data), np.uint8).reshape(-1, 5)
    wide = np.zeros((len(short), 8), np.uint8)
    wide[:, :5] = short
    return wide.view("<u8").ravel()


def pair_counts(texts: DataFrame, bits: int) -> DataFrame:
    """Counts of pairs within parts of the texts: a row for each part and ``slot`` of first words.

    ``before`` holds the first words (short hashes), ``follow`` the number of different words after each, ``word`` those
    words, and ``n`` the pairs' counts. Packed so, pairs take a third of the space of rows when they are shuffled.
    """

    def flush(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        before, token = (np.concatenate([p[i] for p in parts]) >> SHORT for i in (0, 1))
        _, at, n = counted(hashing.mix(before * np.uint64(0x9E3779B97F4A7C15) ^ token))
        order = np.argsort(before[at], kind="stable")
        before, token, n = before[at][order], token[at][order], n[order]
        slots = before >> (np.uint64(40) - np.uint64(bits))
        rows = []
        for begin, end in zip(edges := np.flatnonzero(np.diff(slots.astype(np.int64), prepend=-1)), np.append(edges[1:], len(slots))):
            first, follow = np.unique(before[begin:end], return_counts=True)
            rows.append((int(slots[begin]), packed(first), follow.astype("<i4").tobytes(), packed(token[begin:end]), n[begin:end].astype("<i4").tobytes()))
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.int32(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["slot", "before", "follow", "word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for _, data, bounds in text_blocks(batch["text"]):
                before, token, _ = token_pairs(data, bounds)
                parts.append((before, token))
                size += len(token)
                if size > COUNTED_TOKENS:
                    yield flush(parts)
                    parts, size = [], 0
        if parts:
            yield flush(parts)

    return texts.mapInArrow(count, "slot int, before binary, follow binary, word binary, n binary")


def discounts(ones: float, twos: float, threes: float, fours: float) -> np.ndarray:
    """What to take off counts of 0, 1, 2, and 3 or more, from the numbers of keys counted once to four times."""
    if not ones or not twos:
        return np.array([0.0, 0.5, 0.75, 1.0])
    y = ones / (ones + 2 * twos)
    raw = [1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes if threes else 1.0]
    return np.array([0.0, *(min(max(d, 0.05), k) for k, d in enumerate(raw, 1))])


@dataclass(frozen=True)
class Model:
    """Addresses of a trained model's arrays, and its few numbers."""

    words: str
    word_bits: int
    pairs: str
    pair_bits: int
    contexts: str
    context_bits: int
    tokens: int
    distinct: int
    pair_discounts: tuple[float, ...]
    unseen: float

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """Tokens, known tokens, and log10 probabilities by counts of words alone and by the model, of each text."""
        before, token, marks = token_pairs(data, bounds)
        words, which = np.unique(np.concatenate((token, before)), return_inverse=True)
        _, known = HashStore(self.words, self.word_bits, {"n": np.int64}).find(words)
        columns = {"total": np.int64, "free": np.float32, "share": np.float32}
        _, facts = HashStore(self.contexts, self.context_bits, columns).find(words >> SHORT << SHORT)
        word, context = which[: len(token)], which[len(token) :]
        pairs, pair = np.unique(pair_keys(before >> SHORT << SHORT, token >> SHORT << SHORT), return_inverse=True)
        seen = HashStore(self.pairs, self.pair_bits, {"n": np.int32}).find(pairs)[1]["n"][pair].astype(np.int64)
        count, total = known["n"][word], facts["total"][context]
        share = np.where(facts["share"][word] > 0, facts["share"][word], self.unseen)
        own = np.maximum(0, seen - np.array(self.pair_discounts)[np.minimum(seen, 3)])
        chance = np.where(total > 0, own / np.maximum(total, 1) + facts["free"][context] * share, share)
        sums = lambda values: np.add.reduceat(values, marks[:-1]) if len(values) else np.zeros(0)
        return {
            "n_tokens": np.diff(marks),
            "n_known": sums((count > 0).astype(np.int64)).astype(np.int64),
            "base_score": sums(np.log10((count + 1) / (self.tokens + self.distinct + 1))),
            "score": sums(np.log10(chance)),
        }


def train(texts: DataFrame) -> Model:
    """Count the words and word pairs of all ``texts`` (column ``text``; null: empty)."""
    spark = texts.sparkSession
    words = store(word_counts(texts))
    distinct, tokens = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    word_bits, pair_bits = slot_bits(distinct), slot_bits(tokens // 4)
    word_path, pair_path, context_path = new_store(spark), new_store(spark), new_store(spark)

    def write_words(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        write_slot(word_path, table["slot"][0].as_py(), {"keys": keys[order], "n": table["n"].to_numpy()[order]})
        return pa.table({"n": pa.array([len(keys)], pa.int64())})

    def write_pairs(table: pa.Table) -> pa.Table:
        """Returns what the slot's pairs add to the facts of their first and second words."""
        follow, n = (np.frombuffer(b"".join(table[c].to_pylist()), "<i4") for c in ("follow", "n"))
        before, word = np.repeat(unpacked(table["before"].to_pylist()), follow), unpacked(table["word"].to_pylist())
        keys, at, n = counted(pair_keys(before << SHORT, word << SHORT), n)
        before, word = before[at], word[at]
        write_slot(pair_path, table["slot"][0].as_py(), {"keys": keys, "n": np.minimum(n, 2**31 - 1).astype(np.int32)})
        contexts, where = np.unique(before, return_inverse=True)
        facts = [np.bincount(where, n).astype(np.int64), *(np.bincount(where, n == k).astype(np.int64) for k in (1, 2, 3, 4)),
                 np.bincount(where, n > 2).astype(np.int64)]
        followers, follows = np.unique(word, return_counts=True)
        none = np.zeros(len(followers), np.int64)
        columns = [np.concatenate((contexts, followers)).astype(np.int64), *(np.concatenate((f, none)) for f in facts),
                   np.concatenate((np.zeros(len(contexts), np.int64), follows))]
        return pa.table(dict(zip(names, columns)))

    names = ["word", "total", "n1", "n2", "n3", "n4", "more", "follows"]
    words.withColumn("slot", slot_of(F.col("key"), word_bits)).groupBy("slot").applyInArrow(write_words, "n long").agg(F.sum("n")).collect()
    facts = pair_counts(texts, pair_bits).groupBy("slot").applyInArrow(write_pairs, ", ".join(f"{c} long" for c in names))
    facts = store(facts.groupBy("word").agg(*(F.sum(c).alias(c) for c in names[1:])))

    times = lambda k: F.count_if(F.col("follows") == k)
    sums = facts.agg(*(F.sum(f"n{k}") for k in (1, 2, 3, 4)), *(times(k) for k in (1, 2, 3, 4)), times(0), F.count(F.lit(1)), F.sum("follows")).first()
    sums = [float(v or 0) for v in sums]
    of_pairs, of_words = discounts(*sums[:4]), discounts(*sums[4:8])
    seen, different = sums[9] - sums[8], max(1.0, sums[10])
    freed = of_words[1] * sums[4] + of_words[2] * sums[5] + of_words[3] * (seen - sums[4] - sums[5])
    unseen = max(freed, 0.5) / different / (seen + 1)
    context_bits = slot_bits(int(sums[9]))

    def write_contexts(table: pa.Table) -> pa.Table:
        column = {c: table[c].to_numpy() for c in names}
        keys = column["word"].astype(np.uint64) << SHORT
        order = np.argsort(keys)
        free = of_pairs[1] * column["n1"] + of_pairs[2] * column["n2"] + of_pairs[3] * column["more"]
        follows = column["follows"]
        share = np.where(follows > 0, (follows - of_words[np.minimum(follows, 3)]) / different + unseen, 0.0)
        write_slot(context_path, table["slot"][0].as_py(), {
            "keys": keys[order], "total": column["total"][order],
            "free": (free / np.maximum(column["total"], 1))[order].astype(np.float32), "share": share[order].astype(np.float32),
        })
        return pa.table({"n": pa.array([len(keys)], pa.int64())})

    in_slot = slot_of(F.call_function("shiftleft", F.col("word"), F.lit(int(SHORT))), context_bits)
    facts.withColumn("slot", in_slot).groupBy("slot").applyInArrow(write_contexts, "n long").agg(F.sum("n")).collect()
    return Model(word_path, word_bits, pair_path, pair_bits, context_path, context_bits, int(tokens), int(distinct), tuple(of_pairs), unseen)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probabilities of the texts of ``docs``.

    Returns the columns of ``docs`` except ``text``, with ``n_tokens`` (words and one end), ``n_known`` (tokens that
    training saw), ``train_tokens``, ``base_score`` (by add-one counts of words alone) and ``score`` (by the model);
    perplexity is ``10 ** (-score / n_tokens)``. These replace columns of the same names. A null text is empty: its only
    token is the end. With nothing to learn from, every token is unseen.
    """
    added = ["n_tokens", "n_known", "base_score", "score"]
    kept = [c for c in docs.columns if c not in (*added, "train_tokens", "text")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_blocks(batch["text"]):
                found = model.scores(data, bounds)
                part = batch.slice(row, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *(pa.array(found[c]) for c in added)], [*kept, *added])

    zero = F.lit(0).cast("long")
    schema = docs.select(*kept, zero.alias("n_tokens"), zero.alias("n_known"), F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score")).schema
    scored = docs.select(*kept, "text").mapInArrow(score, schema)
    return scored.withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def held_out(remainder: int, parts: int) -> Column:
    """Whether a document is left out of training: one part in ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of ``folder``, by a model of six sevenths of them."""
    docs = read_documents(spark, folder).select("doc_id", "text", held_out(2, 7).alias("held_out"))
    return score_texts(docs, train(docs.where(~F.col("held_out")).select("text")))
