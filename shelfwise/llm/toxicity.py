"""Score texts for toxicity by their nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors. The vocabulary is learned: words, and stems of
words, that occur in toxic examples much more often than chance would have it. All other words together are one more
term, so that a slur weighs less in a long text than in a short one.

The examples lie in an inverted index. The postings of a term are cut into blocks of examples, and the greatest weight in each
block is known. These bound what any example of a block can reach, so most blocks needn't be read, and still the nearest
examples are exact. They vote with weights that fall with distance. A logistic curve, fitted to the votes that examples
get from all others, turns votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import read_documents, store, text_blocks
from shelfwise.llm.hashing import Spans, mix

#: Labelled texts of each label that are used as examples at most: those with the least hashes. Others of the label are
#: stood for by a greater weight of these.
EXAMPLES = 2_000
#: Examples that vote on a text.
VOTERS = 20
#: Letters of the stems that words are cut to, besides whole words.
STEMS = (4, 5, 6, 7, 8)
#: How much likelier than chance a term's split between labels must be, as a G statistic with one degree of freedom.
TELLING = 30.0
#: Examples in a block of the index.
BLOCK = 64
#: Characters that are hashed at once.
STRETCH = 1 << 17
#: The term that stands for all words outside the vocabulary.
OTHER = 0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)


def text_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and key of every word and stem in the texts, and each text's number of words. Case doesn't matter."""
    texts = [t.lower() for t in texts]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
    letter = np.append(_letters()[points], False)
    first = np.zeros(len(letter), bool)
    first[bounds] = True
    before = np.append(False, letter[:-1])
    starts = np.flatnonzero(letter & (first | ~before))
    ends = np.flatnonzero(before & (first | ~letter))
    text = np.searchsorted(bounds, starts, "right") - 1
    keys, owners = [np.zeros(0, np.uint64)], [text[:0]]
    parts = np.flatnonzero(np.diff(starts // STRETCH, prepend=-1))
    for first_word, next_word in zip(parts, np.append(parts[1:], len(starts))):
        begin, end = starts[first_word:next_word], ends[first_word:next_word]
        spans = Spans(mix(points[begin[0] : end[-1]].astype(np.uint64) + np.uint64(1)))
        begin, end, own = begin - begin[0], end - begin[0], text[first_word:next_word]
        keys.append(mix(spans.hash(begin, end) + np.uint64(1)))
        owners.append(own)
        for size in STEMS:
            longer = end - begin > size
            keys.append(mix(spans.hash(begin[longer], begin[longer] + size)))
            owners.append(own[longer])
    return np.concatenate(owners), np.concatenate(keys), np.bincount(text, minlength=len(texts))


class ExampleIndex:
    """Labelled examples as unit vectors in blocks, with the greatest weight of each term in each block.

    ``postings`` are examples, terms (hashes, or ``OTHER``) and how often each occurs; ``idf`` the terms' rarity. Examples with
    equal vectors are one, which votes as often as there were.
    """

    def __init__(self, example: np.ndarray, term: np.ndarray, count: np.ndarray, idf: dict[int, float], ids: np.ndarray, toxic: np.ndarray, weight: np.ndarray):
        self.keys = np.array(sorted(idf), np.uint64)
        self.idf = np.array([idf[k] for k in self.keys.tolist()])
        column = np.searchsorted(self.keys, term)
        order = np.lexsort((column, example))
        cuts = np.searchsorted(example[order], np.arange(len(ids) + 1))
        groups: dict[tuple, list[int]] = {}
        for i, (b, e) in enumerate(zip(cuts[:-1], cuts[1:])):
            own = column[order[b:e]]
            groups.setdefault(self.vector(own, count[order[b:e]]), []).append(i)
        # Blocks hold examples with the same weightiest term and about the same share of other words, so bounds are tight.
        weightiest = lambda v: max(zip(v[1][1:], v[0][1:]), default=(0.0, 0))[1]
        vectors = sorted(groups, key=lambda v: (weightiest(v), v[1][0], v))
        members = [groups[v] for v in vectors]
        self.own = vectors
        self.ids = np.array([ids[m].min() for m in members])
        self.mass = np.array([weight[m].sum() for m in members])
        self.toxic = np.array([(weight[m] * toxic[m]).sum() for m in members])
        place = np.repeat(np.arange(len(vectors)), [len(v[0]) for v in vectors])
        columns, weights = (np.concatenate([np.array(v[k]) for v in vectors]) for k in (0, 1))
        self.blocks = -(-len(vectors) // BLOCK)
        cell = columns * self.blocks + place // BLOCK
        order = np.argsort(cell, kind="stable")
        self.place, self.weights = place[order], weights[order]
        self.cells = np.searchsorted(cell[order], np.arange(len(self.keys) * self.blocks + 1))
        self.most = np.zeros(len(self.keys) * self.blocks)
        np.maximum.at(self.most, cell, weights)
        self.most = self.most.reshape(len(self.keys), self.blocks)
        self.curve = (1.0, 0.0)
        self.vote = lru_cache(maxsize=1 << 15)(self.count_votes)

    def vector(self, columns: np.ndarray, counts: np.ndarray) -> tuple[tuple[int, ...], tuple[float, ...]]:
        """Terms and weights of a unit vector; the first term is that of other words."""
        weights = (1 + np.log(np.maximum(counts, 1))) * self.idf[columns]
        weights = (weights / np.sqrt((weights**2).sum())).round(9)
        return tuple(columns.tolist()), tuple(weights.tolist())

    def products(self, columns: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Examples of the blocks that share a term with the vector, and their cosines."""
        cells = (columns[:, None] * self.blocks + blocks).ravel()
        begins, sizes = self.cells[cells], self.cells[cells + 1] - self.cells[cells]
        at = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
        found = np.bincount(self.place[at], self.weights[at] * np.repeat(np.repeat(weights, len(blocks)), sizes), len(self.ids))
        places = np.flatnonzero(found)
        return places, found[places]

    def nearest(self, columns: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``VOTERS`` examples of greatest cosine, and these. Ties go to earlier examples."""
        bounds = weights @ self.most[columns]
        order = np.argsort(-bounds, kind="stable")
        places, cosines, least, read, step = np.zeros(0, np.int64), np.zeros(0), 0.0, 0, 2
        while read < len(order) and bounds[order[read]] >= least - 1e-9:
            found, more = self.products(columns, weights, order[read : read + step])
            near = more >= least - 1e-9
            places, cosines = np.append(places, found[near]), np.append(cosines, more[near])
            if len(cosines) >= VOTERS:
                least = np.partition(cosines, -VOTERS)[-VOTERS]
            read, step = read + step, 2 * step
        best = np.lexsort((places, -cosines))[:VOTERS]
        return places[best], np.minimum(cosines[best], 1.0)

    def count_votes(self, vector: tuple[tuple[int, ...], tuple[float, ...]], without: tuple[float, float] = (0.0, 0.0)) -> tuple[float, tuple]:
        """Share of votes for toxic, and the nearest examples with their cosine and share of toxic texts.

        Examples vote in order of distance until ``VOTERS`` texts have. ``without`` takes a text that is an example itself, and its
        label, out of the first.
        """
        places, cosines = self.nearest(np.array(vector[0]), np.array(vector[1]))
        mass, toxic = self.mass[places].copy(), self.toxic[places].copy()
        if without[0]:
            same = next((k for k, p in enumerate(places.tolist()) if self.own[p] == vector), None)
            if same is not None:
                mass[same], toxic[same] = max(0.0, mass[same] - without[0]), max(0.0, toxic[same] - without[0] * without[1])
        votes = np.clip(VOTERS - (np.cumsum(mass) - mass), 0, mass)
        share = toxic / np.maximum(mass, 1e-9)
        force = votes / (1.01 - cosines)
        evidence = tuple(zip(self.ids[places[:3]].tolist(), cosines[:3].tolist(), (self.toxic / self.mass)[places[:3]].tolist()))
        return float((force * share).sum() / max(1e-9, force.sum())), evidence

    def calibrate(self) -> None:
        """Fit the curve from votes to probabilities by Newton's method, each example judged by the others."""
        rows = []
        for k, vector in enumerate(self.own):
            for label, weight in ((1.0, self.toxic[k]), (0.0, self.mass[k] - self.toxic[k])):
                if weight > 1e-9:
                    rows.append((self.count_votes(vector, (min(1.0, weight), label))[0], label, weight))
        share, label, weight = map(np.array, zip(*rows))
        x, beta = np.stack((share, np.ones(len(share)))), np.array([4.0, -2.0])
        for _ in range(50):
            chance = 1 / (1 + np.exp(-np.clip(beta @ x, -30, 30)))
            slope = x @ (weight * (label - chance)) - 0.1 * (beta - [4.0, -2.0])
            bend = (x * weight * chance * (1 - chance)) @ x.T + 0.1 * np.eye(2)
            beta = beta + np.clip(np.linalg.solve(bend, slope), -2, 2)
        self.curve = (max(0.0, float(beta[0])), float(beta[1]))

    def score(self, texts: list[str]) -> list[tuple[float, tuple]]:
        """Probability that each text is toxic, and the evidence."""
        text, keys, words = text_terms(texts)
        column = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[column] == keys
        pairs, counts = np.unique(text[known] * len(self.keys) + column[known], return_counts=True)
        cuts = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(self.keys))
        out = []
        for n, b, e in zip(words.tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
            vector = self.vector(np.append(0, pairs[b:e] % len(self.keys)), np.append(n, counts[b:e]))
            share, evidence = self.vote(vector)
            out.append((1 / (1 + float(np.exp(-(self.curve[0] * share + self.curve[1])))), evidence))
        return out

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "vote"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.vote = lru_cache(maxsize=1 << 15)(self.count_votes)


def chosen_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of at most ``EXAMPLES`` documents of each label: ``doc_id``, ``text``, ``toxic`` and ``weight``.

    An id with several labels counts as toxic if one says so. Only ids and labels are shuffled; texts are read for the chosen ids.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = store(known.join(docs.select("doc_id"), "doc_id", "left_semi"))
    numbers = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = known.withColumn("weight", F.lit(1.0)).limit(0)
    for label, n in numbers.items():
        own = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
        chosen = chosen.union(own.withColumn("weight", F.lit(max(1.0, n / EXAMPLES))))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def _surprise(toxic: Column, clean: Column, n_toxic: float, n_clean: float) -> Column:
    """The G statistic of a term that so many toxic and clean examples hold."""
    f = lambda n: F.when(n > 0, n * F.log(n)).otherwise(0.0)
    total = lambda n: float(n * np.log(n)) if n > 0 else 0.0
    n, held = n_toxic + n_clean, toxic + clean
    cells = f(toxic) + f(clean) + f(F.lit(n_toxic) - toxic) + f(F.lit(n_clean) - clean)
    return 2 * (cells - f(held) - f(F.lit(n) - held) - total(n_toxic) - total(n_clean) + total(n))


def index_examples(docs: DataFrame, labels: DataFrame) -> ExampleIndex | None:
    """Learn vocabulary, index and curve from the ``docs`` (``doc_id``, ``text``) that ``labels`` knows; None if it knows none.

    What reaches the driver is bounded by ``EXAMPLES``: for each, its label, its number of words and its telling terms.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_blocks(batch["text"]):
                size = len(bounds) - 1
                text, keys, words = text_terms([data[b:e].tobytes().decode("utf-8", "replace") for b, e in zip(bounds[:-1], bounds[1:])])
                text, keys = np.append(text, np.arange(size)), np.append(keys, np.full(size, OTHER, np.uint64))
                order = np.lexsort((keys, text))
                text, keys = text[order], keys[order]
                new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (keys[1:] != keys[:-1])))
                text, keys, counts = text[new], keys[new], np.diff(np.append(new, len(keys)))
                counts = np.where(keys == OTHER, words[text], counts)
                part, at = batch.slice(row, size), pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [*(part[c].take(at) for c in ("example", "doc_id", "toxic", "weight")), pa.array(keys.view(np.int64)), pa.array(counts, pa.int64())],
                    ["example", "doc_id", "toxic", "weight", "term", "count"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Numbers of examples differ from run to run, but are fixed once stored.
    examples = chosen_examples(docs, labels).withColumn("example", F.monotonically_increasing_id())
    found = store(examples.mapInArrow(terms, f"example long, doc_id {id_type}, toxic int, weight double, term long, count long"))
    texts = found.where(F.col("term") == OTHER).toPandas()
    if texts.empty:
        return None
    n_toxic, n_clean = float((texts["toxic"] == 1).sum()), float((texts["toxic"] == 0).sum())
    held = found.where(F.col("term") != OTHER).groupBy("term").agg(F.sum("toxic").cast("double").alias("bad"), F.count(F.lit(1)).cast("double").alias("n"))
    clean = F.col("n") - F.col("bad")
    more = F.col("bad") * n_clean > clean * n_toxic
    telling = held.where(more & (_surprise(F.col("bad"), clean, n_toxic, n_clean) > TELLING)).select("term", "n")
    postings = found.join(telling, "term").select("example", "term", "count", "n").toPandas()
    number = {e: i for i, e in enumerate(texts["example"])}
    idf = {OTHER: 1.0} | {t % (1 << 64): float(np.log(len(texts) / n)) for t, n in zip(postings["term"], postings["n"])}
    index = ExampleIndex(
        np.append(np.arange(len(texts)), postings["example"].map(number).to_numpy(np.int64)),
        np.append(np.full(len(texts), OTHER, np.uint64), postings["term"].to_numpy(np.int64).view(np.uint64)),
        np.append(texts["count"].to_numpy(np.int64), postings["count"].to_numpy(np.int64)),
        idf, *(texts[c].to_numpy() for c in ("doc_id", "toxic", "weight")),
    )
    index.calibrate()
    return index


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from 0.5 on, else 0) and ``evidence``, which replace columns of these names.

    Learns from the texts whose ``doc_id`` is in ``labels``, which has it and ``toxic`` (0 or 1; other rows are ignored). Scores
    depend on the text alone. ``evidence`` holds the three nearest examples: ``doc_id``, ``cosine`` and the share of toxic texts among those of that vector. Null and empty texts are
    scored like texts without any telling word. With no example at all, every score is 0 and there is no evidence.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted", "evidence")]
    none = F.array().cast(f"array<struct<doc_id:{docs.schema['doc_id'].dataType.simpleString()},cosine:double,toxic:double>>")
    index = index_examples(docs, labels)
    if index is None:
        return docs.select(*kept, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"), none.alias("evidence"))
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, bounds in text_blocks(batch["text"]):
                found += shared.value.score([data[b:e].tobytes().decode("utf-8", "replace") for b, e in zip(bounds[:-1], bounds[1:])])
            types = [("doc_id", batch["doc_id"].type), ("cosine", pa.float64()), ("toxic", pa.float64())]
            evidence = [[dict(zip(("doc_id", "cosine", "toxic"), e)) for e in own] for _, own in found]
            scores = [s for s, _ in found]
            columns = [pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32()), pa.array(evidence, pa.list_(pa.struct(types)))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *columns], [*kept, "score", "predicted", "evidence"])

    schema = docs.select(*kept, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"), none.alias("evidence")).schema
    return docs.select(*dict.fromkeys([*kept, "doc_id", "text"])).mapInArrow(judge, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of ``folder``, learned from the labelled ones in four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 5 == 0
    docs = read_documents(spark, folder).select("doc_id", "text", held_out.alias("held_out"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    return score_toxicity(docs, labels).select("doc_id", "held_out", "score", "predicted", "evidence")
