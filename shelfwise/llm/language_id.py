"""Language identification by cross-parsing.

A text is cut into phrases, each the longest run of characters that occurs somewhere in a language's training text.
The closer the text is to the language, the longer its phrases and the fewer of them. A suffix automaton of the
training text finds each phrase in one pass; the language that needs the fewest phrases, normalised for the amount of
its training text, wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import read_documents, store, text_blocks

#: The result for a text that holds no letter.
UNDETERMINED = "und"
#: Labelled texts per language that training reads at most.
TRAINING_TEXTS = 100
#: Characters of training text in all, shared equally by the languages: this bounds the automata's size.
TRAINING_CHARS = 80_000
#: Texts are parsed in pieces of so many characters, many at a time.
PIECE = 256
_BREAK, _OTHER, _PAD = 0, 1, 2


def automaton(text: np.ndarray, width: int) -> np.ndarray:
    """Transitions of the suffix automaton of a coded text: a row per state, a column per code, -1 for none."""
    following, link, length = [{}], [-1], [0]
    last = 0
    for code in text.tolist():
        state = len(following)
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in following[at]:
            following[at][code] = state
            at = link[at]
        if at >= 0:
            to = following[at][code]
            if length[to] == length[at] + 1:
                link[state] = to
            else:
                copy = len(following)
                following.append(dict(following[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = link[state] = copy
                while at >= 0 and following[at].get(code) == to:
                    following[at][code] = copy
                    at = link[at]
        last = state
    table = np.full((len(following), width), -1, np.int32)
    for state, row in enumerate(following):
        for code, to in row.items():
            table[state, code] = to
    return table


class CrossParser:
    """Counts the phrases that texts need in each language."""

    def __init__(self, training: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in training]
        texts = [np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32) for _, text in training]
        points = np.arange(0x110000)
        self.letter = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
        self.codes = np.where(self.letter, _OTHER, _BREAK).astype(np.uint8)
        known, counts = np.unique(np.concatenate([t[self.letter[t]] for t in texts]), return_counts=True)
        known = known[np.argsort(-counts, kind="stable")][:120]
        self.codes[known] = np.arange(len(known)) + _PAD + 1
        self.width = len(known) + _PAD + 1
        tables, self.roots, rows = [], [], 0
        for text in texts:
            table = automaton(self.coded(text), self.width)
            table[:, _OTHER] = -1
            table[:, _PAD] = np.arange(len(table))
            self.roots.append(rows)
            tables.append(np.where(table < 0, -1, table + rows))
            rows += len(table)
        self.table = np.concatenate(tables).ravel().astype(np.int32)
        self.weights = np.array([np.log2(max(2, len(self.coded(t)))) for t in texts])

    def coded(self, points: np.ndarray) -> np.ndarray:
        """Codes of characters; anything but letters becomes one break between words."""
        codes = self.codes[points]
        return codes[(codes != _BREAK) | np.append(True, codes[:-1] != _BREAK)]

    def phrases(self, points: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text between ``bounds`` needs in each language, and the number of its letters and breaks."""
        codes = self.codes[points]
        keep = (codes != _BREAK) | np.append(True, codes[:-1] != _BREAK)
        marks = np.concatenate(([0], np.cumsum(keep)))[bounds]
        codes, lengths = codes[keep], np.diff(marks)
        pieces = -(-lengths // PIECE)
        of = np.repeat(np.arange(len(lengths)), pieces)
        number = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = marks[of] + number * PIECE
        sizes = np.minimum(PIECE, marks[of + 1] - starts)
        at = starts[None, :] + np.arange(PIECE)[:, None]
        grid = np.where(np.arange(PIECE)[:, None] < sizes, codes[np.minimum(at, len(codes) - 1)], _PAD) if len(of) else at
        roots = np.array(self.roots)[:, None]
        state = np.repeat(roots, len(of), axis=1)
        count = np.zeros(state.shape, np.int64)
        for column in grid.astype(np.int64) if len(of) else ():
            to = self.table[state * self.width + column]
            ended = to < 0
            count += ended
            state = np.where(ended, self.table[roots * self.width + column], to)
            np.copyto(state, roots, where=state < 0)
        totals = np.zeros((len(self.roots), len(lengths)))
        for language in range(len(self.roots)):
            totals[language] = np.bincount(of, count[language] + 1, len(lengths))
        return totals, lengths


@lru_cache(maxsize=1)
def _parser(training: tuple[tuple[str, str], ...]) -> CrossParser:
    """One parser per Python worker."""
    return CrossParser(training)


def training_texts(docs: DataFrame, labelled: Column) -> tuple[tuple[str, str], ...]:
    """A bounded sample of labelled texts: each language and its share of ``TRAINING_CHARS``.

    The texts of a language are those with the least hashes of ``doc_id`` and ``text``.
    """
    rows = docs.where(labelled & F.col("lang").isNotNull() & (F.length("text") > 0))
    order = F.xxhash64("doc_id", "text")
    chosen = rows.select("lang", order.alias("place")).distinct()
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    chosen = store(chosen.withColumn("nth", nth).where(F.col("nth") <= TRAINING_TEXTS))
    languages = chosen.select("lang").distinct().count()
    share = TRAINING_CHARS // max(1, languages)
    texts = rows.select("lang", order.alias("place"), F.left("text", F.lit(share)).alias("text"))
    found = texts.join(chosen, ["lang", "place"]).select("lang", "nth", "text").dropDuplicates(["lang", "nth"]).collect()
    joined: dict[str, str] = {}
    for row in sorted(found, key=lambda r: (r.lang, r.nth)):
        joined[row.lang] = (joined.get(row.lang, "") + "\n" + row.text)[:share]
    return tuple(joined.items())


def identify_languages(docs: DataFrame, labelled: Column | None = None) -> DataFrame:
    """Each row of ``docs`` with ``lang_pred`` and ``score``; input columns of these names are replaced.

    Learns from the ``text`` and ``lang`` of rows for which ``labelled`` holds (all by default), and predicts from the
    text alone. ``lang_pred`` is a learned language, or ``und`` if the text is null or has no letter, or if there is
    nothing to learn from. ``score`` lies between 0 and 1: how far the next best language falls behind. Languages that
    tie are taken in alphabetical order.
    """
    training = training_texts(docs, F.lit(True) if labelled is None else labelled)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for _, data, bounds in text_blocks(batch["text"]):
                texts = [data[b:e].tobytes().decode("utf-8", "replace").lower() for b, e in zip(bounds[:-1], bounds[1:])]
                points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
                marks = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
                parser = _parser(training)
                letters = np.concatenate(([0], np.cumsum(parser.letter[points])))[marks]
                phrases, _ = parser.phrases(points, marks)
                cost = phrases * parser.weights[:, None]
                best = cost.argmin(axis=0)
                ordered = np.sort(cost, axis=0)
                second = ordered[min(1, len(ordered) - 1)]
                has = np.diff(letters) > 0
                names += [parser.languages[k] if ok else UNDETERMINED for k, ok in zip(best, has)]
                scores.append(np.where(has, 1 - ordered[0] / np.maximum(second, 1e-9), 0.0))
            rest = [batch[c] for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                [*kept, "lang_pred", "score"],
            )

    if not training:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.select(*kept).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document of ``folder``, learned from three quarters of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 4 == 2
    docs = read_documents(spark, folder).select("doc_id", "text", "lang", held_out.alias("held_out"))
    return identify_languages(docs, ~F.col("held_out")).select("doc_id", "held_out", "lang_pred", "score")
