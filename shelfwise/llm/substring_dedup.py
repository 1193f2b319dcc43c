"""Remove passages that an earlier document, or an earlier place of the same one, already holds.

Texts are matched as sequences of words. Each shard of ``repeats`` builds a compressed index over its distinct
stretches of text; the stretches are then streamed through it, and backward search gives for every place how many of
the words before it occur elsewhere. Windows that reach the threshold and have an earlier occurrence are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import hashing
from shelfwise.llm.common import read_documents
from shelfwise.llm.fm_index import FmIndex
from shelfwise.llm.repeats import covered, keyed, repeated_windows, with_runs

#: Words of the grams by which windows find each other.
ANCHOR_WORDS = 8


def word_symbols(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word is a symbol: its 64-bit hash."""
    starts, ends, marks = hashing.words(data, bounds)
    return hashing.word_hashes(data, starts, ends), marks


def repeated_later(stretches: list[bytes], window: int) -> list[np.ndarray]:
    """For each stretch, a mask of its windows of words that also start earlier in the stretches."""
    index = FmIndex([np.frombuffer(s, np.uint64) for s in stretches])
    counts = index.ends - index.starts - window + 1
    first = np.concatenate(([0], np.cumsum(counts)))
    starts = np.repeat(index.starts - first[:-1], counts) + np.arange(first[-1])
    length, low, high = index.matching_statistics(starts + window, window)
    found = np.flatnonzero(length == window)
    later = np.zeros(len(starts), bool)
    later[found] = index.earliest(low[found], high[found]) < starts[found]
    return [later[b:e] for b, e in zip(first[:-1], first[1:])]


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word covered by ``window`` words in a row that also start earlier in ``docs``.

    Earlier means in a document of smaller ``doc_id`` (null is the smallest), or before it in the same document.
    Returns ``doc_id``, ``kept`` (the remaining words, joined by single spaces), ``n_words`` and ``n_removed``. Windows
    never cross documents and are judged on the input. Words are parted by ASCII white space and compared unchanged; a
    null text has none. Rows alike in id and text count as one document and get the same result; among other rows of
    one id, the order is fixed but arbitrary. Other columns are left out.
    """
    rows = keyed(docs)
    refine = lambda stretches: repeated_later(stretches, window)
    runs, bits = repeated_windows(rows, word_symbols, window, min(ANCHOR_WORDS, window), refine, keep_first=True)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, of in zip(batch["text"], batch["runs"]):
                words = text.as_buffer().to_pybytes().split()
                total = len(words)
                if of.is_valid:
                    gone = covered(total, of.as_py(), window)
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                kept.append(b" ".join(words))
                counts.append((total, total - len(words)))
            columns = np.array(counts, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(columns[:, 0]), pa.array(columns[:, 1])],
                ["doc_id", "kept", "n_words", "n_removed"],
            )

    return with_runs(rows, runs, bits).mapInArrow(remove, "doc_id long, kept string, n_words long, n_removed long")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and digests of the documents of ``folder`` without passages of 20 words that stand earlier in the table."""
    found = remove_repeated_passages(read_documents(spark, folder))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
