"""Remove byte strings that occur more than once, found by refining buckets of suffixes.

Within a shard of ``repeats``, the suffixes of all stretches are sorted into buckets by their first bytes. A suffix's
next bytes are the first bytes of the suffix that starts where they do, so sorting each bucket by the bucket numbers
found at that offset doubles the length by which the suffixes are told apart. The new numbers serve the next round, and
a suffix alone in its bucket is never sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import read_documents
from shelfwise.llm.hashing import Spans
from shelfwise.llm.repeats import covered, keyed, repeated_windows, with_runs

#: Bytes of the grams by which windows find each other; at least this many must be alike for two texts to meet.
ANCHOR_BYTES = 200
#: Bytes of the first buckets.
FIRST_BYTES = 50


def byte_symbols(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte is a symbol."""
    return data, bounds


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each value's bucket in sorted order, and whether the value is alone in it."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    new = np.ones(len(values) + 1, bool)
    new[1:-1] = ordered[1:] != ordered[:-1]
    bucket, alone = np.empty(len(values), np.int64), np.empty(len(values), bool)
    bucket[order] = np.cumsum(new[:-1]) - 1
    alone[order] = new[:-1] & new[1:]
    return bucket, alone


def repeated_by_buckets(stretches: list[bytes], window: int) -> list[np.ndarray]:
    """For each stretch, a mask of its strings of ``window`` bytes that occur again in any of the stretches."""
    lengths = np.array([len(s) for s in stretches], np.int64)
    ends = np.cumsum(lengths)
    text = np.frombuffer(b"".join(stretches), np.uint8)
    room = np.repeat(ends, lengths) - np.arange(len(text))  # bytes left in the stretch
    length = min(FIRST_BYTES, window)
    live = np.flatnonzero(room >= length)
    bucket, alone = np.zeros(len(text), np.int64), np.ones(len(text), bool)
    bucket[live], alone[live] = numbered(Spans(text).grams(length)[live])
    used = len(text)
    while length < window:
        offset = min(length, window - length)
        live = live[~alone[live] & (room[live] >= length + offset)]
        number, alone[live] = numbered((bucket[live] << 32) | bucket[live + offset])
        bucket[live] = number + used  # new numbers, so that none equals that of a suffix left alone earlier
        used += len(live)
        length += offset
    return [~alone[end - n : end - window + 1] for n, end in zip(lengths, ends)]


def remove_repeated_bytes(docs: DataFrame, window: int = 400) -> DataFrame:
    """Remove each byte covered by a string of ``window`` bytes that also starts anywhere else in ``docs``.

    Returns ``doc_id``, ``kept`` (binary: the remaining bytes, joined), ``n_bytes``, ``n_removed`` and ``n_spans``
    (maximal removed runs). Strings never cross documents, and are judged on the input, not on what is left. A null
    text is empty. Each row is a document of its own, also when ids or whole rows repeat or are null; other columns are
    left out.
    """
    rows = keyed(docs)
    refine = lambda stretches: repeated_by_buckets(stretches, window)
    runs, bits = repeated_windows(rows, byte_symbols, window, min(ANCHOR_BYTES, window // 2), refine, keep_first=False)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, of in zip(batch["text"], batch["runs"]):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                gone = covered(len(data), of.as_py(), window)
                kept.append(data[~gone].tobytes())
                counts.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1))))
            columns = np.array(counts, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()), *(pa.array(columns[:, i]) for i in range(3))],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return with_runs(rows, runs, bits).mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and digests of the documents of ``folder`` without byte strings of 400 that occur more than once."""
    found = remove_repeated_bytes(read_documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
