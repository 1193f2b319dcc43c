"""Find windows of symbols that occur more than once in a corpus, without comparing texts pair by pair.

Three steps, all sized by the text:

1. Every run of windows with a common anchor (``anchors``) becomes one row, shuffled by anchor. A stretch of text that
   occurs again as a whole settles all its windows there.
2. Where one anchor has several different stretches, one row per distinct stretch is left to refine: its symbols are
   cut out of the texts and dealt out by anchor. Equal windows have equal anchors, so they meet in one shard.
3. The caller's method decides, within a shard, which of the windows repeat.

An anchor with more different stretches than a shard should hold, such as one in a passage that many texts quote, isn't
sent to a shard. Its windows become rows of their own, dealt out by the hash of the whole window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.anchors import anchor_runs
from shelfwise.llm.common import document_key, store, text_blocks
from shelfwise.llm.hashing import Spans, mix

#: Distinct stretches to refine in one shard, about, and the most that one anchor brings to it.
SHARD_STRETCHES = 2000
#: Bits of the map that tells texts with repeats from most texts without; 2 MB at any size of the input.
MAP_BITS = 1 << 24

#: Doc ids of null are taken as the smallest.
NO_ID = -(1 << 63)

#: Splits a block of texts (bytes, bounds) into symbols (bytes or 64-bit hashes) and their bounds.
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and ``key``, which is alike only for rows alike in both."""
    return docs.select(document_key().alias("key"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))


def within_text(runs: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the runs whose stretch stands in the same text earlier, and of those where it does so earlier or later."""
    same = mix(runs["anchor"].view(np.uint64) ^ mix(runs["stretch"].view(np.uint64) ^ mix(runs["text"].astype(np.uint64))))
    _, first, which, counts = np.unique(same, return_index=True, return_inverse=True, return_counts=True)
    return first[which] != np.arange(len(same)), counts[which] > 1


def anchor_rows(docs: DataFrame, symbols: Symbols, window: int, gram: int, keep_first: bool) -> DataFrame:
    """One row per run of windows with one anchor.

    ``settled`` marks those that repeat within their own text. All but the first of these get an anchor of their own, so
    that a text of endless repeats doesn't send them all to one task.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, doc_id = batch["key"], batch["doc_id"].fill_null(NO_ID)
            for row, data, bounds in text_blocks(batch["text"]):
                found = anchor_runs(*symbols(data, bounds), window, gram)
                later, repeated = within_text(found)
                at = pa.array(found["text"] + row)
                own = mix(key.take(at).to_numpy().view(np.uint64) + found["first"].astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [key.take(at), doc_id.take(at), pa.array(found["first"], pa.int32()), pa.array(found["last"], pa.int32()),
                     pa.array(np.where(later, own, found["anchor"])), pa.array(found["stretch"]), pa.array(later if keep_first else repeated)],
                    ["key", "doc_id", "first", "last", "anchor", "stretch", "settled"],
                )

    return docs.mapInArrow(runs, "key long, doc_id long, first int, last int, anchor long, stretch long, settled boolean")


def sort_out(runs: DataFrame, keep_first: bool) -> DataFrame:
    """Rows of ``anchor_rows`` that repeat as a whole (``whole``) or stand for a stretch to refine (``refine``).

    With ``keep_first``, the earliest occurrence of a stretch, by ``doc_id`` and place, isn't a repeat.
    """
    order = ["doc_id", "key", "first"]
    of_anchor = Window.partitionBy("anchor").orderBy("stretch", *order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    of_stretch = Window.partitionBy("anchor", "stretch").orderBy(*order)
    seen = runs.select(
        "*",
        (F.first("stretch").over(of_anchor) != F.last("stretch").over(of_anchor)).alias("several"),
    )
    if keep_first:
        whole = F.dense_rank().over(of_stretch) > 1
    else:
        whole = F.lead("key").over(of_stretch).isNotNull() | F.lag("key").over(of_stretch).isNotNull()
    seen = seen.select("*", (F.col("settled") | whole).alias("whole"), ((F.row_number().over(of_stretch) == 1) & F.col("several")).alias("refine"))
    return store(seen.where("whole or refine").select("key", "doc_id", "first", "last", "anchor", "whole", "refine"))


def bit_map(keys: DataFrame) -> DataFrame:
    """A bit map of hashed keys, of at most ``MAP_BITS`` bits: rows of a slot number and 64 bits."""
    place = F.pmod("key", F.lit(MAP_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    slots = keys.select(F.shiftright(place, 6).alias("slot"), bit.alias("bit"))
    return store(slots.groupBy("slot").agg(F.bit_or("bit").alias("bits")))


def marked(docs: DataFrame, bits: DataFrame) -> DataFrame:
    """``docs`` with ``maybe``: false only where the row's key isn't in the bit map. No text is shuffled for it."""
    place = F.pmod("key", F.lit(MAP_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    joined = docs.join(F.broadcast(bits), F.shiftright(place, 6) == F.col("slot"), "left")
    return joined.select(*docs.columns, F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False)).alias("maybe"))


def stretches(docs: DataFrame, rows: DataFrame, symbols: Symbols, window: int) -> DataFrame:
    """The symbols of each stretch in ``rows``, as bytes."""
    wanted = rows.groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["runs"]
            for row, data, bounds in text_blocks(batch["text"]):
                codes, marks = symbols(data, bounds)
                part = lists.slice(row, len(bounds) - 1)
                of = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
                runs = part.flatten()
                first, last = runs.field("first").to_numpy(), runs.field("last").to_numpy()
                begin, end = marks[of] + first, marks[of] + last + window
                at = pa.array(of + row)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(at), batch["doc_id"].fill_null(NO_ID).take(at), runs.field("anchor"), runs.field("first"),
                     pa.array([codes[b:e].tobytes() for b, e in zip(begin, end)], pa.binary())],
                    ["key", "doc_id", "anchor", "first", "symbols"],
                )

    return docs.join(wanted, "key").select("key", "doc_id", "text", "runs").mapInArrow(
        cut, "key long, doc_id long, anchor long, first int, symbols binary"
    )


def single_windows(docs: DataFrame, rows: DataFrame, symbols: Symbols, window: int, keep_first: bool) -> DataFrame:
    """Those windows of the stretches in ``rows`` that repeat: ``key``, ``first`` and ``last``, which are equal."""
    wanted = rows.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, doc_id, lists = batch["key"], batch["doc_id"].fill_null(NO_ID), batch["runs"]
            for row, data, bounds in text_blocks(batch["text"]):
                codes, marks = symbols(data, bounds)
                part = lists.slice(row, len(bounds) - 1)
                of = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
                runs = part.flatten()
                first, last = (runs.field(c).to_numpy().astype(np.int64) for c in ("first", "last"))
                sizes = last - first + 1
                start = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                of = np.repeat(of, sizes)
                at = pa.array(of + row)
                begin = marks[of] + start
                hashes = mix(Spans(codes).hash(begin, begin + window)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [key.take(at), doc_id.take(at), pa.array(start, pa.int32()), pa.array(hashes)], ["key", "doc_id", "first", "hash"]
                )

    found = docs.join(wanted, "key").select("key", "doc_id", "text", "runs").mapInArrow(split, "key long, doc_id long, first int, hash long")
    # Rows alike in id and text give the same window twice, which is no repeat.
    place = F.struct("doc_id", "key", "first")
    alike = Window.partitionBy("hash")
    if keep_first:
        again = F.min(place).over(alike) != place
    else:
        again = F.min(place).over(alike) != F.max(place).over(alike)
    return found.withColumn("again", again).where("again").select("key", "first", F.col("first").alias("last"))


def repeated_windows(
    docs: DataFrame,
    symbols: Symbols,
    window: int,
    gram: int,
    refine: Callable[[list[bytes]], list[np.ndarray]],
    keep_first: bool,
) -> tuple[DataFrame, DataFrame]:
    """Starts of repeated windows per text: rows of ``key`` and ``runs`` (arrays of first and last), and their bit map.

    ``docs`` are ``keyed`` documents. ``refine`` gets the stretches of a shard, in order of document and place, and
    returns for each a mask of its windows that repeat.
    """
    rows = sort_out(anchor_rows(docs, symbols, window, gram, keep_first), keep_first)
    every = rows.where("refine")
    crowded = store(every.groupBy("anchor").count().where(F.col("count") > SHARD_STRETCHES).select("anchor"))
    todo = every.join(F.broadcast(crowded), "anchor", "left_anti")
    shards = max(1, todo.count() // SHARD_STRETCHES)

    def decide(table: pa.Table) -> pa.Table:
        # Rows alike in id and text give the same stretch twice; one is enough.
        frame = table.select(["doc_id", "key", "first", "symbols"]).to_pandas()
        frame = frame.drop_duplicates(["key", "first"]).sort_values(["doc_id", "key", "first"])
        masks = refine(list(frame["symbols"]))
        keys, firsts, lasts = [], [], []
        for key, first, mask in zip(frame["key"], frame["first"], masks):
            edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
            keys += [key] * (len(edges) // 2)
            firsts.append(edges[::2] + first)
            lasts.append(edges[1::2] - 1 + first)
        join = lambda parts: pa.array(np.concatenate(parts) if parts else [], pa.int32())
        return pa.table({"key": pa.array(keys, pa.int64()), "first": join(firsts), "last": join(lasts)})

    bits = bit_map(todo)
    cut = stretches(marked(docs, bits).where("maybe"), todo, symbols, window)
    refined = (
        cut.withColumn("shard", F.pmod("anchor", F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(decide, "key long, first int, last int")
    )
    found = rows.where("whole").select("key", "first", "last").union(refined)
    if not crowded.isEmpty():
        split = every.join(F.broadcast(crowded), "anchor", "left_semi")
        found = found.union(single_windows(marked(docs, bit_map(split)).where("maybe"), split, symbols, window, keep_first))
    found = store(found)
    # Rows alike in id and text bring the same runs several times.
    return found.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("runs")), bit_map(found)


def covered(n: int, runs: list[dict] | None, window: int) -> np.ndarray:
    """Mask of the ``n`` symbols of a text that windows starting in ``runs`` cover."""
    change = np.zeros(n + 1, np.int64)
    for run in runs or ():
        change[run["first"]] += 1
        change[run["last"] + window] -= 1
    return np.cumsum(change[:n]) > 0


def with_runs(docs: DataFrame, runs: DataFrame, bits: DataFrame) -> DataFrame:
    """``docs`` with their ``runs`` (null: none). Only texts that may have some are shuffled."""
    both = marked(docs, bits)
    near = both.where("maybe").drop("maybe").join(runs, "key", "left")
    far = both.where("not maybe").drop("maybe").withColumn("runs", F.lit(None).cast(runs.schema["runs"].dataType))
    return near.union(far.select(*near.columns))
