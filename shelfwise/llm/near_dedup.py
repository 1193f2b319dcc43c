"""Find near copies by min-max hashing, and confirm them on their full sets of word shingles.

Documents with equal shingle sets form a class and go on as one. A class's signature keeps both the least and the
greatest element of its set under each permutation, so half as many permutations give a signature of the same length.
Classes that share a band of the signature fall into one candidate group. Within a group, sets are compared in blocks
of bounded size: every pair of blocks meets in some task, and a task returns only as many links as it has sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import document_key, read_documents, store, text_blocks
from shelfwise.llm.graph import components
from shelfwise.llm.hashing import mix
from shelfwise.llm.repeats import bit_map, keyed, marked
from shelfwise.llm.shingles import min_max_bands, shingle_sets

#: Sets in a block of a large group; a task compares two blocks.
BLOCK_SETS = 400
#: Groups of fewer sets share a task with others, of about so many sets in all.
POOL_SETS = 100
#: Columns of the matrix of sets and shingles that are in memory at once.
MATRIX_COLUMNS = 4096


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """For each document its ``n_shingles``, ``set_id`` (16 bytes of hash, alike for equal sets) and ``bands``.

    The last two are null for a document without words.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_blocks(batch["text"]):
                shingles, marks = shingle_sets(data, bounds, size)
                counts = np.diff(marks)
                full = np.flatnonzero(counts)
                ids, bands = np.full(len(counts), None, object), np.full(len(counts), None, object)
                if len(full):
                    starts = marks[full]
                    halves = [np.add.reduceat(mix(shingles ^ np.uint64(salt)), starts) for salt in (1, 2)]
                    for at, pair, of in zip(full, np.stack(halves, axis=1), min_max_bands(shingles, np.append(starts, marks[-1]))):
                        ids[at], bands[at] = pair.tobytes(), of.view(np.int64)
                part = batch.slice(row, len(counts))
                yield pa.RecordBatch.from_arrays(
                    [part["key"], part["doc_id"], pa.array(counts), pa.array(ids, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    ["key", "doc_id", "n_shingles", "set_id", "bands"],
                )

    return docs.mapInArrow(sign, "key long, doc_id long, n_shingles long, set_id binary, bands array<long>")


def candidate_groups(classes: DataFrame) -> DataFrame:
    """``node`` (a set) and ``component`` for all sets that share a band with another."""
    buckets = classes.select("set_id", F.posexplode("bands").alias("band", "value"))
    buckets = buckets.select("set_id", F.xxhash64("band", "value").alias("bucket"))
    least = buckets.groupBy("bucket").agg(F.min("set_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return components(buckets.join(least, "bucket").select(F.col("set_id").alias("a"), "b"))


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it is linked with, through others or not."""
    sizes = np.array([len(s) for s in sets])
    of = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    number = np.cumsum(uses > 1) - 1
    of, column = of[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        begin, end = np.searchsorted(column, [first, first + MATRIX_COLUMNS])
        has = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
        has[of[begin:end], column[begin:end] - first] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        least = np.where(linked, label[None, :], len(sets)).min(axis=1)
        if (least == label).all():
            return label
        label = least


def confirmed_links(docs: DataFrame, groups: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between sets, confirmed on the full sets; enough of them to connect all that are linked."""
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    pools = max(1, groups.count() // POOL_SETS)
    blocks = F.when(F.col("n") > POOL_SETS, F.ceil(F.col("n") / BLOCK_SETS)).otherwise(1).cast("int")
    members = store(
        groups.join(sizes, "component")
        .join(classes.select(F.col("set_id").alias("node"), "key"), "node")
        .select("key", "node", blocks.alias("blocks"), F.when(F.col("n") > POOL_SETS, F.xxhash64("component"))
                .otherwise(F.pmod(F.xxhash64("component"), F.lit(pools))).alias("pool"))
    )

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_blocks(batch["text"]):
                shingles, marks = shingle_sets(data, bounds, size)
                part = batch.slice(row, len(marks) - 1)
                cut = pa.array([shingles[b:e].tobytes() for b, e in zip(marks[:-1], marks[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([part["node"], part["blocks"], part["pool"], cut], ["node", "blocks", "pool", "shingles"])

    near = marked(docs, bit_map(members)).where("maybe").join(members, "key").select("node", "blocks", "pool", "text")
    sets = near.mapInArrow(full_sets, "node binary, blocks int, pool long, shingles binary")
    own = F.pmod(F.hash("node"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (F.col("blocks") == 1) | (k != own))
    dealt = sets.select("node", "shingles", "pool", own.alias("own"), F.explode(others).alias("other"))
    dealt = dealt.select("node", "shingles", F.xxhash64("pool", F.least("own", "other"), F.greatest("own", "other")).alias("task"))

    def links(table: pa.Table) -> pa.Table:
        frame = table.select(["node", "shingles"]).to_pandas().drop_duplicates("node").sort_values("node")
        label = similar_sets([np.frombuffer(s, np.uint64) for s in frame["shingles"]], percent)
        linked = np.flatnonzero(label != np.arange(len(label)))
        nodes = frame["node"].to_numpy()
        return pa.table({"a": pa.array(nodes[linked], pa.binary()), "b": pa.array(nodes[label[linked]], pa.binary())})

    return dealt.groupBy("task").applyInArrow(links, "a binary, b binary")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Components of near-duplicate documents.

    Two documents are linked if the Jaccard similarity of their sets of ``size``-word shingles is ``percent`` or more.
    Returns one row per row of ``docs``: ``key`` (hash of its id and text), ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that links lead to, its own included), ``kept`` (whether that is its own)
    and ``first_key`` (the key of one row of that id). Words are parted by ASCII white space and compared with A-Z in lower case; fewer than ``size`` words are one
    shingle. Null and empty texts have none, are linked with nothing and are kept. A null ``doc_id`` counts as the
    greatest; rows that share the smallest id of a component are all kept. Other columns are left out.
    """
    rows = keyed(docs)
    signed = store(signatures(rows, size))
    classes = store(
        signed.where("set_id is not null").groupBy("set_id").agg(F.min("key").alias("key"), F.first("bands").alias("bands"))
    )
    groups = store(candidate_groups(classes))
    linked = components(confirmed_links(rows, groups, classes, size, percent))
    of_set = F.coalesce("component", "set_id", F.encode(F.concat(F.lit("alone "), F.col("key").cast("string")), "UTF-8"))
    placed = signed.drop("bands").join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = store(placed.select("key", "doc_id", "n_shingles", of_set.alias("group")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("first")
    return placed.join(placed.groupBy("group").agg(first), "group").select(
        "key", "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"), F.col("first.key").alias("first_key"),
    )


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one row of each component of near duplicates: the one of the smallest ``doc_id``.

    Of rows alike in id and text one stays, too. Texts without words stay. Only rows that may go are shuffled.
    """
    found = near_duplicates(docs, size, percent)
    found = store(found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.first("first_key").alias("first_key")).where("n > 1 or key != first_key"))
    rows = marked(docs.select(F.struct(*docs.columns).alias("doc"), document_key().alias("key")), bit_map(found))
    near = rows.where("maybe").join(found.where("key != first_key").select("key"), "key", "left_anti").dropDuplicates(["key"])
    return rows.where("not maybe").select("doc.*").union(near.select("doc.*"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the documents of ``folder``: five-word shingles, similarity of 0.75 or more."""
    return near_duplicates(read_documents(spark, folder)).drop("key", "first_key")
