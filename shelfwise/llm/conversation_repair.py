"""Repair the structure of conversations with the fewest changes.

A sound conversation has at most one system turn, at its start, and then user and assistant turns in alternation, from
a user to an assistant. Every turn of a damaged one is kept, given another role or deleted, at a cost for each edit.

The cheapest way is a shortest path through turns and states. A path's weight is one integer: its high digits
are the cost, its low digits the letters of the edits, one byte each from left to right, with zeros where no edit is
yet. So the least integer is the cheapest path, and among equals the one whose letters come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE = ord("K"), ord("R"), ord("D")
#: What edits cost, and what a truncated turn adds if it stays. To insert a turn would cost 5. That never pays: to take out
#: its partner instead (2), and a system turn that would be left alone (2), is cheaper. So paths have no such edge.
REROLE_COST, DELETE_COST, TRUNCATED_COST = 1, 2, 5
#: Letters that a weight holds; earlier ones are replaced by their rank among the states.
LETTERS = 64
_TOP, _COST = 8 * LETTERS, 8 * LETTERS + 8
#: States: nothing yet, after a system, a user and an assistant turn. A conversation may end in the first and the last.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: For each role that a turn may take: the states before it, and the one after it.
_STEPS = {"s": ((_START,), _SYSTEM), "u": ((_START, _SYSTEM, _ASSISTANT), _USER), "a": ((_USER,), _ASSISTANT)}
_NAMES = {"u": "user", "a": "assistant"}
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _linked(turns: tuple | None, role: str, text: str) -> tuple:
    return turns, role, text


def _hashed(digest, role: str, text: str):
    longer = digest.copy() if digest else hashlib.sha256()
    longer.update((("\n" if digest else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
    return longer


def _unlinked(turns: tuple | None) -> list[dict]:
    found = []
    while turns:
        turns, role, text = turns
        found.append({"role": role, "text": text})
    return found[::-1]


class Repair:
    """Reads the turns of one conversation in order and finds its cheapest repair.

    For each state it keeps the best path's weight and what that path has made of the turns. ``add`` makes the latter
    longer: a list of all repaired turns, or only their digest, so that memory doesn't grow with their texts.
    """

    def __init__(self, add):
        self.add = add
        self.paths = {_START: (0, None)}
        self.letters: list[tuple | None] = [None]  # by rank: the letters that no longer fit into the weights
        self.place = LETTERS
        self.counts = dict.fromkeys(_COUNTS, 0)
        self.initial = self.last = self.first = None
        self.distinct = 0

    def read(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        counts, initial = self.counts, role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            counts["illegal"] += 1
        self.initial = initial
        if fault:
            counts[fault] += 1
        if not self.place:
            self._shorten()
        self.place -= 1
        self._step(role, text, initial, fault)

    def _step(self, role: str, text: str, initial: str, fault: str | None) -> None:
        shift = 8 * self.place
        drop = (DELETE_COST << _COST) + (DELETE << shift)
        paths = {state: (weight + drop, made) for state, (weight, made) in self.paths.items()}
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault else 0
            for to, (sources, state) in _STEPS.items():
                if to != initial and to == "s":
                    continue
                before = [self.paths[s] for s in sources if s in self.paths]
                if not before:
                    continue
                weight, made = min(before, key=lambda path: path[0])
                cost, letter = (extra, KEEP) if to == initial else (extra + REROLE_COST, REROLE)
                weight += (cost << _COST) + (letter << shift)
                if state not in paths or weight < paths[state][0]:
                    paths[state] = weight, self.add(made, role if to == initial else _NAMES[to], text)
        self.paths = paths

    def _shorten(self) -> None:
        """Replace the letters in the weights by their rank, which orders paths just as the letters do."""
        low = (1 << _COST) - 1
        ranks, letters = {}, []
        for state in sorted(self.paths, key=lambda s: self.paths[s][0] & low):
            weight = self.paths[state][0] & low
            ranks[state] = len(letters)
            letters.append((self.letters[weight >> _TOP], (weight & ((1 << _TOP) - 1)).to_bytes(LETTERS, "big")))
        self.paths = {s: ((w >> _COST << _COST) + (ranks[s] << _TOP), made) for s, (w, made) in self.paths.items()}
        self.letters, self.place = letters, LETTERS

    def result(self) -> tuple[dict[str, int], str, object]:
        """Counts, the letters of all edits, and what the best path has made of the turns."""
        weight, made = min((self.paths[s] for s in (_START, _ASSISTANT) if s in self.paths), key=lambda path: path[0])
        if self.distinct:
            self.counts["gaps"] = self.last - self.first + 1 - self.distinct
        self.counts["cost"] = weight >> _COST
        parts = [(weight & ((1 << _TOP) - 1)).to_bytes(LETTERS, "big").rstrip(b"\0")]
        earlier = self.letters[weight >> _TOP & 0xFF]
        while earlier:
            earlier, part = earlier
            parts.append(part)
        return self.counts, b"".join(reversed(parts)).decode(), made


def turn_faults(text: Column, repeated: Column) -> Column:
    """The first fault of a turn: ``blank`` (no word), ``duplicate`` or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``)."""
    return (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(repeated, "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )


def repair_conversations(turns: DataFrame, digest_only: bool = False) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (columns ``conv_id``, ``turn``, ``role``, ``text``), with its cheapest repair.

    Turns are taken in the order of ``turn`` (nulls first), then of role and text. A null role or text counts as one space;
    a null ``conv_id`` is a conversation of its own. Roles go by their first letter. If there is a column ``absent``, rows where it is
    true hold no turn; they only keep their conversation in the result. Other columns are ignored.

    Returns ``conv_id``; ``gaps`` (missing numbers between the first and the last turn); turns found ``blank``, ``duplicate``
    (role and text of an earlier turn) and ``truncated``; ``illegal`` (neighbours whose roles can't follow each other);
    ``cost``; ``audit``, a letter for each turn (K: kept, R: other role, D: deleted); and ``repaired``, the turns that are
    left. With ``digest_only``, ``repaired`` is the SHA-256 of ``role:text`` of these, joined by newlines: it needs no
    more memory for long conversations than for short ones.
    """
    absent = F.coalesce("absent", F.lit(False)) if "absent" in turns.columns else F.lit(False)
    filled = lambda name: F.when(~absent, F.coalesce(F.col(name).cast("string"), F.lit(" "))).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"), absent.alias("absent"))
    # All steps below work within the partitions of this one shuffle.
    repeated = F.row_number().over(Window.partitionBy("conv_id", "absent", "role", "text").orderBy("turn")) > 1
    rows = (
        rows.repartition("conv_id")
        .withColumn("repeated", repeated)
        .withColumn("fault", F.when(~F.col("absent"), turn_faults(F.col("text"), F.col("repeated"))))
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "repeated")
        .select("conv_id", "turn", "role", "text", "absent", "fault")
    )
    if digest_only:
        add, made_type = _hashed, pa.string()
        written = lambda digest: (digest or hashlib.sha256()).hexdigest()
    else:
        add, made_type = _linked, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        written = _unlinked

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found, key_type = None, [], None

        def flush() -> pa.RecordBatch:
            ids, results = [f[0] for f in found], [f[1].result() for f in found]
            columns = [pa.array(ids, key_type), *(pa.array([r[0][c] for r in results], pa.int64()) for c in _COUNTS)]
            columns += [pa.array([r[1] for r in results], pa.string()), pa.array([written(r[2]) for r in results], made_type)]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, ["conv_id", *_COUNTS, "audit", "repaired"])

        for batch in batches:
            key_type = batch["conv_id"].type
            for key, turn, role, text, absent, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or key != current[0]:
                    current = (key, Repair(add))
                    found.append(current)
                if not absent:
                    current[1].read(turn, role, text, fault)
            if len(found) > 1:
                found.pop()
                yield flush()
                found.append(current)
        if found:
            yield flush()

    counts = ", ".join(f"{c} long" for c in _COUNTS)
    kind = "string" if digest_only else "array<struct<role:string,text:string>>"
    return rows.mapInArrow(repaired, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {counts}, audit string, repaired {kind}")
