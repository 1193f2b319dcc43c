"""Find personal data: certain patterns, and spans that several weak labelers agree on.

Spans that strict patterns match are always reported. Looser patterns propose further candidates, on which labelers
vote: the candidate's own form, a gazetteer of words that announce such data, the signs around it, and how random it
looks. How reliable each labeler is comes from expectation-maximisation over the votes, without any labelled text. The
resulting probabilities train a classifier on the candidates' features, which makes the final choice.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import read_documents, store

#: Kinds of spans, in the order in which they are reported; the last three come from candidates.
KINDS = ["email", "ip", "card", "phone", "secret", "local_phone", "id_number"]
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CANDIDATES = {
    "secret": re.compile(r"(?<![A-Za-z0-9_/+=-])[A-Za-z0-9_/+=-]{16,}+"),
    "local_phone": re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])"),
    "id_number": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
}
#: Words that announce secrets, phone numbers and id numbers.
GAZETTEER = re.compile(r"(?i)token|secret|password|passwd|api.?key|credential|auth|phone|tel\b|call|mobile|fax|ssn|social|passport|\bid\b")
_FORM = re.compile(r"[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|(?:sk|pk|gh[pousr]|AKIA|xox[bp])[_-]?[A-Za-z0-9_-]{12,}|\([0-9]{3}\)\x20[0-9]{3}-[0-9]{4}|(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}")
#: Characters before a candidate in which the gazetteer looks.
CONTEXT = 24


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, from the signs @ outwards, so that long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of what the strict patterns match, by kind and start."""
    found = [(0, *span) for span in emails(text)]
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match[0].split(".")):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "") if match.end() - match.start() < 40 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in match[0]) <= 15:
                found.append((3, *match.span()))
    return found


def votes(kind: str, text: str, start: int, end: int) -> int:
    """The labelers' votes on a candidate, as a number of four digits to the base 3: 0 against, 1 none, 2 for."""
    own, before, after = text[start:end], text[max(0, start - CONTEXT) : start], text[end : end + 1]
    digits = sum(c.isdigit() for c in own)
    form = 2 if _FORM.fullmatch(own) else (1 if digits else 0)
    gazetteer = 2 if GAZETTEER.search(before) else 1
    quoted = before[-1:] in ("'", '"', "=", ":") or before[-2:] in ("= ", ": ") or (before[-1:] == "(" and after == ")")
    context = 2 if quoted else (0 if own.isalpha() else 1)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(own, own[1:]))
    random = 2 if kind != "secret" or changes >= len(own) // 5 else (0 if changes < 2 else 1)
    return ((form * 3 + gazetteer) * 3 + context) * 3 + random


def features(kind: str, own: str) -> int:
    """What the classifier knows of a candidate: kind, length, share of digits and variety of characters."""
    digits = 4 * sum(c.isdigit() for c in own) // len(own)
    return ((KINDS.index(kind) * 4 + min(3, len(own) // 16)) * 5 + digits) * 4 + min(3, len(set(own)) // 6)


def joined_spans(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover together, in order."""
    starts, ends = [], []
    for start, end in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def candidate_spans(text: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Kind, start, end, votes and features of candidates that overlap no certain span, nor each other.

    Of two that overlap, the one of the kind listed first in ``CANDIDATES`` stays.
    """
    taken, found = [(s, e) for _, s, e in certain], []
    for kind, pattern in CANDIDATES.items():
        starts, ends = joined_spans(taken)
        for match in pattern.finditer(text):
            start, end = match.span()
            before = bisect_left(starts, end)  # stretches that start before the candidate ends
            if not before or ends[before - 1] <= start:
                found.append((KINDS.index(kind), start, end, votes(kind, text, start, end), features(kind, match[0])))
                taken.append((start, end))
    return found


def labeler_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a candidate with each pattern of votes is personal data, by expectation-maximisation.

    Each labeler has its own chance of each vote, given the truth; votes are independent given the truth. It starts
    from the majority of votes.
    """
    cast = np.stack([patterns // 3**k % 3 for k in range(4)], axis=1)
    chance = 1 / (1 + np.exp(-2.0 * (cast - 1).sum(axis=1)))
    for _ in range(rounds):
        weight = np.stack((counts * (1 - chance), counts * chance))
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        likelihood = np.log(prior)[:, None] + np.zeros((2, len(counts)))
        for k in range(cast.shape[1]):
            table = np.stack([np.bincount(cast[:, k], w, 3) for w in weight]) + [[1.0, 0.5, 0.1], [0.1, 0.5, 1.0]]
            likelihood += np.log(table / table.sum(axis=1, keepdims=True))[:, cast[:, k]]
        chance = 1 / (1 + np.exp(np.clip(likelihood[0] - likelihood[1], -50, 50)))
    return chance


def accepted(rows: list[tuple[int, int, int]]) -> list[int]:
    """Pairs of votes and features (``votes * 1000 + features``) that the trained classifier takes as personal data.

    ``rows`` are votes, features and count. The classifier weighs the chance of the features, learned from the
    labelers' probabilities, together with that of the votes.
    """
    if not rows:
        return []
    votes_, features_, counts = (np.array(c, np.int64) for c in zip(*rows))
    patterns, which = np.unique(votes_, return_inverse=True)
    chance = labeler_posteriors(patterns, np.bincount(which, counts))[which]
    _, group = np.unique(features_, return_inverse=True)
    yes, no = np.bincount(group, counts * chance) + 0.5, np.bincount(group, counts * (1 - chance)) + 0.5
    odds = np.log(yes / yes.sum()) - np.log(no / no.sum())
    total = odds[group] + np.log(np.clip(chance, 1e-9, 1)) - np.log(np.clip(1 - chance, 1e-9, 1))
    return sorted({int(v) * 1000 + int(f) for v, f, t in zip(votes_, features_, total) if t > 0})


def find_personal_data(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each row of ``docs`` (its ``columns``, or all) with ``certain`` and ``spans``: arrays of ``kind`` (place in ``KINDS``), ``start``, ``end``.

    Places count characters; the end is exclusive. ``certain`` holds mail and IP addresses, card numbers and
    international phone numbers that strict patterns match; ``spans`` also those that the classifier adds. Both are
    sorted by kind and start, and replace columns of these names. A null text has none.
    """
    kept = [c for c in columns or docs.columns if c not in ("certain", "spans", "candidates")]
    span = "struct<kind:int,start:int,end:int"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = lambda names: pa.list_(pa.struct([(n, pa.int32()) for n in names]))
        plain, voted = ["kind", "start", "end"], ["kind", "start", "end", "votes", "features"]
        for batch in batches:
            certain, candidates = [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                found = certain_spans(text)
                certain.append([dict(zip(plain, s)) for s in found])
                candidates.append([dict(zip(voted, s)) for s in candidate_spans(text, found)])
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(certain, fields(plain)), pa.array(candidates, fields(voted))], [*kept, "certain", "candidates"]
            )

    empty = lambda kind: F.array().cast(kind)
    schema = docs.select(*kept, empty(f"array<{span}>>").alias("certain"), empty(f"array<{span},votes:int,features:int>>").alias("candidates")).schema
    found = store(docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(search, schema))
    # At most 81 patterns of votes by 560 features, whatever the size of the table.
    tallies = found.select(F.explode("candidates").alias("c")).groupBy("c.votes", "c.features").agg(F.count(F.lit(1)).alias("n"))
    taken = accepted([tuple(r) for r in tallies.collect()])
    chosen = F.filter("candidates", lambda c: (c["votes"] * 1000 + c["features"]).isin(taken)) if taken else F.slice("candidates", 1, 0)
    added = F.transform(chosen, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return found.select(*kept, "certain", F.array_sort(F.concat("certain", added)).alias("spans"))


def written(spans: str) -> F.Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def without_spans(text: str, spans: list[dict[str, int]]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; what several cover goes with the first."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], s["end"], s["kind"])):
        if span["start"] >= done:
            parts += [text[done : span["start"]], f"<{KINDS[span['kind']]}>"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in angle brackets.

    A character in several spans goes with the first. All other columns stay as they are, whatever their names; only ``n_chars``, if
    there is one, is brought up to date.
    """
    own = {c: c if c == "text" else f"own_{i}" for i, c in enumerate(docs.columns)}
    found = find_personal_data(docs.select(*(F.col(f"`{c}`").alias(name) for c, name in own.items())))
    kept = found.drop("certain")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [without_spans(t, s) if s else t for t, s in zip(batch["text"].to_pylist(), batch["spans"].to_pylist())]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    out = kept.mapInArrow(replace, kept.schema).select(*(F.col(name).alias(c) for c, name in own.items()))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of ``folder``: counts of the certain kinds, their digest, and all spans."""
    found = find_personal_data(read_documents(spark, folder), ["doc_id"])
    count = lambda k: F.size(F.filter("certain", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{KINDS[k]}") for k in range(4)), F.sha2(written("certain"), 256).alias("base_sha256"), written("spans").alias("spans")
    )
