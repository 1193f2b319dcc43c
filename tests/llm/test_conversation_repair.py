"""Repaired conversations against a plain search through all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

from shelfwise.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id string, turn long, role string, text string, gaps string"
SPACE = " \t\n\v\f\r"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        last = text.rstrip(SPACE)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """Cost, letters and turns of the best of all edits, insertions included."""
    faulty, best = faults(rows), []

    def search(at, cost, audit, out):
        if best and cost > best[0][0] or audit.count("I") > 2:
            return
        if at == len(rows):
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in out)):
                best[:] = [min([*best, (cost, audit, out)])]
        else:
            _, role, text = rows[at]
            search(at + 1, cost + 2, audit + "D", out)
            if faulty[at] in (None, "truncated"):
                extra = 5 if faulty[at] else 0
                search(at + 1, cost + extra, audit + "K", [*out, (role, text)])
                for new in ("user", "assistant"):
                    search(at + 1, cost + extra + 1, audit + "R", [*out, (new, text)])
        for new in ("user", "assistant"):
            search(at, cost + 5, audit + "I", [*out, (new, "")])

    search(0, 0, "", [])
    return best[0]


def expected(turns):
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    found = faults(rows)
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    first = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:]))
    cost, audit, out = cheapest(rows)
    return (gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), out


def test_against_plain_search(spark):
    rng = random.Random(4)
    talks = {}
    for k in range(150):
        roles = rng.choices(["user", "assistant", "system", "tool", "", None], [5, 5, 2, 1, 1, 1], k=rng.randrange(1, 6))
        texts = [rng.choice(["Hi.", "So?", "cut off", "Yes! ", "\n", "", None, "Well..."]) for _ in roles]
        talks[f"c{k}"] = [(rng.choice([i, i, i, 3, None]), r, x) for i, (r, x) in enumerate(zip(roles, texts))]
    talks[None] = [(0, "user", "Hello."), (1, "assistant", "Hello!")]
    rows = [(c, *turn, "kept out") for c, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    whole = {r.conv_id: r for r in repair_conversations(turns).collect()}
    digests = {r.conv_id: r.repaired for r in repair_conversations(turns, digest_only=True).collect()}
    assert len(whole) == len(digests) == len(talks)
    for conv, talk in talks.items():
        want, out = expected(talk)
        assert tuple(whole[conv])[1:-1] == want, talk
        assert [(t.role, t.text) for t in whole[conv].repaired] == out
        assert digests[conv] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_long_conversation_prefers_early_deletions(spark):
    """Edits of a long conversation still count from its first turn on: of equal ways the one deleting earlier wins."""
    talk = [("long", i, ("user", "assistant")[i % 2], f"Turn {i}.", None) for i in range(1001)]
    (row,) = repair_conversations(spark.createDataFrame(talk, SCHEMA)).collect()
    # One of 1,001 turns has to go. Without the first one, all others would need another role.
    assert (row.cost, row.audit) == (2, "K" * 1000 + "D")
    odd = [("long", i, "user", f"Turn {i}.", None) for i in range(600)]
    (row,) = repair_conversations(spark.createDataFrame(odd, SCHEMA), digest_only=True).collect()
    assert (row.cost, row.audit) == (300, "KR" * 300)


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(empty).count() == 0
    absent = spark.createDataFrame([("a", 3, "user", "Hi", True), ("a", 4, None, None, True)], "conv_id string, turn long, role string, text string, absent boolean")
    (row,) = repair_conversations(absent).collect()
    assert tuple(row) == ("a", 0, 0, 0, 0, 0, 0, "", [])
