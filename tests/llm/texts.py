"""Small tables of texts for the tests, with odd rows. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, lang="en", source="a"):
    """Documents with ids 0, 1, ... (a pair gives its own id)."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t)) for i, t in rows], SCHEMA)


def prose(rng: random.Random, n: int, size: int = 400) -> str:
    """``n`` random words of a vocabulary of ``size``."""
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


def odd_corpus(seed: int = 3) -> list:
    """Copies, shared passages, repeats within a text, empty, null, long, periodic and non-ASCII texts, repeated ids."""
    rng = random.Random(seed)
    shared, base = prose(rng, 90), prose(rng, 300)
    texts: list = [base, base, base + " tail", "head " + base, None, "", "   \n\t", "one", "é ü 漢字 🙂 " * 60]
    texts += [f"{prose(rng, rng.randrange(0, 60))} {shared} {prose(rng, rng.randrange(0, 60))}" for _ in range(12)]
    texts += [f"{prose(rng, 30)} {shared[k:k + 410]} {prose(rng, 30)}" for k in (0, 7, 20)]
    texts += ["a" * 1500, "ab" * 700, "x " * 200, prose(rng, 4000), prose(rng, 50)]
    texts += [prose(rng, 100).replace(" ", "\n", 20) for _ in range(5)]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return [*zip(ids, texts), (None, shared), (5, "again " + shared), (7, texts[0]), (7, texts[0])]
