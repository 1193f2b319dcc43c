"""Anchors of windows: a sparse set of places by which equal windows of symbols find each other.

A window is ``window`` symbols in a row of one text. Its anchor is the gram (``gram`` symbols in a row) with the least
hash in it, the leftmost of equals. The anchor depends on the window's symbols alone, so equal windows have equal
anchors, wherever they stand. Neighbouring windows mostly share an anchor; such a run of windows makes one row, with
the hash of the whole stretch of text that the run covers.
"""

from __future__ import annotations

import numpy as np

from shelfwise.llm.hashing import Spans, mix


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    forward = np.minimum.accumulate(rows, axis=1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def anchor_runs(symbols: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor in a block of texts, whose symbols lie between ``bounds``.

    Returns, for each run: ``text`` (index), ``first`` and ``last`` (starts of its windows in the text), ``anchor``
    (hash of the gram) and ``stretch`` (hash of all symbols the run's windows cover).
    """
    spans = Spans(symbols)
    grams = spans.grams(gram)
    least = sliding_least(grams, window - gram + 1)
    n = len(least)
    text = np.repeat(np.arange(len(bounds) - 1), np.maximum(0, np.diff(bounds) - window + 1))
    if not n or not len(text):
        none = np.zeros(0, np.int64)
        return {"text": none, "first": none, "last": none, "anchor": none, "stretch": none}
    valid = np.zeros(n + 1, np.int8)
    long = np.diff(bounds) >= window
    np.add.at(valid, bounds[:-1][long], 1)
    np.add.at(valid, bounds[1:][long] - window + 1, -1)
    valid = np.cumsum(valid[:n], dtype=np.int8) > 0
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (grams[: n - 1] == least[:-1]) | ~valid[:-1]
    new[bounds[:-1][long]] = True
    at = np.flatnonzero(valid & new)
    stop = np.ones(n, bool)
    stop[:-1] = new[1:] | ~valid[1:]
    until = np.flatnonzero(valid & stop)
    of = np.searchsorted(bounds, at, "right") - 1
    return {
        "text": of,
        "first": at - bounds[of],
        "last": until - bounds[of],
        "anchor": mix(least[at]).view(np.int64),
        "stretch": mix(spans.hash(at, until + window) + (until - at).astype(np.uint64)).view(np.int64),
    }
