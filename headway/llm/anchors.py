"""Sampled suffixes of byte strings, chosen by content, and what they repeat.

Of the 16-byte strings in every 50-byte window, those with the smallest hash are
anchors. Two equal windows have the same anchors, so a sorted list of the
suffixes that start at anchors finds every repeated window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WINDOW = 50
GRAM = 16
BEFORE = WINDOW - GRAM
_TABLE = np.random.default_rng(5).integers(0, 2 ** 64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_OTHER_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _sliding(x: np.ndarray, width: int, smaller) -> np.ndarray:
    """``smaller`` (or larger) value of each ``width`` neighbours."""
    have = 1
    while 2 * have <= width:
        x = smaller(x[:-have], x[have:])
        have *= 2
    return smaller(x[:len(x) - (width - have)], x[width - have:]) if have < width else x


def _places(data: np.ndarray) -> np.ndarray:
    """Places in ``data`` whose gram is the least one of some whole window."""
    if len(data) < WINDOW:
        return np.empty(0, np.int64)
    grams, have = _TABLE[data], 1
    while have < GRAM:
        grams = _mixed(grams[:-have] * _BASE + grams[have:])
        have *= 2
    least = _sliding(grams, BEFORE + 1, np.minimum)
    edge = np.zeros(BEFORE, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), BEFORE + 1, np.maximum) == grams)


def anchors(data: np.ndarray, ends: np.ndarray, block: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Text number and position in it of the anchors of texts that follow each other in ``data`` up to ``ends``.

    ``data`` is gone through in blocks, each with what the windows over its ends need, so memory doesn't grow with it.
    """
    found = []
    for start in range(0, len(data), block):
        first = max(0, start - BEFORE)
        at = _places(data[first:start + block + BEFORE + GRAM]) + first
        found.append(at[(at >= start) & (at < start + block)])
    at = np.concatenate(found) if found else np.empty(0, np.int64)
    if not len(at):
        return at, at
    text = np.searchsorted(ends, at, side="right")
    starts = np.concatenate([[0], ends[:-1]])
    fits = (at + GRAM <= ends[text]) & (ends[text] - starts[text] >= WINDOW)
    return text[fits], (at - starts[text])[fits]


def leading_bytes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first eight bytes at each place as a number that sorts like them, and a 32-bit hash of the next eight."""
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, GRAM)[at]).view(">u8")
    return words[:, 0].astype(np.uint64), (_mixed(words[:, 1].astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)


def start_keys(lead: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """One number for the leading bytes and the hash of the next ones."""
    return _mixed(lead * _BASE + rest.astype(np.uint64)).view(np.int64)


def in_several(lead: np.ndarray, rest: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Rows whose leading bytes occur in more than one document."""
    if not len(lead):
        return np.empty(0, np.int64)
    order = np.lexsort((doc, rest, lead))
    new = np.flatnonzero(np.concatenate([[True], (np.diff(lead[order]) != 0) | (np.diff(rest[order]) != 0)]))
    sizes = np.diff(np.concatenate([new, [len(order)]]))
    sorted_docs = doc[order]
    several = sorted_docs[new] != sorted_docs[new + sizes - 1]
    return order[np.repeat(several, sizes)]


def contexts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """The bytes that windows over each anchor can hold, and how many before and after it are the text's own."""
    padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(WINDOW, np.uint8)])
    around = np.lib.stride_tricks.sliding_window_view(padded, BEFORE + WINDOW)[at]
    return around, np.minimum(at - starts, BEFORE).astype(np.uint8), np.minimum(ends - at, WINDOW).astype(np.uint8)


def window_hashes(around: np.ndarray, before: np.ndarray, after: np.ndarray, other: bool = False
                  ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each ``a``, the anchors with a whole window that starts ``a`` bytes before them, and those windows' hashes.

    ``other`` gives hashes that are independent of the first ones.
    """
    base = _OTHER_BASE if other else _BASE
    top = np.uint64(pow(int(base), WINDOW - 1, 2 ** 64))
    value = np.zeros(len(around), np.uint64)
    for k in range(WINDOW - 1, -1, -1):
        value = value * base + _TABLE[around[:, BEFORE + k]]
    for a in range(BEFORE + 1):
        if a:
            first = BEFORE - a
            value = (value - _TABLE[around[:, first + WINDOW]] * top) * base + _TABLE[around[:, first]]
        rows = np.flatnonzero((before >= a) & (after >= WINDOW - a))
        if len(rows):
            yield a, rows, value[rows]


def repeated_windows(around: np.ndarray, before: np.ndarray, after: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each anchor a bit set: bit ``a`` if the window that starts ``a`` bytes before it is in a smaller document."""
    order = np.argsort(doc, kind="stable")
    around, before, after, doc = around[order], before[order], after[order], doc[order]
    masks = np.zeros(len(doc), np.int64)
    for a, rows, value in window_hashes(around, before, after):
        by_value = np.argsort(value, kind="stable")
        rows, value = rows[by_value], value[by_value]
        new = np.concatenate([[True], np.diff(value) != 0])
        firsts = rows[np.flatnonzero(new)][np.cumsum(new) - 1]
        later = doc[rows] > doc[firsts]
        rows, firsts, window = rows[later], firsts[later], slice(BEFORE - a, BEFORE - a + WINDOW)
        # Equal hashes are only a hint.
        masks[rows[(around[rows, window] == around[firsts, window]).all(1)]] |= 1 << a
    out = np.empty_like(masks)
    out[order] = masks
    return out


def covered(size: int, at: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Which of ``size`` bytes lie in the windows that ``masks`` marks around the anchors ``at``."""
    starts = np.zeros(size + WINDOW, np.int32)
    for a in range(BEFORE + 1):
        starts[at[(masks >> a) & 1 == 1] - a + WINDOW] = 1
    total = np.concatenate([[0], np.cumsum(starts)])
    return total[WINDOW + 1:] - total[1:size + 1] > 0
