"""Sets of word shingles as 64-bit hashes, and their b-bit MinHash signatures."""

from __future__ import annotations

import numpy as np
import xxhash

POSITIONS = 128
KEPT_BITS = 4
_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(1, 2 ** 32, POSITIONS, dtype=np.uint32) | np.uint32(1)
_MASKS = _RANDOM.integers(0, 2 ** 32, POSITIONS, dtype=np.uint32)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values with every bit depending on all of ``x``'s."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of the ``length``-word shingles of a text, A-Z in lower case.

    Words are parted by ASCII white space. A text with fewer words has its whole sequence as one shingle, one
    without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    out = np.full(max(1, len(words) - length + 1), min(len(words), length), np.uint64)
    for k in range(min(length, len(words))):
        out = mixed(out + hashes[k:k + len(out)])
    return np.unique(out)


def set_key(shingles: np.ndarray) -> tuple[int, int]:
    """Two signed 64-bit numbers that stand for the whole set."""
    with np.errstate(over="ignore"):
        return int(shingles.sum().view(np.int64)), int(mixed(shingles).sum().view(np.int64))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    short = (shingles >> np.uint64(16)).astype(np.uint32)
    out = np.full(POSITIONS, 2 ** 32 - 1, np.uint32)
    for at in range(0, len(short), 2048):
        part = (short[at:at + 2048] ^ _MASKS[:, None]) * _FACTORS[:, None]
        np.minimum(out, part.min(1), out=out)
    return out


def band_keys(low: np.ndarray, rows: int) -> np.ndarray:
    """A signed 64-bit key for each band of ``rows`` minima."""
    bands = low[:POSITIONS // rows * rows].reshape(-1, rows).astype(np.uint64)
    out = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        out = mixed(out + column)
    return out.view(np.int64)


def packed_bits(low: np.ndarray) -> bytes:
    """The low bits of the mixed minima, one bit plane after another."""
    bits = (low * np.uint32(0x85EBCA6B)) >> np.uint32(32 - KEPT_BITS)
    planes = (bits >> np.arange(KEPT_BITS, dtype=np.uint32)[:, None]) & np.uint32(1)
    return np.packbits(planes.astype(bool), axis=1).tobytes()


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of signatures (rows of 64-bit words), corrected for low bits that agree by chance."""
    width = POSITIONS // 64
    differ = np.zeros(np.broadcast_shapes(a.shape, b.shape)[:-1], np.int64)
    for w in range(width):
        any_plane = np.uint64(0)
        for plane in range(KEPT_BITS):
            any_plane = any_plane | (a[..., plane * width + w] ^ b[..., plane * width + w])
        differ += np.bitwise_count(any_plane)
    chance = 2.0 ** -KEPT_BITS
    return ((1 - differ / POSITIONS) - chance) / (1 - chance)


def common_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many shingles each two of the sets share, exactly."""
    n = len(sets)
    rows = np.repeat(np.arange(n), [len(s) for s in sets])
    values, place, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    place = np.where(shared, np.cumsum(shared) - 1, -1)[place]
    rows, place = rows[place >= 0], place[place >= 0]
    order = np.argsort(place, kind="stable")
    rows, place = rows[order], place[order]
    total = np.zeros((n, n), np.float32)
    for at in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(place, [at, at + columns])
        part = np.zeros((n, min(columns, int(shared.sum()) - at)), np.float32)
        part[rows[a:b], place[a:b] - at] = 1
        total += part @ part.T
    return total.astype(np.int64)


def linked_to(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it reaches."""
    labels = np.arange(len(links))
    while True:
        new = np.where(links, labels[None, :], len(links)).min(1)
        new = np.minimum(new, labels)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new
