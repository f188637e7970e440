"""Directed neighbour graphs with robust pruning, built and searched in blocks with numpy.

Vectors get one more component that makes their lengths equal, so the nearest
ones by distance are those with the largest inner product with a query.
"""

from __future__ import annotations

import numpy as np


def equal_lengths(x: np.ndarray) -> np.ndarray:
    """``x`` as 32-bit floats with a last component that gives all rows the largest row's length."""
    squares = (x ** 2).sum(1)
    longest = squares.max()
    return np.column_stack([x, np.sqrt(np.maximum(longest - squares, 0))]).astype(np.float32) / np.float32(
        np.sqrt(longest))


def prune(points: np.ndarray, at: np.ndarray, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each point ``at`` out of its row of ``candidates`` (-1: none).

    The nearest candidate is taken again and again. One that is ``slack`` times nearer to a taken one than to
    the point is passed over.
    """
    candidates = np.where(candidates == at[:, None], -1, candidates)
    order = np.sort(candidates, axis=1)
    order[:, 1:][order[:, 1:] == order[:, :-1]] = -1
    near = np.einsum("bcd,bd->bc", points[order], points[at])
    near[order < 0] = -np.inf
    best = np.argsort(-near, axis=1, kind="stable")
    ids, near = np.take_along_axis(order, best, 1), np.take_along_axis(near, best, 1)
    far = np.maximum(1 - near, 0)
    vectors = points[ids]
    between = np.maximum(1 - vectors @ vectors.transpose(0, 2, 1), 0)
    open_ = ids >= 0
    out = np.full((len(at), degree), -1, np.int32)
    rows = np.arange(len(at))
    for k in range(degree):
        if not open_.any():
            break
        first = open_.argmax(1)
        some = open_[rows, first]
        out[some, k] = ids[rows, first][some]
        # Squared distances are compared, so the slack is squared too.
        open_ &= slack ** 2 * between[rows, first] > far
        open_[rows, first] = False
    return out


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nearest points found for each query, nearest first (-1: fewer found)."""
    n = len(queries)
    rows = np.arange(n)
    ids = np.full((n, beam), -1, np.int32)
    near = np.full((n, beam), -np.inf, np.float32)
    done = np.ones((n, beam), bool)
    ids[:, 0], near[:, 0], done[:, 0] = start, queries @ points[start], False
    seen = np.zeros((n, len(points)), bool)
    seen[:, start] = True
    while len(rows):
        first = (~done[rows]).argmax(1)
        done[rows, first] = True
        found = graph[ids[rows, first]]
        new = (found >= 0) & ~seen[rows[:, None], found]
        seen[rows[:, None], found] |= found >= 0
        close = np.where(new, np.einsum("brd,bd->br", points[found], queries[rows]), -np.inf)
        all_near = np.concatenate([near[rows], close], 1)
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near[rows] = np.take_along_axis(all_near, best, 1)
        ids[rows] = np.take_along_axis(np.concatenate([ids[rows], np.where(new, found, -1)], 1), best, 1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], ~new], 1), best, 1)
        rows = rows[~done[rows].all(1)]
    return ids


def build_graph(points: np.ndarray, degree: int = 32, beam: int = 48, slack: float = 1.2, block: int = 256,
                seed: int = 1) -> tuple[np.ndarray, int]:
    """Neighbour lists of ``points`` (rows of equal length 1) and the point where searches start."""
    n = len(points)
    rng = np.random.default_rng(seed)
    graph = rng.integers(0, n, (n, degree), dtype=np.int32)
    graph[graph == np.arange(n)[:, None]] = -1
    start = int((points @ points.mean(0)).argmax())
    order = rng.permutation(n)
    for begin in range(0, n, block):
        at = order[begin:begin + block]
        found = beam_search(points, graph, start, points[at], beam)
        graph[at] = prune(points, at, np.concatenate([found, graph[at]], 1), degree, slack)
        # Edges back, a bounded number for each point and block: the list is pruned again, so none is lost for good.
        heads, tails = graph[at].ravel(), np.repeat(at, degree)
        heads, tails = heads[heads >= 0], tails[heads >= 0]
        if not len(heads):
            continue  # a single point has no neighbours
        by_head = np.argsort(heads, kind="stable")
        heads, tails = heads[by_head], tails[by_head]
        targets, first, counts = np.unique(heads, return_index=True, return_counts=True)
        place = np.arange(len(heads)) - np.repeat(first, counts)
        back = np.full((len(targets), min(int(counts.max()), degree)), -1, np.int32)
        fits = place < back.shape[1]
        back[np.repeat(np.arange(len(targets)), counts)[fits], place[fits]] = tails[fits]
        for a in range(0, len(targets), 4 * block):
            part = targets[a:a + 4 * block]
            graph[part] = prune(points, part, np.concatenate([graph[part], back[a:a + 4 * block]], 1), degree, slack)
    return graph, start
