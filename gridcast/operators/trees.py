"""Small gradient-boosted trees on numpy arrays, one model per call, for use inside Spark tasks.

Inputs are cut into at most 255 levels by quantiles; a missing input has a level of its own below
all others, so rows with gaps still train. A round grows one tree per parameter of the loss from
sums of gradients and curvatures per node, input and level. Everything is seeded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import combinations
from math import factorial

import numpy as np

#: Gives the downhill gradients and curvatures of every row for each parameter, from labels and scores (rows, parameters).
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: Gives leaf values from residuals, leaves, weights, the parameter's number and the number of leaves, in place of the gradient step.
Leaf = Callable[[np.ndarray, np.ndarray, np.ndarray, int, int], np.ndarray]


@dataclass(frozen=True)
class Settings:
    """How trees grow. ``min_weight`` is the least curvature of a leaf and ``min_gain`` the least gain of a split."""

    rounds: int = 100
    depth: int = 3
    step: float = 0.1
    min_weight: float = 1.0
    min_gain: float = 0.0
    rows: float = 1.0
    columns: float = 1.0
    shrink: float = 1.0
    seed: int = 7

    def seeded(self, *parts: int) -> Settings:
        return replace(self, seed=int(np.random.SeedSequence([self.seed, *parts]).generate_state(1)[0]))


def cut_points(x: np.ndarray, levels: int = 32) -> list[np.ndarray]:
    """Per column, the values that separate its levels; constant columns have none."""
    points = []
    for column in x.T:
        known = column[np.isfinite(column)]
        inner = np.unique(np.quantile(known, np.arange(1, levels) / levels, method="lower")) if len(known) else known
        points.append(inner[inner < known.max()] if len(known) else known)
    return points


def to_levels(x: np.ndarray, points: list[np.ndarray]) -> np.ndarray:
    """Level numbers of ``x``: 0 where missing, else from 1."""
    out = np.zeros(x.shape, np.uint8, order="F")
    for j, cuts in enumerate(points):
        known = np.isfinite(x[:, j])
        out[known, j] = 1 + np.searchsorted(cuts, x[known, j])
    return out


@dataclass
class Tree:
    """Inner nodes in heap order: rows whose level of ``feature`` is above ``level`` go right. Leaves have ``values``."""

    feature: np.ndarray
    level: np.ndarray
    gain: np.ndarray
    values: np.ndarray

    def leaves(self, levels: np.ndarray) -> np.ndarray:
        node = np.zeros(len(levels), np.int64)
        row = np.arange(len(levels))
        for _ in range(int(np.log2(len(self.values)))):
            node = 2 * node + 1 + (levels[row, self.feature[node]] > self.level[node])
        return node - len(self.feature)


def _exact_sums(g: np.ndarray, h: np.ndarray) -> tuple[list[np.ndarray], Callable]:
    """``g`` and ``h`` rounded so that their sums are exact in any order, and what turns sums of them back.

    Curvatures that are whole multiples of one unit, as weights and counts are, share a number with the gradient,
    so that one pass adds both.
    """
    size = np.abs(g).sum()
    unit = h.min(where=h > 0, initial=np.inf)
    counts = h / unit
    bits = int(np.ceil(np.log2(counts.sum() + 1)))
    packed = bits <= 24 and bool((counts == np.rint(counts)).all())
    top = 52 - bits if packed else 52
    scale = np.ldexp(1.0, top - 2 - int(np.frexp(size)[1])) if size > 0 else 1.0
    whole = np.rint(g * scale)
    if packed:
        place = np.ldexp(1.0, top)

        def apart(both: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            count = np.rint(both / place)
            return (both - count * place) / scale, count * unit

        return [whole + counts * place], apart
    fine = np.ldexp(1.0, 50 - int(np.frexp(h.sum())[1]))
    return [whole, np.rint(h * fine)], lambda left_g, left_h: (left_g / scale, left_h / fine)


def _level_sums(levels: np.ndarray, rows: np.ndarray, at: np.ndarray, nodes: int, top: int, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` for each node, column and level, over ``rows`` of the node ``at``.

    Two columns are counted in one pass, by their joint levels, while a table of those is no longer than the rows.
    """
    pair = nodes * top * top <= len(rows)
    cells = top * top if pair else top
    offset = at * cells
    codes = levels
    if pair:
        codes = levels[0::2].astype(np.uint16) * np.uint16(top)
        codes[: len(levels) // 2] += levels[1::2]
    every = len(rows) == levels.shape[1]
    sums = np.stack([np.bincount((code if every else code.take(rows)) + offset, values, nodes * cells) for code in codes])
    if pair:
        joint = sums.reshape(len(codes), nodes, top, top)
        sums = np.stack([joint.sum(axis=3), joint.sum(axis=2)], 1)
    return sums.reshape(-1, nodes, top)[: len(levels)].transpose(1, 0, 2)


def _goes_right(levels: np.ndarray, node: np.ndarray, column: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Whether each row's level in its node's column is above that node's ``level``."""
    if len(column) > 16:
        return levels[column[node], np.arange(len(node))] > level[node]
    right = np.zeros(len(node), bool)
    for k in np.flatnonzero(level < 255):
        right |= (levels[column[k]] > int(level[k])) & (node == k)
    return right


def grow(levels: np.ndarray, teaches: np.ndarray, taught: np.ndarray, g: np.ndarray, h: np.ndarray, columns: np.ndarray, top: int, s: Settings) -> tuple[Tree, np.ndarray]:
    """A tree of depth ``s.depth`` for gradients ``g`` and curvatures ``h``, and the leaf of each row.

    ``levels`` has a line for each column, with levels below ``top``; ``taught`` has the rows ``teaches`` of the chosen
    ``columns``, and no other row has curvature. A node without a good split sends all its rows left. Rows without
    curvature don't count, but get a leaf, too. Of two sister nodes only the smaller one is added up; the other has
    the rest of their parent's sums.
    """
    inner = 2**s.depth - 1
    tree = Tree(np.zeros(inner, np.int64), np.full(inner, 255), np.zeros(inner), np.zeros(inner + 1))
    node = np.zeros(levels.shape[1], np.int64)
    if h.any():
        values, apart = _exact_sums(g[teaches], h[teaches])
        used = np.zeros(1, np.int64)
        rows = np.arange(len(teaches))
        sums = [_level_sums(taught, rows, np.zeros_like(rows), 1, top, v) for v in values]
    else:
        used = np.zeros(0, np.int64)
    for depth in range(s.depth):
        if not len(used):
            node = node << (s.depth - depth)
            break
        left_g, left_h = apart(*[x.cumsum(axis=2) for x in sums])
        all_g, all_h = left_g[:, :1, -1:], left_h[:, :1, -1:]
        right_g, right_h = all_g - left_g, all_h - left_h
        gain = left_g**2 / (left_h + s.shrink) + right_g**2 / (right_h + s.shrink) - all_g**2 / (all_h + s.shrink)
        gain[(left_h < s.min_weight) | (right_h < s.min_weight)] = 0
        gain = gain.reshape(len(used), -1)
        best = gain.argmax(axis=1)
        found = gain[np.arange(len(used)), best] / 2
        good = found > max(s.min_gain, 1e-9)
        first = 2**depth - 1
        tree.feature[first + used] = columns[best // top]
        tree.level[first + used] = np.where(good, best % top, 255)
        tree.gain[first + used] = np.where(good, found, 0)
        here = slice(first, 2 * first + 1)
        node = 2 * node + _goes_right(levels, node, tree.feature[here], tree.level[here])
        if not good.any():
            used = used[:0]
        elif depth + 1 < s.depth:
            # Only the children of split nodes may split again.
            used, parents = 2 * used[good], [x[good] for x in sums]
            below = node[teaches]
            size = np.bincount(below, minlength=2 ** (depth + 1))
            small = used + (size[used + 1] < size[used])
            number = np.full(2 ** (depth + 1), -1)
            number[small] = np.arange(len(small))
            at = number[below]
            rows = np.flatnonzero(at >= 0)
            sums = []
            for value, parent in zip(values, parents, strict=True):
                own = _level_sums(taught, rows, at[rows], len(small), top, value[rows])
                left = (small == used)[:, None, None]
                sums.append(np.stack([np.where(left, own, parent - own), np.where(left, parent - own, own)], 1).reshape(-1, *own.shape[1:]))
            used = np.stack([used, used + 1], 1).ravel()
    leaf_g, leaf_h = (np.bincount(node, v, inner + 1) for v in (g, h))
    tree.values = leaf_g / (leaf_h + s.shrink)
    return tree, node


def boost(levels: np.ndarray, y: np.ndarray, weight: np.ndarray, start: np.ndarray, loss: Loss, s: Settings, leaf: Leaf | None = None) -> Iterator[tuple[list[Tree], np.ndarray]]:
    """Yields, for each round, its trees (one per parameter) and the scores of all rows so far.

    Rows of weight 0 don't teach but are scored, so test and validation rows may stand beside the others.
    ``start`` holds the first scores (rows, parameters).
    """
    rng = np.random.default_rng(s.seed)
    scores = start.astype(float)
    n, width = levels.shape
    top = int(levels.max(initial=0)) + 1
    by_column = np.ascontiguousarray(levels.T)
    teaches = np.flatnonzero(weight)
    known = by_column.take(teaches, axis=1)
    for _ in range(s.rounds):
        kept = weight * (rng.random(n) < s.rows) if s.rows < 1 else weight
        columns = np.sort(rng.choice(width, max(1, round(s.columns * width)), replace=False))
        part = known.take(columns, axis=0)
        g, h = loss(y, scores)
        trees = []
        for k in range(scores.shape[1]):
            tree, node = grow(by_column, teaches, part, g[:, k] * kept, h[:, k] * kept, columns, top, s)
            if leaf:
                tree.values = leaf(y - scores[:, k], node, kept, k, len(tree.values))
            tree.values = tree.values * s.step
            trees.append(tree)
            scores[:, k] += tree.values[node]
        yield trees, scores


def squared(y: np.ndarray, f: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return y[:, None] - f, np.ones_like(f)


def gaussian(spread: float, caution: float = 100.0) -> Loss:
    """Mean and log deviation, with expected curvatures.

    ``spread`` is a typical deviation, so that a row weighs about one for the mean. For the deviation it weighs
    ``caution`` times less: residuals tell little about their own spread, and rare spikes must not be singled out.
    """

    def slopes(y: np.ndarray, f: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        precision = np.exp(-2 * f[:, 1])
        residual, weight = y - f[:, 0], spread**2 * precision
        g = np.stack([residual * weight, (residual**2 * precision - 1) / caution], 1)
        return g, np.stack([weight, np.full(len(y), 2 / caution)], 1)

    return slopes


def pinball(quantiles: np.ndarray) -> Loss:
    """One parameter for each quantile."""
    return lambda y, f: (quantiles - (y[:, None] < f), np.ones_like(f))


def quantile_leaves(quantiles: np.ndarray, shrink: float) -> Leaf:
    """Leaves that move their rows by the quantile of their residuals, less where there are few rows."""

    def values(residual: np.ndarray, node: np.ndarray, weight: np.ndarray, k: int, n: int) -> np.ndarray:
        counts = weight > 0
        out = np.zeros(n)
        for leaf in range(n):
            own = residual[counts & (node == leaf)]
            if len(own):
                at = int(np.rint(quantiles[k] * (len(own) - 1)))
                out[leaf] = np.partition(own, at)[at] * len(own) / (len(own) + shrink)
        return out

    return values


def shapley(trees: list[Tree], levels: np.ndarray) -> np.ndarray:
    """Exact Shapley values (rows, inputs) of the sum of ``trees``, against the same rows as background.

    A leaf depends on the inputs of its path alone, so all their subsets are tried. The values of a row add up to
    its score less the mean score.
    """
    out = np.zeros(levels.shape)
    for tree in trees:
        depth = int(np.log2(len(tree.values)))
        for leaf, value in enumerate(tree.values):
            inside: dict[int, np.ndarray] = {}
            node = 0
            for bit in range(depth - 1, -1, -1):
                right = leaf >> bit & 1
                feature = int(tree.feature[node])
                if tree.level[node] < 255 or right:
                    inside[feature] = inside.get(feature, True) & ((levels[:, feature] > tree.level[node]) == right)
                node = 2 * node + 1 + right
            if not value or not inside:
                continue
            share = {t: np.mean(np.logical_and.reduce([inside[f] for f in t])) if t else 1.0 for k in range(len(inside) + 1) for t in combinations(inside, k)}
            for j in inside:
                others = [f for f in inside if f != j]
                for k in range(len(inside)):
                    odds = value * factorial(k) * factorial(len(others) - k) / factorial(len(inside))
                    for known in combinations(others, k):
                        met = np.logical_and.reduce([inside[f] for f in known]) if known else 1.0
                        rest = tuple(f for f in inside if f not in known)
                        out[:, j] += odds * met * (inside[j] * share[tuple(f for f in rest if f != j)] - share[rest])
    return out
