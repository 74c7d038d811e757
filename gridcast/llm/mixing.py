"""A text model that predicts every byte bit by bit and mixes several contexts.

Each byte is written in a prefix code, so common bytes take few bits. For each bit, the
bytes before it name one cell in each of several hashed tables of bit counts. A logistic
mixer combines their predictions with weights that the place in the code selects, and an
adaptive table corrects the result where it has been over- or underconfident.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

#: How many earlier bytes each table sees, and its number of cells as a power of two.
TABLES = ((1, 16), (2, 18), (3, 20), (5, 21))
PAD = b"\0" * max(n for n, _ in TABLES)
CELLS = [1 << bits for _, bits in TABLES]
OFFSETS = np.cumsum([0, *CELLS])
SIZE = int(OFFSETS[-1])
STEPS, REACH = 32, 8.0
#: How many numbers ``learn`` returns.
LESSONS = 256 * (1 + len(TABLES) + 2 * (STEPS + 1))


def prefix_code(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Huffman code of the 256 bytes: the inner node and the bit at each level; node -1 past a code's end."""
    heap = [(int(c) + 1, i, i) for i, c in enumerate(counts)]
    heapq.heapify(heap)
    inner: dict[int, tuple] = {}
    while len(heap) > 1:
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        node = 256 + len(inner)
        inner[node] = (a[2], b[2])
        heapq.heappush(heap, (a[0] + b[0], node, node))
    paths: dict[int, list] = {}
    todo = [(heap[0][2], [])]
    while todo:
        node, path = todo.pop()
        if node < 256:
            paths[node] = path
        else:
            todo += [(child, [*path, (node - 256, bit)]) for bit, child in enumerate(inner[node])]
    nodes = np.full((max(map(len, paths.values())), 256), -1, np.int16)
    bits = np.zeros(nodes.shape, np.uint8)
    for byte, path in paths.items():
        for level, (node, bit) in enumerate(path):
            nodes[level, byte], bits[level, byte] = node, bit
    return nodes, bits


def join(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts with an end byte and padding after each, and the places of the bytes to predict, end bytes included."""
    data = np.frombuffer(PAD + b"".join(t + PAD for t in texts), np.uint8)
    sizes = np.array([len(t) + len(PAD) for t in texts])
    real = np.ones(len(data), bool)
    real[: len(PAD)] = False
    ends = np.cumsum(sizes) + len(PAD)
    for back in range(1, len(PAD)):
        real[ends - back] = False
    return data, np.flatnonzero(real)


def by_code(code: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Each byte's place in the order of the codes, and each node's first place there, its first place with a 1, and its end."""
    nodes, bits = code
    place = np.zeros(256, np.uint8)
    place[np.lexsort(bits[::-1])] = np.arange(256)
    inside = nodes >= 0
    first = np.full(256, 256)
    np.minimum.at(first, nodes[inside], np.broadcast_to(place, nodes.shape)[inside])
    zeros = np.bincount(nodes[inside & (bits == 0)], minlength=256)
    return place, first, first + zeros, first + np.bincount(nodes[inside], minlength=256)


def bit_events(data: np.ndarray, places: np.ndarray, order: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """All bits of the bytes at ``places``, node after node of the code whose ``by_code`` is ``order``.

    Returns which of ``places`` each bit belongs to, the number of bits of each node, the bits, and their cells in each table.
    """
    place, *ranges = order
    ranks = place[data[places]]
    sorted_bytes = np.argsort(ranks, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(ranks, minlength=256))])
    first, middle, last = (ends[r] for r in ranges)
    size = last - first
    bit = np.repeat(np.tile(np.array([0, 1], np.uint8), 256), np.stack([middle - first, last - middle], 1).ravel())
    salt = np.repeat(np.arange(256, dtype=np.uint32) * np.uint32(0x85EBCA6B), size)
    pieces = [slice(a, b) for a, b in zip(first.tolist(), last.tolist(), strict=True) if a < b]

    def by_node(values: np.ndarray) -> np.ndarray:
        return np.concatenate([values[p] for p in pieces])

    cells = []
    begin, end = int(places[0]), int(places[-1]) + 1
    own = places[sorted_bytes] - begin
    h = np.zeros(end - begin, np.uint32)
    tables = dict(TABLES)
    for back in range(1, len(PAD) + 1):
        h = (h + data[begin - back : end - back] + np.uint32(1)) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
        if back in tables:
            cells.append(((by_node(h[own]) ^ salt) * np.uint32(0xC2B2AE35)) >> np.uint32(32 - tables[back]))
    return by_node(sorted_bytes), size, bit, cells


def count_bytes(parts: Iterator[list[bytes]]) -> np.ndarray:
    """How often each byte occurs, ends of texts included."""
    total = np.zeros(256)
    for texts in parts:
        total += np.bincount(np.frombuffer(b"\0".join([*texts, b""]), np.uint8), minlength=256)
    return total


def count_bits(parts: Iterator[list[bytes]], code: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How often each cell saw a 0 and a 1, one after the other."""
    seen, order = np.zeros(2 * SIZE, np.uint32), by_code(code)
    for texts in parts:
        data, places = join(texts)
        for a in range(0, len(places), 20_000):
            _, _, bit, cells = bit_events(data, places[a : a + 20_000], order)
            for k, cell in enumerate(cells):
                np.add.at(seen[2 * OFFSETS[k] : 2 * OFFSETS[k + 1]], 2 * cell + bit, np.uint32(1))
    return seen


def stretch(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-odds of a 1 after the counts, smoothed."""
    return np.log((ones + np.float32(0.05)) / (zeros + np.float32(0.05))).astype(np.float32)


def without_one(counts: np.ndarray) -> np.ndarray:
    """Log-odds of each cell as a text finds them that gave it one 0 itself, and one 1; ``counts`` has shape (SIZE, 2)."""
    zeros, ones = counts.astype(np.float32).T
    return np.stack([stretch(np.maximum(zeros - 1, 0), ones), stretch(zeros, np.maximum(ones - 1, 0))], 1).ravel()


def _step(mixed: np.ndarray) -> np.ndarray:
    return ((np.clip(mixed, -REACH, REACH) + np.float32(REACH)) * np.float32(STEPS / 2 / REACH) + np.float32(0.5)).astype(np.int32)


def learn(parts: Iterator[list[bytes]], code: tuple[np.ndarray, np.ndarray], odds: np.ndarray, stretch_size: int = 10_000) -> np.ndarray:
    """Refines the mixing weights along the texts, each bit predicted without its own count (``odds`` of ``without_one``).

    Returns numbers that add up over tasks: the bits of each code node, its weights times these bits, and how often
    each mixed prediction was followed by a 0 and a 1.
    """
    weights = np.full((len(TABLES), 256), 1 / len(TABLES), np.float32)
    order = by_code(code)
    share, hits = np.zeros(256), np.zeros(256 * (STEPS + 1) * 2)
    tables = [odds[2 * OFFSETS[k] : 2 * OFFSETS[k + 1]] for k in range(len(TABLES))]
    for texts in parts:
        data, places = join(texts)
        for a in range(0, len(places), stretch_size):
            # A node's weights serve its own bits only, so all nodes learn at once.
            _, size, bit, cells = bit_events(data, places[a : a + stretch_size], order)
            some = np.flatnonzero(size)
            own = size[some]
            heads = np.cumsum(own) - own
            inputs = [table.take(2 * cell + bit, mode="clip") for table, cell in zip(tables, cells, strict=True)]
            mixed = sum(x * np.repeat(w[some], own) for x, w in zip(inputs, weights, strict=True))
            error = bit - 1 / (1 + np.exp(-np.clip(mixed, -30, 30)))
            rate = np.minimum(0.02 * np.sqrt(own), 1) / own
            for k, x in enumerate(inputs):
                weights[k, some] += rate * np.add.reduceat(error * x, heads, dtype=np.float64)
            share += size
            hits += np.bincount(np.repeat(some * (STEPS + 1) * 2, own) + (2 * _step(mixed) + bit), minlength=len(hits))
    return np.concatenate([share, (weights * share).ravel(), hits])


class Mixer:
    """Log-odds of all cells with the mixing weights and corrections of each code node, from the sums of ``learn``."""

    def __init__(self, counts: np.ndarray, code: tuple[np.ndarray, np.ndarray], lessons: np.ndarray) -> None:
        self.code, self.order = code, by_code(code)
        self.odds = stretch(counts[:, 0].astype(np.float32), counts[:, 1].astype(np.float32))
        share, weights, hits = np.split(lessons, [256, 256 * (1 + len(TABLES))])
        weights = np.where(share > 0, weights.reshape(-1, 256) / np.maximum(share, 1), 1 / len(TABLES))
        self.weights = weights.astype(np.float32)
        # Where little was seen, a prediction stays as it is.
        sure = 1 / (1 + np.exp(-(np.arange(STEPS + 1) / STEPS * 2 - 1) * REACH))
        hits = hits.reshape(256, STEPS + 1, 2) + 20 * np.stack([1 - sure, sure], 1)
        self.corrected = np.log(hits[..., 1] / hits[..., 0]).astype(np.float32)

    def log10_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """The log10 probability of each text with its end."""
        data, places = join(texts)
        cost = np.zeros(len(places))
        flat, width = self.corrected.ravel(), STEPS + 1
        for a in range(0, len(places), 10_000):
            part = places[a : a + 10_000]
            at, size, bit, cells = bit_events(data, part, self.order)
            mixed = np.zeros(len(at), np.float32)
            for k, cell in enumerate(cells):
                known = self.odds[OFFSETS[k] : OFFSETS[k + 1]].take(cell, mode="clip")
                known *= np.repeat(self.weights[k], size)
                mixed += known
            final = (mixed + flat.take(np.repeat(np.arange(256) * width, size) + _step(mixed), mode="clip")) * np.float32(0.5)
            # -log P(bit): softplus of the log-odds against it.
            against = final * (1 - 2 * bit.astype(np.float32))
            loss = np.log(1 + np.exp(-np.abs(against)))
            cost[a : a + 10_000] = np.bincount(at, np.maximum(against, 0) + loss, len(part))
        sizes = np.array([len(t) + 1 for t in texts])
        return -np.add.reduceat(cost, np.cumsum(sizes) - sizes) / np.log(10)
