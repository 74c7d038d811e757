"""Hashes of all words or all fixed-width windows of many texts at once.

A running sum of byte * BASE^position gives the polynomial hash of any stretch as a
difference, scaled back by the inverse power of its start. All of it is modulo 2^64.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}

ASCII_SPACE = b" \t\n\x0b\f\r"
#: White space and ASCII signs: what stands between words when punctuation doesn't count.
SIGNS = bytes(b for b in range(128) if not chr(b).isalnum())


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, 1 << 16)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _running(data: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.uint64)
    terms = np.add(data, 1, dtype=np.uint64)
    terms *= _power(BASE, len(data))
    np.cumsum(terms, out=total[1:])
    return total


def _stretches(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = _running(data)
    return mix((total[end] - total[start]) * _power(_INVERSE, len(data) + 1)[start])


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """One hash for each start of a ``width``-byte window in ``data`` (bytes)."""
    total, n = _running(data), max(0, len(data) - width + 1)
    return mix((total[width:] - total[:n]) * _power(_INVERSE, n))


def word_hashes(texts: list[bytes], between: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and how many words each text has.

    Words are the longest runs without a byte of ``between``, which must hold the line feed.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    apart = np.zeros(256, bool)
    apart[list(between)] = True
    gap = apart[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    closes = np.cumsum([len(t) + 1 for t in texts])
    count = np.diff(np.searchsorted(start, closes + 1), prepend=0)
    return _stretches(data, start, end), count


def groups(texts: list[bytes], most: int = 2_000_000) -> list[tuple[int, int]]:
    """Ranges of texts with about ``most`` bytes together, so that working arrays stay small."""
    out, first, size = [], 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= most or i == len(texts) - 1:
            out.append((first, i + 1))
            first, size = i + 1, 0
    return out
