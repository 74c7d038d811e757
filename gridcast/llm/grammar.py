"""How far two places of a sequence agree, answered by a run-length grammar.

Recompression rewrites a sequence level by level. A block level replaces each run of one
symbol by a single symbol for the run. A pair level splits the symbols at random into left
and right ones and replaces each left symbol before a right one by a symbol for the pair.
Both look at neighbours only, so equal stretches are rewritten alike except at their ends,
and a comparison passes each level once on the way up and once on the way down.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gridcast.llm.hashing import mix

_RUN, _LEFT, _RIGHT = (np.uint64(x) for x in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3))


@dataclass
class Level:
    """One level's symbols, and how the next level groups them."""

    symbols: np.ndarray
    blocks: bool
    parent: np.ndarray
    #: The first symbol of each group, and behind the last one the number of symbols.
    first: np.ndarray


class Grammar:
    """Comparisons of suffixes of ``symbols``, 64-bit names; equal names mean equal symbols.

    Two compared suffixes must differ before the sequence ends. A unique last symbol sees to that.
    New names are hashes, so a wrong answer needs a collision of 64 bits within one sequence.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        row = np.asarray(symbols, np.uint64)
        while len(row) > 1:
            blocks = len(self.levels) % 2 == 0
            if blocks:
                opens = np.append(True, row[1:] != row[:-1])
            else:
                left = (mix(row + np.uint64(len(self.levels))) >> np.uint64(17)) & np.uint64(1) == 0
                opens = np.append(True, ~(left[:-1] & ~left[1:]))
            first = np.flatnonzero(opens)
            ends = np.append(first, len(row))
            self.levels.append(Level(row, blocks, np.cumsum(opens) - 1, ends))
            size = np.diff(ends)
            named = row[first]
            many = np.flatnonzero(size > 1)
            if blocks:
                named[many] = mix(named[many] * _RUN + size[many].astype(np.uint64))
            else:
                named[many] = mix(named[many] * _LEFT + row[first[many] + 1] * _RIGHT)
            row = named

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The length of the longest common prefix of the suffixes from each i and each j; i and j differ."""
        a, b = np.array(i), np.array(j)
        top = np.zeros(len(a), np.int64)
        going = np.arange(len(a))
        for depth, level in enumerate(self.levels):
            going = self._climb(level, a, b, going)
            top[going] = depth + 1
            if not len(going):
                break
        for depth in range(int(top.max(initial=0)) - 1, -1, -1):
            self._descend(self.levels[depth], a, b, np.flatnonzero(top > depth))
        return a - i

    @staticmethod
    def _climb(level: Level, a: np.ndarray, b: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Moves the pairs ``at`` past partly covered groups and up; returns those that went up, the others differ here."""
        x, y = a[at], b[at]
        up_x, up_y = level.parent[x], level.parent[y]
        inside = (level.first[up_x] != x) | (level.first[up_y] != y)
        same = level.symbols[x] == level.symbols[y]
        left_x, left_y = level.first[up_x + 1] - x, level.first[up_y + 1] - y
        # Equal symbols inside a pair are right ones, after which a new group opens on both sides.
        step = np.where(inside & same, np.minimum(left_x, left_y) if level.blocks else 1, 0)
        x, y = x + step, y + step
        rises = ~inside | (same & ((left_x == left_y) | (not level.blocks)))
        a[at], b[at] = np.where(rises, level.parent[x], x), np.where(rises, level.parent[y], y)
        return at[rises]

    @staticmethod
    def _descend(level: Level, a: np.ndarray, b: np.ndarray, at: np.ndarray) -> None:
        """Moves the pairs ``at`` from two different groups to the first different symbols in them."""
        up_x, up_y = a[at], b[at]
        x, y = level.first[up_x], level.first[up_y]
        same = level.symbols[x] == level.symbols[y]
        step = np.minimum(level.first[up_x + 1] - x, level.first[up_y + 1] - y) if level.blocks else 1
        a[at], b[at] = x + same * step, y + same * step
