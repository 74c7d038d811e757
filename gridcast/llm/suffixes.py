"""Deep-shallow sorting of fixed-width suffixes.

Multikey quicksort, eight bytes at a time and over all groups at once, orders suffixes to
a shallow depth. Groups that still share that much are either copies of one string,
which a plain comparison shows, or go to a blind trie.
"""

from __future__ import annotations

import numpy as np

SYMBOL = 8


def _symbols(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number; ``data`` must reach that far."""
    views = np.ndarray(len(data) - SYMBOL + 1, ">u8", data, strides=(1,))
    return views[at].astype(np.uint64)


def blind_trie_order(strings: list[bytes]) -> list[list[int]]:
    """The numbers of equal strings together, in the order of the strings, all of one length.

    Inner nodes keep only the place where their strings first differ. A new string goes down
    by these places alone, meets some leaf, and one comparison with it shows where it branches off.
    """
    root: list = [strings[0], [0]]
    for number, text in enumerate(strings[1:], 1):
        node = root
        while len(node) == 3:
            node = node[2].get(text[node[1]]) or next(iter(node[2].values()))
        other = node[0]
        if text == other:
            node[1].append(number)
            continue
        split = next(i for i, (a, b) in enumerate(zip(text, other, strict=True)) if a != b)
        parent, node = None, root
        while len(node) == 3 and node[1] < split:
            parent, node = node, node[2][text[node[1]]]
        leaf = [text, [number]]
        if len(node) == 3 and node[1] == split:
            node[2][text[split]] = leaf
            continue
        inner = [None, split, {text[split]: leaf, other[split]: node}]
        if parent is None:
            root = inner
        else:
            parent[2][text[parent[1]]] = inner
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        if len(node) == 3:
            todo += [node[2][c] for c in sorted(node[2], reverse=True)]
        else:
            out.append(node[1])
    return out


def sort_suffixes(data: np.ndarray, starts: np.ndarray, width: int, shallow: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Orders the ``width``-byte strings of ``data`` that begin at ``starts``.

    Returns the places of ``starts`` in string order, and for each whether its string differs
    from the one before. ``width`` is at least ``shallow``, a multiple of eight.
    """
    data = np.concatenate([data, np.zeros(SYMBOL, np.uint8)])
    first = _symbols(data, starts)
    order = np.argsort(first)
    first = first[order]
    new = np.ones(len(order), bool)
    new[1:] = first[1:] != first[:-1]
    for depth in range(SYMBOL, shallow, SYMBOL):
        # Places whose group still has more than one suffix.
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(tied):
            return order, new
        own = order[tied]
        key, group = _symbols(data, starts[own] + depth), np.cumsum(new[tied])
        # Only groups whose next symbols differ need sorting.
        mixed = np.zeros(group[-1] + 1, bool)
        mixed[group[1:][(key[1:] != key[:-1]) & (group[1:] == group[:-1])]] = True
        mixed = np.flatnonzero(mixed[group])
        tied, own, key, group = tied[mixed], own[mixed], key[mixed], group[mixed]
        by = np.lexsort((key, group))
        order[tied] = own[by]
        key = key[by]
        new[tied[1:]] |= key[1:] != key[:-1]
    heads = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    tied = np.flatnonzero(~new)
    differs = np.zeros(len(tied), bool)
    for depth in [*range(shallow, width - SYMBOL, SYMBOL), width - SYMBOL]:
        own, head = starts[order[tied]] + depth, starts[order[heads[group[tied]]]] + depth
        differs |= _symbols(data, own) != _symbols(data, head)
    raw = data.tobytes()
    sizes = np.diff(heads, append=len(order))
    for g in np.unique(group[tied[differs]]).tolist():
        a = heads[g]
        own = order[a : a + sizes[g]]
        leaves = blind_trie_order([raw[s + shallow : s + width] for s in starts[own].tolist()])
        order[a : a + sizes[g]] = own[np.concatenate(leaves)]
        new[a + np.cumsum([len(x) for x in leaves[:-1]], dtype=np.int64)] = True
    return order, new
