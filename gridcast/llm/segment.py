"""Sampled subword segmentations without replacement, and their decoding.

All ways to cut a text into vocabulary pieces form a lattice. Adding Gumbel noise to the
log-probability of every path and taking the k largest draws k distinct segmentations.
A best-first search finds them without listing the paths: each drawn path leaves behind
the subtrees that it didn't take, each with the noisy maximum of its own paths, and the
largest of these maxima names the next draw.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.hashing import BASE, mix

SPACE, LITERAL, BORDER = "▁", "\ud800", "\ud801"
#: Pieces hold the space mark only at their front, so no piece crosses these chunks.
CHUNK = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
RESULT = "doc_id long, sample int, pieces array<int>, log_prob double, inclusion double"


class Vocabulary:
    """Pieces with log-probabilities by Zipf's law from the order in which they were merged."""

    def __init__(self, pieces: list[tuple[str, int, float]], byte_ids: list[int], size: int) -> None:
        self.pieces, self.byte_ids, self.size = pieces, byte_ids, size

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Reads a SentencePiece model; by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        total = sum(1 / (r + 10) for r in range(size))
        rank = {i: min(-model.get_score(i), size) for i in plain}
        pieces = [(model.id_to_piece(i), i, -float(np.log((rank[i] + 10) * total))) for i in plain]
        return cls(pieces, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], size)

    def bytes_of(self) -> list[bytes]:
        """What each piece id decodes to; control pieces decode to nothing."""
        out = [b""] * self.size
        for text, i, _ in self.pieces:
            out[i] = text.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            out[i] = bytes([b])
        return out


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Finder:
    """Finds all pieces in a text at once, by the hashes of its stretches of one length after the other."""

    SLOTS = 16

    def __init__(self, pieces: list[str]) -> None:
        self.tables = []
        sizes = np.array([len(p) for p in pieces])
        for size in range(1, int(sizes.max(initial=0)) + 1):
            own = np.flatnonzero(sizes == size)
            codes = _code_points("".join(pieces[k] for k in own)).reshape(-1, size)
            hashes = np.zeros(len(own), np.uint64)
            for column in codes.T:
                hashes = self._longer(hashes, column)
            order = np.argsort(hashes)
            hashes = hashes[order]
            first = np.full(1 << self.SLOTS, -1, np.int32)
            slots = self._slot(hashes)
            first[slots[::-1]] = np.arange(len(own))[::-1]
            # A last hash that no stretch has ends every search.
            self.tables.append((first, np.append(hashes, np.uint64(2**64 - 1)), own[order]))

    @staticmethod
    def _longer(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return (hashes + codes + np.uint64(1)) * np.uint64(BASE)

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - self.SLOTS)

    def find(self, codes: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of every piece in ``codes`` that is no longer than the ``room`` at its start."""
        starts, found = [], []
        at, hashes = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        for size, (first, known, number) in enumerate(self.tables, 1):
            go = np.flatnonzero(room[at] >= size)
            at = at[go]
            hashes = self._longer(hashes[go], codes[at + (size - 1)])
            k = first[self._slot(hashes)]
            some = np.flatnonzero(k >= 0)
            k, wanted = k[some], hashes[some]
            while len(low := np.flatnonzero(known[k] < wanted)):
                k[low] += 1
            same = known[k] == wanted
            starts.append(at[some[same]])
            found.append(number[k[same]])
        return np.concatenate(starts), np.concatenate(found)


def _put(array: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """``array`` with ``more`` behind its first ``used`` values, and with a quarter more room if it had to grow."""
    end = used + len(more)
    if end > len(array):
        grown = np.empty(end + end // 4, array.dtype)
        grown[:used] = array[:used]
        array = grown
    array[used:end] = more
    return array


class Lattices:
    """Lattices of chunks, as flat arrays of nodes and edges.

    Most chunks are rare, so they stay for one group of texts only. Those met again in a later group are kept.

    ``first`` is a node's first edge; likely edges come first. An edge has its cost (the negative logarithm of its
    probability given all ways to finish the chunk), the probabilities' running sum within the node (2 at its last
    edge), its end node (-1: the chunk is done) and its piece (below 0: a character that the vocabulary lacks,
    written as bytes).
    """

    def __init__(self, vocabulary: Vocabulary, most_nodes: int = 500_000) -> None:
        self.finder = Finder([text for text, _, _ in vocabulary.pieces])
        self.single = np.zeros(0x110000, bool)
        self.single[[ord(text) for text, _, _ in vocabulary.pieces if len(text) == 1]] = True
        self.length = np.array([len(t) for t, _, _ in vocabulary.pieces])
        self.id = np.array([i for _, i, _ in vocabulary.pieces])
        self.log_p = np.array([p for _, _, p in vocabulary.pieces])
        self.rare = float(self.log_p.min())
        self.most_nodes = most_nodes
        self.clear()

    def clear(self) -> None:
        self.start: dict[str, int] = {}
        self.met: set[str] = set()
        self.passing: list[str] = []
        self.nodes = self.edges = 0
        self.kept = 0, 0
        self.first = np.zeros(0, np.int32)
        self.cost, self.sum = np.zeros(0), np.zeros(0)
        self.end, self.piece = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def add(self, chunks: set[str]) -> None:
        """Makes sure that all ``chunks`` are there until the next call; starts afresh when too much has been kept."""
        for c in self.passing:
            del self.start[c]
        self.nodes, self.edges = self.kept
        if self.nodes > self.most_nodes or len(self.met) > self.most_nodes // 5:
            self.clear()
        new = [c for c in chunks if c not in self.start]
        again, self.passing = [c for c in new if c in self.met], [c for c in new if c not in self.met]
        self.met.difference_update(again)
        self.met.update(self.passing)
        new = again + self.passing
        if not new:
            return
        codes = _code_points(BORDER.join(new) + BORDER)
        sizes = np.fromiter(map(len, new), np.int64, len(new)) + 1
        borders = np.cumsum(sizes) - 1
        close = np.repeat(borders, sizes)
        begin, k = self.finder.find(codes, close - np.arange(len(codes)))
        at = np.flatnonzero(~self.single[codes] & (codes != ord(BORDER)))
        lacking = np.where(codes[at] == ord(LITERAL), ord(SPACE), codes[at]).astype(np.int64)
        width = 1 + (lacking > 0x7F) + (lacking > 0x7FF) + (lacking > 0xFFFF)
        source = np.concatenate([begin, at])
        target = np.concatenate([begin + self.length[k], at + 1])
        piece = np.concatenate([self.id[k], -lacking])
        weight = np.concatenate([self.log_p[k], self.rare * width])
        # Shorter rests first: an edge's end is always done before its start.
        order = np.argsort((close[source] - source) * len(codes) + source)
        source, target, piece, weight = source[order], target[order], piece[order], weight[order]
        rest = close[source] - source
        total = np.zeros(len(codes))
        steps = np.flatnonzero(np.diff(rest, prepend=-1, append=-1))
        for a, b in zip(steps[:-1], steps[1:], strict=True):
            own = source[a:b]
            heads = np.flatnonzero(np.diff(own, prepend=-1))
            value = weight[a:b] + total[target[a:b]]
            top = np.maximum.reduceat(value, heads)
            spread = np.repeat(top, np.diff(heads, append=b - a))
            total[own[heads]] = top + np.log(np.add.reduceat(np.exp(value - spread), heads))
        cost = np.maximum(0.0, total[source] - weight - total[target])
        order = np.argsort(source + cost / (1 + cost.max()))
        source, target, piece, cost = source[order], target[order], piece[order], cost[order]
        base, edges = self.nodes, self.edges
        first = np.searchsorted(source, np.arange(len(codes)))
        running = np.cumsum(np.exp(-cost))
        before = np.concatenate([[0.0], running])[first[source]]
        last = np.diff(source, append=-1) != 0
        self.sum = _put(self.sum, edges, np.where(last, 2.0, running - before))
        self.first = _put(self.first, base, first + edges)
        self.cost = _put(self.cost, edges, cost)
        self.end = _put(self.end, edges, np.where(target == close[source], -1, target + base))
        self.piece = _put(self.piece, edges, piece)
        self.nodes, self.edges = base + len(codes), edges + len(cost)
        stay = sum(map(len, again)) + len(again)
        self.kept = base + stay, edges + int(np.searchsorted(source, stay))
        self.start.update(zip(new, (borders + 1 - sizes + base).tolist(), strict=True))

    def walk(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path from each of ``nodes`` to the end of its chunk: all edges in order, and how many each path has.

        The noise of a path follows from its key alone, whatever else is walked along with it.
        """
        taken, owner = [], []
        path, count, k = np.arange(len(nodes)), np.zeros(len(nodes), np.int64), 0
        while len(nodes):
            u, edge = _uniform(keys + np.uint64(k)), self.first[nodes]
            on = np.flatnonzero(u >= self.sum[edge])
            while len(on):
                edge[on] += 1
                on = on[u[on] >= self.sum[edge[on]]]
            taken.append(edge)
            owner.append(path)
            k += 1
            nodes = self.end[edge]
            go = nodes >= 0
            count[path[~go]] = k
            nodes, path, keys = nodes[go], path[go], keys[go]
        start, out = np.cumsum(count) - count, np.empty(int(count.sum()), np.int64)
        for step, (edge, path) in enumerate(zip(taken, owner, strict=True)):
            out[start[path] + step] = edge
        return out, count


def _uniform(keys: np.ndarray) -> np.ndarray:
    """One number from 0 to below 1 for each key."""
    return (mix(mix(keys * np.uint64(BASE))) >> np.uint64(11)) * 2.0**-53


class Search:
    """Best-first search for the distinct segmentations of one text with the largest noisy values.

    ``open`` is a heap of subtrees that no drawn path has entered: the noisy maximum
    (negated), the drawn path that they branch off, the place of the branching edge, the cost of the way there,
    and the edges that lead elsewhere.
    """

    #: Beyond this cost a way's chance is too small to change a sum of double precision.
    FAR = 80.0

    def __init__(self, lattices: Lattices, nodes: np.ndarray, k: int, seed: int) -> None:
        self.lattices, self.nodes, self.k = lattices, nodes, k
        self.draw = np.random.Generator(np.random.PCG64(seed))
        self.value = float(self.draw.gumbel())
        self.paths: list[tuple[np.ndarray, np.ndarray]] = []
        self.costs: list[float] = []
        self.open: list[tuple] = []
        self.kept, self.ends = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.spent, self.barred = 0.0, ()

    def branch(self) -> np.ndarray | None:
        """Where the next path has to be walked from, chunk by chunk; None if there is no further path."""
        if not self.paths:
            return self.nodes
        if len(self.paths) == self.k or not self.open:
            return None
        top, j, at, self.spent, barred = heapq.heappop(self.open)
        self.value = -top
        edges, ends = self.paths[j]
        cost, total = self.lattices.cost, self.lattices.sum
        first = last = int(edges[at])
        while first and total[first - 1] < 2:
            first -= 1
        while total[last] < 2:
            last += 1
        choices = [e for e in range(first, last + 1) if e not in barred]
        chance = np.exp(-cost[choices])
        taken = int(self.draw.choice(choices, p=chance / chance.sum()))
        self.barred = (*barred, taken)
        self.kept = np.append(edges[:at], taken)
        chunk = int(np.searchsorted(ends, at, "right"))
        follow, rest = self.lattices.end[taken], self.nodes[chunk + 1 :]
        self.ends = ends[:chunk] if follow >= 0 else np.append(ends[:chunk], at + 1)
        return np.append(follow, rest) if follow >= 0 else rest

    def grow(self, tail: np.ndarray, count: np.ndarray) -> None:
        """Completes the path and opens the subtrees that it passes by."""
        at = max(0, len(self.kept) - 1)
        edges = np.concatenate([self.kept, tail]) if len(self.kept) else tail
        self.paths.append((edges, np.concatenate([self.ends, len(self.kept) + count.cumsum()])))
        cost = self.lattices.cost.take(edges[at:])
        way = cost.cumsum()
        way += self.spent
        self.costs.append(float(way[-1]))
        near = int(way.searchsorted(self.spent + self.FAR)) + 1
        cost, before = cost[:near], way[: near - 1]
        before = np.concatenate([[self.spent], before])[: len(cost)]
        left = -np.expm1(-cost)
        if self.barred:
            left[0] = 1 - np.exp(-self.lattices.cost[list(self.barred)]).sum()
        some = (left > 1e-12).nonzero()[0]
        noisy = _below(np.log(left[some]) - before[some], self.value, self.draw)
        for i in (-noisy).argsort()[: self.k].tolist():
            place = int(some[i])
            barred = self.barred if self.barred and not place else (int(edges[at + place]),)
            heapq.heappush(self.open, (-float(noisy[i]), len(self.paths) - 1, at + place, float(before[place]), barred))

    def results(self) -> list[tuple[np.ndarray, float, float]]:
        """Pieces, log-probability and chance of being drawn of each path."""
        bar = -self.open[0][0] if self.open else -np.inf
        chance = [1.0 if bar == -np.inf else float(-np.expm1(-np.exp(min(-c - bar, 700)))) for c in self.costs]
        return [(self.lattices.piece[e], -c, q) for (e, _), c, q in zip(self.paths, self.costs, chance, strict=True)]


def _below(location: np.ndarray, bound: float, draw: np.random.Generator) -> np.ndarray:
    """Gumbel noise around ``location``, given that it stays below ``bound``."""
    return location - np.logaddexp(location - bound, np.log(draw.exponential(size=len(location))))


def sample(lattices: Lattices, texts: list[list[str]], k: int, seeds: list[int]) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to ``k`` distinct segmentations of each text, given as chunks, best noisy value first.

    Each is (pieces, log-probability, chance of being drawn). The texts' searches take their steps together.
    """
    searches = [Search(lattices, np.array([lattices.start[c] for c in t], np.int64), k, s) if t else None for t, s in zip(texts, seeds, strict=True)]
    for n in range(k):
        going = [(s, begin, seed) for s, seed in zip(searches, seeds, strict=True) if s and (begin := s.branch()) is not None]
        if not going:
            break
        sizes = np.array([len(begin) for _, begin, _ in going])
        first = np.cumsum(sizes) - sizes
        own = mix(np.array([seed for _, _, seed in going], np.uint64) + np.uint64(n))
        keys = mix(np.repeat(own, sizes) + np.arange(sizes.sum(), dtype=np.uint64) - np.repeat(first, sizes).astype(np.uint64))
        edges, count = lattices.walk(np.concatenate([begin for _, begin, _ in going]), keys)
        place = np.concatenate([[0], np.cumsum(count)])
        begin, end = place[first].tolist(), place[first + sizes].tolist()
        with np.errstate(divide="ignore", over="ignore"):
            for (search, _, _), a, b, c, size in zip(going, begin, end, first.tolist(), sizes.tolist(), strict=True):
                search.grow(edges[a:b], count[c : c + size])
    return [s.results() if s else [(np.zeros(0, np.int64), 0.0, 1.0)] for s in searches]


def split(text: str | None) -> list[str]:
    """Chunks of a text with a space put before it and spaces as marks; none for an empty text."""
    return CHUNK.findall(SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE)) if text else []


def encode_samples(docs: DataFrame, vocabulary: Vocabulary, k: int = 3, seed: int = 0, verify: bool = False) -> DataFrame:
    """Up to ``k`` distinct sampled segmentations of every row of ``docs`` (doc_id, text).

    Returns doc_id, sample (0 for the largest noisy value), pieces, log_prob, and inclusion, the
    chance of a segmentation to be among the k; with it, 1 / inclusion weighs samples without bias. The noise follows from
    doc_id and ``seed``, so runs agree. A null or empty text has one segmentation, the empty one.
    Repeated rows are encoded alike; other columns are left out.
    ``verify`` decodes every segmentation and adds ``exact``: whether that gives the row's text, a null text being empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, vocabulary.bytes_of() if verify else []))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, meaning = shared.value
        lattices, byte_ids, meaning = Lattices(own), np.array(own.byte_ids), np.array(meaning, object)

        for keys, texts in _groups(batches):
            cut = [split(t) for t in texts]
            lattices.add({c for chunks in cut for c in chunks})
            drawn = sample(lattices, cut, k, [hash((seed, key or 0)) % 2**63 for key in keys])
            rows = [(key, n, pieces, log_p, q) for key, found in zip(keys, drawn, strict=True) for n, (pieces, log_p, q) in enumerate(found)]
            pieces, offsets = _with_bytes([r[2] for r in rows], byte_ids)
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in ((0, pa.int64()), (1, pa.int32()), (3, pa.float64()), (4, pa.float64()))]
            names = ["doc_id", "sample", "pieces", "log_prob", "inclusion"]
            if verify:
                wanted = [f" {text}".encode() if text else b"" for text in texts]
                wanted = [text for text, found in zip(wanted, drawn, strict=True) for _ in found]
                columns.append(pa.array([read == text for read, text in zip(_read(pieces, offsets, meaning), wanted, strict=True)], pa.bool_()))
                names.append("exact")
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pieces, pa.int32()))
            yield pa.RecordBatch.from_arrays([*columns[:2], lists, *columns[2:]], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, RESULT + ", exact boolean" * verify)


def _with_bytes(paths: list[np.ndarray], byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all paths, with bytes for characters that the vocabulary lacks, and where each path begins and the last ends."""
    pieces = np.concatenate(paths)
    offsets = np.cumsum([0, *map(len, paths)])
    odd = np.flatnonzero(pieces < 0)
    if not len(odd):
        return pieces, offsets
    written = [chr(-c).encode("utf-8", "surrogatepass") for c in pieces[odd].tolist()]
    count = np.ones(len(pieces), np.int64)
    count[odd] = [len(w) for w in written]
    out = np.repeat(pieces, count)
    out[out < 0] = byte_ids[np.frombuffer(b"".join(written), np.uint8)]
    return out, np.concatenate([[0], np.cumsum(count)])[offsets]


def _read(pieces: np.ndarray, offsets: np.ndarray, meaning: np.ndarray) -> Iterator[bytes]:
    """What the pieces of each path decode to."""
    parts, ends = meaning[pieces].tolist(), offsets.tolist()
    return (b"".join(parts[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True))


def _groups(batches: Iterator[pa.RecordBatch], most_chars: int = 250_000) -> Iterator[tuple[list, list]]:
    """Rows in groups of about ``most_chars`` characters, so that working arrays stay small."""
    for batch in batches:
        keys, texts, size = [], [], 0
        for key, text in zip(batch.column(0), batch.column(1), strict=True):
            keys.append(key.as_py())
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= most_chars:
                yield keys, texts
                keys, texts, size = [], [], 0
        if keys:
            yield keys, texts


def text_of(pieces: list[int], meaning: list[bytes]) -> str:
    """The text that piece ids stand for, without the space put before it."""
    return b"".join(map(meaning.__getitem__, pieces)).decode("utf-8", "replace")[1:]


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Adds ``text``, the exact text that the ``pieces`` of each row stand for; null for null pieces."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.bytes_of())

    @F.udf("string", useArrow=True)
    def decoded(pieces: list[int] | None) -> str | None:
        return None if pieces is None else text_of(pieces, shared.value)

    return encoded.withColumn("text", decoded("pieces"))
