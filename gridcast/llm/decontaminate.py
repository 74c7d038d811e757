"""Finds benchmark items in training documents, edited copies included.

Pairs of neighbouring words are seeds. An edit breaks few of them, so a copy that scores
enough holds a known number of its item's pairs, at most one word apart. Where a document
holds that many close together, the words around them are aligned with the item by
Smith-Waterman, and the share of the item that aligns is its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.hashing import SIGNS, groups, mix, word_hashes

RESULT = "doc_id string, item_id long, score double, n_aligned int, first_word int, last_word int"


def words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes without case and punctuation, and the number of words of each text."""
    return word_hashes([(t or "").lower().encode("utf-8", "surrogatepass") for t in texts], SIGNS)


def pairs(hashes: np.ndarray, step: int = 1) -> np.ndarray:
    """Hashes of all words with the word ``step`` places on."""
    return mix(mix(hashes[:-step]) + hashes[step:])


def least_pairs(size: int, least_score: float) -> int:
    """How many pairs of an item of ``size`` words every copy holds that scores ``least_score`` or more.

    Pairs count if at most one word stands between them in the copy. Of n aligned words, n - 1
    neighbours remain; a lost word of the item parts one of them, and so do two added words.
    Each lost or added word costs half a point, which bounds their number.
    """
    aligned = np.arange(max(1, int(np.ceil(least_score * size - 1e-9))), size + 1)
    edits = np.floor(2 * (aligned - least_score * size) + 1e-9).astype(int)
    lost = np.minimum(edits, size - aligned)
    return max(1, int((aligned - 1 - lost - (edits - lost) // 2).min()))


def align(item: np.ndarray, passage: np.ndarray, gap: float = 0.5, miss: float = 0.5) -> tuple[float, int, int]:
    """Best local alignment of two word sequences: its score, and the first and last aligned place in ``passage``.

    Equal words add 1; other pairs and skipped words cost ``miss`` and ``gap``.
    """
    width = len(passage) + 1
    slope = gap * np.arange(width)
    above, origin = np.zeros(width), np.arange(width)
    best = (0.0, 0, 0)
    for word in item:
        cross = np.where(passage == word, 1.0, -miss)
        row, came = np.zeros(width), np.arange(width)
        diagonal = above[:-1] + cross
        use = diagonal > 0
        row[1:][use], came[1:][use] = diagonal[use], origin[:-1][use]
        down = above - gap
        use = down > row
        row[use], came[use] = down[use], origin[use]
        # Skipping words of the passage: the best earlier place, less the way from there.
        reach = row + slope
        top = np.maximum.accumulate(reach)
        at = np.maximum.accumulate(np.where(reach == top, np.arange(width), 0))
        over = top - slope > row
        row[over], came[over] = (top - slope)[over], came[at[over]]
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (float(row[end]), int(came[end]), end - 1)
        above, origin = row, came
    return best


class Seeds:
    """A block of benchmark items and the sorted word pairs that point to them."""

    def __init__(self, ids: list[int], texts: list[str], least_score: float) -> None:
        hashes, count = words(texts)
        ends = np.cumsum(count)
        self.ids, self.items = ids, [hashes[e - c : e] for e, c in zip(ends, count, strict=True)]
        self.size = count
        self.least = np.array([least_pairs(int(c), least_score) if c else 1 for c in count])
        found = [np.unique(self._keys(x), return_counts=True) for x in self.items]
        self.key = np.concatenate([np.zeros(0, np.uint64), *[key for key, _ in found]])
        self.times = np.concatenate([np.zeros(0, np.int64), *[times for _, times in found]])
        self.item = np.repeat(np.arange(len(found)), [len(key) for key, _ in found])
        self.single = bool((count == 1).any())
        self._sort(np.ones(len(self.key), bool))

    @staticmethod
    def _keys(item: np.ndarray) -> np.ndarray:
        if len(item) < 2:
            return mix(item)
        # Of three words the middle one may be lost, which leaves no neighbours.
        return np.concatenate([pairs(item), pairs(item, 2) if len(item) == 3 else item[:0]])

    def _sort(self, keep: np.ndarray) -> None:
        order = np.argsort(self.key[keep], kind="stable")
        self.key, self.item, self.times = self.key[keep][order], self.item[keep][order], self.times[keep][order]
        self.equal = np.searchsorted(self.key, self.key, "right") - np.arange(len(self.key))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.key >> np.uint64(44)] = True

    def drop_common(self, counts: dict[int, int]) -> None:
        """Drops each item's most frequent pairs, up to half of those that every copy holds; the others must still be there."""
        seen = np.array([counts.get(int(k), 0) for k in self.key])
        order = np.lexsort((-seen, self.item))
        total = np.cumsum(self.times[order])
        first = np.searchsorted(self.item[order], self.item[order])
        dropped = total - (total - self.times[order])[first] <= self.least[self.item[order]] // 2
        gone = np.bincount(self.item[order][dropped], self.times[order][dropped], len(self.items)).astype(np.int64)
        self.least = self.least - gone
        keep = np.ones(len(self.key), bool)
        keep[order[dropped]] = False
        self._sort(keep)

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` where a pair of the block begins, and the first row of ``key`` it equals."""
        places, rows = [], []
        for keys in (pairs(hashes), pairs(hashes, 2), mix(hashes) if self.single else hashes[:0]):
            at = np.flatnonzero(self.maybe[keys >> np.uint64(44)])
            row = np.minimum(np.searchsorted(self.key, keys[at]), len(self.key) - 1)
            real = self.key[row] == keys[at]
            places.append(at[real])
            rows.append(row[real])
        return np.concatenate(places), np.concatenate(rows)

    def passages(self, hashes: np.ndarray, ends: np.ndarray, least_score: float) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first and last place) of all stretches with enough pairs of an item for a copy of it."""
        place, row = self.hits(hashes)
        times = self.equal[row]
        item = self.item[np.repeat(row - np.cumsum(times) + times, times) + np.arange(times.sum())]
        place = np.repeat(place, times)
        order = np.lexsort((place, item))
        place, item = place[order], item[order]
        text = np.searchsorted(ends, place, "right")
        # A copy has at most so many words: the item's own and those that its score allows to be added.
        reach = np.ceil((3 - 2 * least_score) * self.size).astype(np.int64)[item]
        last = np.arange(len(place)) + self.least[item] - 1
        begins = np.flatnonzero(last < len(place))
        last = last[begins]
        full = (item[last] == item[begins]) & (text[last] == text[begins]) & (place[last] - place[begins] <= reach[begins])
        begins, last = begins[full], last[full]
        if not len(begins):
            return
        apart = (np.diff(item[begins]) != 0) | (np.diff(text[begins]) != 0) | (place[begins[1:]] - place[last[:-1]] > reach[begins[1:]])
        cuts = np.flatnonzero(np.concatenate([[True], apart, [True]]))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield int(text[begins[a]]), int(item[begins[a]]), int(place[begins[a]]), int(place[last[b - 1]])


def _blocks(items: DataFrame, least_score: float, most_chars: int) -> Iterator[Seeds]:
    ids, texts, size = [], [], 0
    for row in items.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size >= most_chars:
            yield Seeds(ids, texts, least_score)
            ids, texts, size = [], [], 0
    if ids:
        yield Seeds(ids, texts, least_score)


def find_leaks(docs: DataFrame, items: DataFrame, least_score: float = 0.5, most_chars: int = 4_000_000) -> DataFrame:
    """Documents that hold benchmark items: (doc_id, item_id, score, n_aligned, first_word, last_word).

    ``docs`` has doc_id and text, ``items`` item_id and text. The score is the alignment score
    divided by the item's words; pairs from ``least_score`` on are returned, each with its best
    passage. From 0.5 up no such pair is missed, but an item of two words needs both. The benchmark is taken in blocks of ``most_chars`` characters, each searched in all
    documents, so no more than a block is ever sent to the tasks. Null and empty texts match
    nothing; repeated rows give repeated pairs; a pair of ids whose rows differ appears once for each row.
    """
    spark = docs.sparkSession
    # As strings, ids keep all their digits beside a null in pandas.
    docs = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), "text")
    out = spark.createDataFrame([], RESULT)
    for seeds in _blocks(items, least_score, most_chars):
        if not len(seeds.key):
            continue
        plain = spark.sparkContext.broadcast(seeds)

        def count(frames: Iterator[pd.DataFrame], shared=plain) -> Iterator[pd.DataFrame]:
            own = shared.value
            seen = np.zeros(len(own.key), np.int64)
            for frame in frames:
                for a, b in groups([t or "" for t in frame["text"]]):
                    hashes, _ = words(list(frame["text"][a:b]))
                    seen += np.bincount(own.hits(hashes)[1], minlength=len(seen))
            there = np.flatnonzero(seen)
            yield pd.DataFrame({"row": there, "n": seen[there]})

        counts = docs.select("text").mapInPandas(count, "row long, n long").groupBy("row").agg(F.sum("n").alias("n")).collect()
        seeds.drop_common({int(seeds.key[r.row]): r.n for r in counts})
        rare = spark.sparkContext.broadcast(seeds)

        def search(frames: Iterator[pd.DataFrame], shared=rare) -> Iterator[pd.DataFrame]:
            own = shared.value
            for frame in frames:
                for a, b in groups([t or "" for t in frame["text"]]):
                    part = frame[a:b]
                    found = [(part["doc_id"].iloc[d], *rest) for d, *rest in _aligned(own, list(part["text"]), least_score)]
                    yield pd.DataFrame(found, columns=[c.split()[0] for c in RESULT.split(", ")])

        out = out.unionByName(docs.mapInPandas(search, RESULT))
    return out.withColumn("doc_id", F.col("doc_id").cast("long"))


def _aligned(seeds: Seeds, texts: list[str | None], least_score: float) -> Iterator[tuple]:
    """(text number, item_id, score, aligned words, first and last word) of the pairs that score enough."""
    hashes, count = words(texts)
    ends = np.cumsum(count)
    best: dict[tuple[int, int], tuple] = {}
    for doc, item, first, last in seeds.passages(hashes, ends, least_score):
        size, begin, end = len(seeds.items[item]), ends[doc] - count[doc], ends[doc]
        low = max(begin, first - 2 * size)
        score, a, b = align(seeds.items[item], hashes[low : min(end, last + 2 * size)])
        score /= size
        if score >= least_score and score > best.get((doc, item), (0,))[0]:
            start = int(low - begin)
            best[doc, item] = (score, b - a + 1, start + a, start + b)
    for (doc, item), (score, aligned, a, b) in best.items():
        yield doc, seeds.ids[item], score, aligned, a, b
