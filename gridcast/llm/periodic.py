"""Periodic runs of words: stretches that repeat one phrase at least four times over.

For each period q, candidates stand on a grid of 3q words, so that every run of four periods
holds one together with the word a period later. All grids together have n log n points.
Points whose neighbours a period apart agree are extended in both directions to the exact
run with comparisons on a run-length grammar.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.grammar import Grammar
from gridcast.llm.hashing import ASCII_SPACE, groups, word_hashes

#: A run covers its period at least this often, and has at least this many words.
TIMES, WORDS = 4, 6


def grid_points(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of the grid points that may lie in a run of a period up to ``longest``."""
    n = len(symbols)
    split = min(longest, int((n / 3) ** 0.5) + 1)
    places, periods = [], []

    def keep(i: np.ndarray, q: np.ndarray) -> None:
        places.append(i)
        periods.append(q)

    for q in range(1, split + 1):
        later = symbols[q :: 3 * q]
        hit = np.flatnonzero(symbols[:: 3 * q][: len(later)] == later)
        keep(3 * q * hit, np.full(len(hit), q))
    # Long periods have few points each: take the k-th point of all of them at once.
    for k in range((n - 1) // (split + 1) // 3 + 1 if longest > split else 0):
        until = min(longest, (n - 1) // (3 * k + 1)) + 1
        q = np.arange(split + 1, until)
        hit = q[symbols[3 * k * q] == symbols[(3 * k + 1) * q]]
        keep(3 * k * hit, hit)
    i, q = np.concatenate(places), np.concatenate(periods)

    def agree(step: int) -> np.ndarray:
        at = i + step * q
        inside = (at >= 0) & (at + q < n)
        return inside & (symbols[np.where(inside, at, 0)] == symbols[np.where(inside, at + q, 0)])

    # Four periods leave three successive agreements on the steps of q around the point.
    back, ahead = agree(-1), agree(1)
    likely = (back & ahead) | (back & agree(-2)) | (ahead & agree(2))
    return i[likely], q[likely]


def find_runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, end, period) of all runs in ``symbols``, by start and period.

    Periods go up to ``longest``. Whatever runs must not cross has to be a symbol of its own,
    and so must the first and last one.
    """
    i, q = grid_points(symbols, longest)
    if not len(i):
        return np.zeros((0, 3), np.int64)
    n = len(symbols)
    ahead = Grammar(symbols).common(i, i + q)
    back = Grammar(symbols[::-1]).common(n - i, n - i - q)
    start, end = i - back, i + q + ahead
    length = end - start
    runs = np.stack([start, end, q], axis=1)[length >= np.maximum(WORDS, TIMES * q)]
    # A multiple of a run's period gives the same stretch: the smallest is its period.
    runs = runs[np.lexsort(runs.T[::-1])]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(texts: list[bytes]) -> list[np.ndarray]:
    """The runs of each text, as rows (start, length, period) in words."""
    hashes, counts = word_hashes(texts, ASCII_SPACE)
    # Each text is followed by a small number of its own, which no word hash equals but by a 64-bit accident.
    closes = np.cumsum(counts)
    symbols = np.insert(hashes, np.append(0, closes), np.arange(len(texts) + 1, dtype=np.uint64))
    bounds = np.append(0, closes + np.arange(1, len(texts) + 1))
    longest = int(counts.max(initial=0)) // TIMES
    if not longest:
        return [np.zeros((0, 3), np.int64)] * len(texts)
    # Only texts with a likely point need a grammar.
    points, _ = grid_points(symbols, longest)
    wanted = np.unique(np.searchsorted(bounds, points) - 1)
    out = [np.zeros((0, 3), np.int64)] * len(texts)
    wanted = wanted[(wanted >= 0) & (wanted < len(texts))]
    if len(wanted):
        parts = [symbols[bounds[k] + 1 : bounds[k + 1] + 1] for k in wanted]
        runs = find_runs(np.concatenate([symbols[:1], *parts]), int(counts[wanted].max()) // TIMES)
        starts = np.append(0, np.cumsum([len(p) for p in parts])) + 1
        cut = np.searchsorted(runs[:, 0], starts)
        for k, a, b, start in zip(wanted, cut[:-1], cut[1:], starts[:-1], strict=True):
            found = runs[a:b]
            out[k] = np.stack([found[:, 0] - start, found[:, 1] - found[:, 0], found[:, 2]], axis=1)
    return out


def collapse(text: bytes, runs: np.ndarray) -> bytes:
    """The words of ``text`` joined by single spaces, each run cut down to its first period."""
    words = text.split()
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, np.cumsum(change) == 0)
    return b" ".join(words)


_RUNS = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))


def _as_lists(found: list[np.ndarray]) -> pa.Array:
    rows = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    structs = pa.StructArray.from_arrays([pa.array(rows[:, c]) for c in range(3)], fields=list(_RUNS.value_type))
    return pa.ListArray.from_arrays(np.append(0, np.cumsum([len(r) for r in found])).astype(np.int32), structs)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs`` (doc_id, text).

    ``runs`` holds start, length and period in words of every maximal stretch with at least
    four periods and six words, by start and period. ``collapsed`` is the text without the
    words behind the first period of a run, joined by single spaces. Words are separated by
    ASCII white space. Null, empty and blank texts have no runs and collapse to an empty text;
    repeated rows and rows without a doc_id are treated like any other. Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            ids = batch.column("doc_id")
            for a, b in groups(texts):
                found = text_runs(texts[a:b])
                slim = pa.array([collapse(t, r) for t, r in zip(texts[a:b], found, strict=True)], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([ids.slice(a, b - a), _as_lists(found), slim], ["doc_id", "runs", "collapsed"])

    run = "array<struct<start: long, length: long, period: long>>"
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, runs {run}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """How many runs each document has, its longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    # Ties go to the smallest start, then to the smallest period.
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    found = found.withColumn("top", F.array_max(ranked))
    length, start, period = F.col("top.length"), -F.col("top.start"), -F.col("top.period")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

