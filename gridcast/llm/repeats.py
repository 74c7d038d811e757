"""Removes long strings that an earlier document already holds.

Every ``width``-byte window belongs to the bucket that its smallest k-byte hash names, so
equal windows always meet. Neighbouring windows of one bucket travel together as one
stretch of text. Each bucket sorts its windows as suffixes, and equal neighbours show
which document has a string first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.hashing import _stretches, groups, mix, window_hashes
from gridcast.llm.suffixes import sort_suffixes

PARTS = "bucket int, docs binary, starts binary, sizes binary, text binary"
SPANS = "id long, start int, end int"
SEED = 10
NO_ID = np.iinfo(np.int64).max


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpack(column: pd.Series, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(zstandard.decompress(b), kind) for b in column]


def _familiar(docs: DataFrame, texts: int = 100, most: int = 200_000) -> bytes:
    """Some text that stretches are compressed against; only their packed size depends on it."""
    rows = docs.where(F.length("text") > 0).select("text").limit(texts).collect()
    return "\n".join(r.text for r in rows).encode("utf-8", "surrogatepass")[:most]


def _dictionary(familiar: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(familiar, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(familiar) >= 8 else None


def smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The minimum over each run of ``width`` hashes."""
    out, have = hashes, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def stretches(ids: np.ndarray, texts: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one smallest hash: the joined texts, and each run's start, size in bytes, text number and hash."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < width:
        none = np.zeros(0, np.int64)
        return data, none, none, none, none.astype(np.uint64)
    key = smallest(window_hashes(data, SEED), width - SEED + 1)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[: len(key)]
    inside = np.arange(len(key)) + width <= ends[owner]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    size = np.diff(first, append=len(key)) + width - 1
    real = inside[first]
    return data, first[real], size[real], owner[first[real]], key[first[real]]


def _split(frames: Iterator[pd.DataFrame], width: int, buckets: int, familiar: bytes = b"") -> Iterator[pd.DataFrame]:
    packer = zstandard.ZstdCompressor(level=5, dict_data=_dictionary(familiar))
    for frame in frames:
        encoded = [(t or "").encode("utf-8", "surrogatepass") for t in frame["text"]]
        all_ids = frame["id"].to_numpy(np.int64)
        for a, b in groups(encoded):
            ids, texts = all_ids[a:b], encoded[a:b]
            data, start, size, owner, key = stretches(ids, texts, width)
            if not len(start):
                continue
            begin = start - (np.cumsum([len(t) for t in texts]) - [len(t) for t in texts])[owner]
            doc = ids[owner]
            # Of equal stretches in these texts only those of the first document have to travel.
            same = _stretches(data, start, start + size)
            order = np.lexsort((doc, same))
            head = np.flatnonzero(np.diff(same[order], prepend=~same[order[:1]]) != 0)
            low = np.repeat(doc[order[head]], np.diff(head, append=len(order)))
            later = order[doc[order] > low]
            yield _part(-1, doc[later], begin[later], size[later], packer.compress(b""))
            stay = np.ones(len(doc), bool)
            stay[later] = False
            bucket = (mix(key) % np.uint64(buckets)).astype(np.int64)
            stay = np.flatnonzero(stay)
            stay = stay[np.argsort(bucket[stay], kind="stable")]
            text = data[_ranges(start[stay], size[stay])]
            cuts = np.flatnonzero(np.diff(bucket[stay], prepend=-1, append=-1))
            at = np.concatenate([[0], np.cumsum(size[stay])])
            parts = [
                _part(int(bucket[stay[i]]), doc[stay[i:j]], begin[stay[i:j]], size[stay[i:j]], packer.compress(text[at[i] : at[j]].tobytes()))
                for i, j in zip(cuts[:-1], cuts[1:], strict=True)
            ]
            yield pd.concat(parts, ignore_index=True)


def _part(bucket: int, docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, text: bytes) -> pd.DataFrame:
    row = (bucket if bucket >= 0 else -1 - int(docs[0]) % 4096 if len(docs) else -1, _pack(np.diff(docs, prepend=0)), _pack(starts.astype(np.int32)))
    return pd.DataFrame([(*row, _pack(sizes.astype(np.int32)), text)], columns=["bucket", "docs", "starts", "sizes", "text"])


def _maybe_repeated(hashes: np.ndarray) -> np.ndarray:
    """Where a hash may occur twice: all places whose slot in a table is taken by another place, too."""
    slot, place = (hashes >> np.uint64(40)).astype(np.int32), np.arange(len(hashes), dtype=np.int32)
    last = np.zeros(1 << 24, np.int32)
    last[slot] = place
    crowded = np.zeros(1 << 24, bool)
    crowded[slot[last[slot] != place]] = True
    return np.flatnonzero(crowded[slot])


def _slabs(size: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of stretches with about ``most`` bytes together."""
    ends = np.cumsum(size)
    cuts = np.flatnonzero(np.diff(ends // most, prepend=0, append=-1))
    first = 0
    for cut in (cuts + 1).tolist():
        last = min(cut, len(size))
        if last > first:
            yield first, last
        first = last


def _smallest_hashes(data: np.ndarray, size: np.ndarray, width: int, most: int) -> np.ndarray:
    """The hash that named the bucket of each stretch; ``data`` holds the stretches one after the other."""
    at, out = np.cumsum(size) - size, []
    for a, b in _slabs(size, most):
        hashes = np.append(window_hashes(data[at[a] : at[b - 1] + size[b - 1]], SEED), np.zeros(SEED, np.uint64))
        start = at[a:b] - at[a]
        out.append(np.minimum.reduceat(hashes, np.stack([start, start + width - SEED + 1], axis=1).ravel())[::2])
    return np.concatenate(out)


def _covered(part: pd.DataFrame, width: int, familiar: bytes = b"", most: int = 1_000_000) -> pd.DataFrame:
    """Spans of one bucket's windows that an earlier document holds.

    Hashes and suffixes are worked on for about ``most`` bytes at a time. Besides, a bucket takes its text and one hash a byte.
    """
    docs = np.concatenate([np.cumsum(d) for d in _unpack(part["docs"], np.int64)])
    begin, size = (np.concatenate(_unpack(part[c], np.int32)).astype(np.int64) for c in ("starts", "sizes"))
    if part["bucket"].iloc[0] < 0:
        return pd.DataFrame({"id": docs, "start": begin, "end": begin + size})
    none = pd.DataFrame({"id": [], "start": [], "end": []})
    unpacker = zstandard.ZstdDecompressor(dict_data=_dictionary(familiar))
    data = np.frombuffer(b"".join(map(unpacker.decompress, part["text"])), np.uint8)
    # Stretches whose smallest hash no other document has can't share a window.
    key = _smallest_hashes(data, size, width, most)
    order = np.argsort(key, kind="stable")
    head = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]) != 0)
    shared = np.minimum.reduceat(docs[order], head) < np.maximum.reduceat(docs[order], head)
    keep = np.zeros(len(order), bool)
    keep[order] = np.repeat(shared, np.diff(head, append=len(order)))
    if not keep.any():
        return none
    data = data[np.repeat(keep, size)]
    docs, begin, size = docs[keep], begin[keep], size[keep]
    at, windows = np.cumsum(size) - size, size - width + 1
    hashes = np.empty(int(windows.sum()), np.uint64)
    ends = np.cumsum(windows)
    for a, b in _slabs(size, most):
        starts = _ranges(at[a:b] - at[a], windows[a:b])
        hashes[ends[a] - windows[a] : ends[b - 1]] = _stretches(data[at[a] : at[b - 1] + size[b - 1]], starts, starts + width)
    repeated = _maybe_repeated(hashes)
    if not len(repeated):
        return none
    # Equal windows have equal hashes, so they are in the same lot.
    lots = -(-len(repeated) // most)
    lot = (hashes[repeated] % np.uint64(lots)).astype(np.int32)
    del hashes
    gone = []
    for k in range(lots):
        window = repeated[lot == k]
        owner = np.searchsorted(ends, window, "right")
        place = window - (ends - windows)[owner]
        doc = docs[owner]
        order, new = sort_suffixes(data, at[owner] + place, width)
        head = np.flatnonzero(new)
        low = np.repeat(np.minimum.reduceat(doc[order], head), np.diff(head, append=len(order)))
        gone.append(window[order[doc[order] > low]])
    window = np.sort(np.concatenate(gone))
    owner = np.searchsorted(ends, window, "right")
    doc, place = docs[owner], begin[owner] + window - (ends - windows)[owner]
    cut = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
    return pd.DataFrame({"id": doc[cut], "start": place[cut], "end": place[np.append(cut[1:], len(place)) - 1] + width if len(cut) else []})


def repeated_spans(docs: DataFrame, width: int = 50) -> DataFrame:
    """(id, start, end) in bytes of strings that a document with a smaller id holds, too; spans may overlap."""
    buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("id"), "text")
    familiar = _familiar(docs)
    parts = keyed.mapInPandas(lambda frames: _split(frames, width, buckets, familiar), PARTS)
    return parts.groupBy("bucket").applyInPandas(lambda part: _covered(part, width, familiar), SPANS)


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the bytes that an earlier document's strings cover.

    A byte goes if a ``width``-byte string over it also starts in a document with a smaller
    doc_id. Returns doc_id, kept (binary: the rest), n_bytes, n_removed and n_spans, the
    number of removed runs. A null text is empty and a null doc_id comes last. Repeated rows
    stay repeated; rows that share a doc_id count as one document, in which a place that goes
    from one text goes from all.
    """
    spans = repeated_spans(docs, width).groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    # As strings, ids keep all their digits beside a null in pandas.
    keyed = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("id"), "text")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [_without(t, s, e) for t, s, e in zip(frame["text"], frame["starts"], frame["ends"], strict=True)]
            out = pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])
            out.insert(0, "doc_id", frame["doc_id"].array)
            yield out

    joined = keyed.join(spans, "id", "left").select("doc_id", "text", "starts", "ends")
    whole = joined.mapInPandas(cut, "doc_id string, kept binary, n_bytes long, n_removed long, n_spans long")
    return whole.withColumn("doc_id", F.col("doc_id").cast("long"))


def _without(text: str | None, starts: np.ndarray | None, ends: np.ndarray | None) -> tuple[bytes, int, int, int]:
    raw = (text or "").encode("utf-8", "surrogatepass")
    if starts is None:
        return raw, len(raw), 0, 0
    steps = np.zeros(len(raw) + 1, np.int64)
    np.add.at(steps, np.minimum(starts, len(raw)), 1)
    np.add.at(steps, np.minimum(ends, len(raw)), -1)
    gone = np.cumsum(steps[:-1]) > 0
    runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return np.frombuffer(raw, np.uint8)[~gone].tobytes(), len(raw), int(gone.sum()), runs


