"""Scores documents with a word-frequency model and the bit-mixing text model.

Counts cover all training documents. Words travel as hashes: every group of documents
sends its distinct words, with the documents that hold them, to the buckets that own the
hashes; there the corpus counts meet, and sums per document come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.hashing import ASCII_SPACE, groups, mix, word_hashes
from gridcast.llm.mixing import LESSONS, SIZE, Mixer, count_bits, count_bytes, learn, prefix_code, without_one
from gridcast.session import work_dir

CHUNK = 1 << 16
END = np.uint64(0x0E0D)
SENT = "bucket int, group long, n_docs int, words binary, trained binary, word binary, doc binary, times binary, facts binary"
SUMS = "group long, sums binary, facts binary"
FACTS = ["doc_id", "is_null", "held_out", "n_tokens", "score"]


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _read(blob: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(blob), kind)


def _lowered(texts: pd.Series) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]


def _add_up(train: DataFrame, count: Callable[[Iterator[list[bytes]]], np.ndarray], size: int, kind: type) -> np.ndarray:
    """The ``size`` numbers that ``count`` makes of the lower-cased texts of each task, added up over all tasks."""

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[list[bytes]]:
        for frame in frames:
            own = _lowered(frame["text"])
            for a, b in groups(own, 1_000_000):
                yield own[a:b]

    def own(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = count(parts(frames)).astype(kind, copy=False)
        for i in range(0, size, CHUNK):
            if seen[i : i + CHUNK].any():
                yield pd.DataFrame({"chunk": [i // CHUNK], "counts": [_pack(seen[i : i + CHUNK])]})

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for frame in frames:
            for chunk, counts in zip(frame["chunk"], frame["counts"], strict=True):
                total[chunk] = total.get(chunk, 0) + _read(counts, kind).astype(np.float64)
        yield pd.DataFrame({"chunk": list(total), "counts": [_pack(c) for c in total.values()]})

    row = "chunk int, counts binary"
    summed = train.select("text").mapInPandas(own, row).repartition("chunk").mapInPandas(add, row).toPandas()
    out = np.zeros(size)
    for chunk, blob in zip(summed["chunk"], summed["counts"], strict=True):
        out[chunk * CHUNK : (chunk + 1) * CHUNK] = _read(blob, np.float64)
    return out


def fit_mixer(train: DataFrame) -> Mixer:
    """The text model, learnt from all texts in ``train``: the byte code, the bit counts, and how to mix them.

    Every task learns mixing weights along its own texts, and their means count by the bits behind them.
    The tables have a fixed size, which bounds what is sent to the tasks.
    """
    code = prefix_code(_add_up(train, count_bytes, 256, np.float64))
    counts = _add_up(train, lambda texts: count_bits(texts, code), 2 * SIZE, np.uint32).reshape(-1, 2)
    known = train.sparkSession.sparkContext.broadcast(without_one(counts))
    lessons = _add_up(train, lambda texts: learn(texts, code, known.value), LESSONS, np.float64)
    known.destroy()
    return Mixer(counts, code, lessons)


def _send(frames: Iterator[pd.DataFrame], mixer: Mixer, buckets: int) -> Iterator[pd.DataFrame]:
    """Scores each group of documents and deals its words out to the buckets."""
    number = TaskContext.get().partitionId() << 32
    for frame in frames:
        texts = _lowered(frame["text"])
        for a, b in groups(texts):
            part, own = frame[a:b], texts[a:b]
            hashes, count = word_hashes(own, ASCII_SPACE)
            doc = np.concatenate([np.repeat(np.arange(len(own)), count), np.arange(len(own))])
            hashes = np.concatenate([hashes, np.full(len(own), END)])
            held = part["held_out"].to_numpy(bool)
            ids = part["doc_id"]
            facts = np.stack([ids.to_numpy(np.int64).view(np.float64), part["no_id"].to_numpy(bool), held, count + 1, mixer.log10_probabilities(own)])
            words, word = np.unique(hashes, return_inverse=True)
            trained = np.bincount(word, ~held[doc], len(words)).astype(np.int64)
            pair, times = np.unique(word * len(own) + doc, return_counts=True)
            word, doc = pair // len(own), pair % len(own)
            bucket = (mix(words) % np.uint64(buckets)).astype(np.int64)
            rows = []
            by_word, by_pair = np.argsort(bucket, kind="stable"), np.argsort(bucket[word], kind="stable")
            cuts = np.searchsorted(bucket[by_word], np.arange(buckets + 1))
            pair_cuts = np.searchsorted(bucket[word[by_pair]], np.arange(buckets + 1))
            for k in range(buckets):
                w, p = by_word[cuts[k] : cuts[k + 1]], by_pair[pair_cuts[k] : pair_cuts[k + 1]]
                if len(w) or k == 0:
                    place = np.searchsorted(w, word[p])
                    packed = [_pack(x) for x in (words[w], trained[w], np.diff(place, prepend=0).astype(np.int32), doc[p].astype(np.int32), times[p].astype(np.int32))]
                    rows.append((k, number, len(own), *packed, _pack(facts) if k == 0 else None))
            number += 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SENT.split(", ")])


def _meet(part: pd.DataFrame) -> pd.DataFrame:
    """Corpus counts of one bucket's words, summed up for each document; group -1 has the bucket's totals."""
    words = [_read(b, np.uint64) for b in part["words"]]
    trained = np.concatenate([_read(b, np.int64) for b in part["trained"]])
    _, word = np.unique(np.concatenate(words), return_inverse=True)
    total = np.bincount(word, trained)
    seen, ends = total[word], np.cumsum([len(w) for w in words])
    out = [(-1, _pack(np.array([total.sum(), np.count_nonzero(total)], np.float64)), None)]
    for row, end, own in zip(part.itertuples(), ends, words, strict=True):
        c = seen[end - len(own) : end][np.cumsum(_read(row.word, np.int32))]
        doc, times = _read(row.doc, np.int32), _read(row.times, np.int32)
        sums = np.stack([np.bincount(doc, times * np.log10(c + 1), row.n_docs), np.bincount(doc, times * (c > 0), row.n_docs)])
        out.append((row.group, _pack(sums), row.facts))
    return pd.DataFrame(out, columns=["group", "sums", "facts"])


def _collect(part: pd.DataFrame) -> pd.DataFrame:
    sums = sum(_read(b, np.float64) for b in part["sums"])
    if part["group"].iloc[0] < 0:
        rows = {"doc_id": [None], "held_out": [None], "n_tokens": [int(sums[0])], "n_known": [int(sums[1])], "logs": [0.0], "score": [None]}
        return pd.DataFrame(rows).astype({"doc_id": "Int64", "held_out": "boolean", "score": "float64"})
    facts = _read(next(f for f in part["facts"] if f is not None), np.float64).reshape(len(FACTS), -1)
    ids = pd.array(facts[0].view(np.int64), "Int64")
    ids[facts[1] > 0] = pd.NA
    return pd.DataFrame(
        {"doc_id": ids, "held_out": facts[2] > 0, "n_tokens": facts[3].astype(np.int64), "n_known": sums.reshape(2, -1)[1].astype(np.int64), "logs": sums.reshape(2, -1)[0], "score": facts[4]}
    )


def score_documents(docs: DataFrame, folds: int = 7, held: int = 2) -> DataFrame:
    """Log10 probabilities of every row of ``docs`` (doc_id, text) under both models.

    Documents whose crc32 of the doc_id as text leaves ``held`` when divided by ``folds`` are held
    out; all others train. Texts are lower-cased in A-Z. Returns doc_id, held_out, n_tokens (words
    and an end), n_known (tokens seen in training), train_tokens, base_score (add-one word
    frequencies) and score (the mixing model, over bytes and an end). Null texts count as empty
    and a null doc_id trains. Repeated rows all count and stay repeated.
    """
    work_dir(docs.sparkSession)
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held, F.lit(False))
    marked = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("no_id"), "text", fold.alias("held_out"))
    mixer = docs.sparkSession.sparkContext.broadcast(fit_mixer(marked.where("not held_out")))
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = marked.mapInPandas(lambda frames: _send(frames, mixer.value, buckets), SENT)
    sums = sent.groupBy("bucket").applyInPandas(_meet, SUMS)
    kind = "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double"
    scored = sums.groupBy("group").applyInPandas(_collect, kind).checkpoint()
    totals = scored.where("held_out is null").first()
    tokens, distinct = (totals.n_tokens, totals.n_known) if totals else (0, 0)
    return scored.where("held_out is not null").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        "score",
    )
