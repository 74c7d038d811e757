"""SimHash near-duplicate groups, found with covering locality-sensitive hashing.

A fingerprint takes the majority of each bit over the hashes of a text's word
shingles. Covering hashing keeps 2^(r+1) - 1 masked copies of every fingerprint. The
masks come from one map of bits to non-zero vectors of r + 1 bits, which guarantees
that any two fingerprints within r bits agree under at least one mask.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.columns import bring_back, set_aside
from gridcast.llm.components import components
from gridcast.session import work_dir

BITS = 64


def simhash(text: str | None, shingle: int) -> int:
    """Majority fingerprint over the hashes of a text's shingles; zero without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-1]]
    last = ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a : b - 1], 42) for a, b in zip(starts, last, strict=False)), np.uint64, len(last))
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fp) for every row of ``docs`` (doc_id, text); fp holds the 64 bits as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64), index=texts.index)

    return docs.select("doc_id", of("text").alias("fp"))


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks such that any ``radius`` differing bits are all outside one of them."""
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    masks = []
    for v in range(1, 2 ** (radius + 1)):
        mask = sum(1 << i for i, m in enumerate(vectors) if (v & m).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints ``fp`` within ``radius`` bits, directly or by steps.

    Fingerprints that share a masked copy with another are candidates. Candidates meet at
    the points up to half the radius around them, so a crowded bucket costs a fixed number
    of rows per fingerprint instead of all its pairs. A point's neighbours are bounded by
    the size of that ball. Works for a radius of 1 or 2.
    """
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2")
    masks = F.array(*[F.struct(F.lit(i).alias("table"), F.lit(m).cast("long").alias("mask")) for i, m in enumerate(covering_masks(radius))])
    tables = prints.select("fp", F.explode(masks).alias("m")).select(
        "fp", F.col("m.table").alias("table"), F.col("m.mask").alias("mask"), F.col("fp").bitwiseAND(F.col("m.mask")).alias("bucket")
    )
    shared = tables.groupBy("table", "bucket").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low <> high")
    met = tables.join(shared.select("table", "bucket"), ["table", "bucket"])
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < BITS - 1 else -(1 << i)).cast("long") for i in range(BITS)])
    free = F.filter(flips, lambda bit: bit.bitwiseAND(F.col("mask")) == 0)
    points = met.select("fp", F.explode(free).alias("bit")).select("fp", F.col("fp").bitwiseXOR(F.col("bit")).alias("point")).distinct()
    if radius == 1:
        near = points.join(prints.select(F.col("fp").alias("point")), "point").where("fp <> point")
        return near.select(F.col("fp").alias("a"), F.col("point").alias("b"))
    balls = points.groupBy("point").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
    return balls.select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Texts whose fingerprints differ in at most ``radius`` bits are linked; component_id is
    the smallest doc_id reachable over links. Null and empty texts have fingerprint zero and
    are linked like any other. Rows repeat where ``docs`` repeats them; a null doc_id never
    names a component unless no other id is there.
    """
    work_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = components(fingerprint_links(prints, radius)).withColumnRenamed("node", "fp")
    named = prints.join(groups, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    ids = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = named.join(ids, "root").select("fp", "component_id")
    return marked.join(classes, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The row of each near-duplicate group with the smallest doc_id, with all its columns.

    Rows are told apart by doc_id and text, so texts that share a doc_id are judged apart. Null, empty and
    blank texts form one group, of which one row stays. Of repeated rows one stays; a null doc_id comes first.
    """
    row = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle, radius)
    first = groups.where("doc_id = component_id").select("doc_id.*").distinct()
    keyed = set_aside(docs, ["doc_id", "text"]).withColumn("text_key", F.xxhash64("text"))
    chosen = keyed.join(first, keyed["doc_id"].eqNullSafe(first["id"]) & (keyed["text_key"] == first["key"]), "left_semi")
    return bring_back(chosen.dropDuplicates(["doc_id", "text_key"]), docs.columns, ["doc_id", "text"], {})
