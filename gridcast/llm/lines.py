"""Removes long lines that many documents share, and keeps each in one document only.

Line hashes are dealt out in ranges and sorted by hash, document and place, so the documents
that share a line stand in succession and the first of them keeps it. A very common line fills
several ranges. The few lines that a border cuts are settled by a small table of their parts.
The result is a compressed bitmap of kept lines for each document that loses any; no text moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import fresh_dir

BLANK = " \t\n\x0b\f\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["key_a", "key_b"]


def text_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, text_key, place, key_a, key_b) of each line with ``min_chars`` code points between its outer blanks."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(BLANK))).where(F.length("line") >= min_chars)
    # lower() treats ASCII letters alone in lines that hold nothing else, and is much faster there.
    plain = F.octet_length("line") == F.length("line")
    line = F.when(plain, F.lower("line")).otherwise(F.translate("line", CAPITALS, SMALL))
    return lines.withColumn("line", line).select(
        "doc_id", "text_key", "place", F.xxhash64("line").alias("key_a"), F.xxhash64(F.lit(1), "line").alias("key_b")
    )


def _seen(lines: DataFrame) -> DataFrame:
    """Stored ``lines`` with their range ``part``, ``nth`` (which document of their key there) and ``n_docs`` (how many)."""
    spark = lines.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    latest = F.desc_nulls_last("doc_id")
    ranged = lines.repartitionByRange(parts, *KEY, latest).withColumn("part", F.spark_partition_id())
    group = Window.partitionBy("part", *KEY)
    ranged = ranged.withColumn("nth", F.dense_rank().over(group.orderBy(latest)))
    path = fresh_dir(spark, "lines")
    ranged.withColumn("n_docs", F.max("nth").over(group)).write.parquet(path)
    return spark.read.parquet(path)


def dropped_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """(doc_id, text_key, place) of each line that goes."""
    seen = _seen(long_lines(docs, min_chars))
    # A key in several ranges is the first or last one of each, so there are at most two per range.
    key = F.struct(*KEY)
    ends = seen.groupBy("part").agg(F.array(F.min(key), F.max(key)).alias("ends")).select("part", F.explode("ends").alias("end"))
    ends = ends.select("part", "end.*").distinct()
    cut = seen.where("nth = 1").join(F.broadcast(ends), ["part", *KEY]).select("part", "n_docs", *KEY).distinct()
    cut = cut.groupBy(*KEY).agg(F.sum("n_docs").alias("all_docs"), F.min("part").alias("first_part"))
    judged = seen.join(F.broadcast(cut), KEY, "left")
    many = F.coalesce("all_docs", "n_docs") >= min_docs
    later = (F.col("nth") > 1) | (F.col("part") > F.coalesce("first_part", "part"))
    return judged.where(many & later).select("doc_id", "text_key", "place")


def line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """(doc_id, text_key, n_dropped, dropped) for every document of ``docs`` (doc_id, text) that loses lines.

    Lines are compared without outer white space and with A-Z in lower case. One of at least
    ``min_chars`` code points that stands in at least ``min_docs`` documents stays only in the
    document with the largest doc_id, there as often as it occurs. ``dropped`` is the keep bitmap
    in run-length form: (start, length) of each stretch of dropped lines, in order.

    Null, empty and blank texts lose nothing. Rows that share a doc_id count as one document; each
    text among them, named by ``text_key``, has its own bitmap, and equal rows share one. Rows
    without a doc_id count as one document that comes after all others. Other columns are ignored.
    """
    gone = dropped_lines(docs, min_chars, min_docs).distinct()
    # Successive places share the difference between place and rank.
    order = Window.partitionBy("doc_id", "text_key").orderBy("place")
    runs = gone.withColumn("run", F.col("place") - F.row_number().over(order)).groupBy("doc_id", "text_key", "run")
    runs = runs.agg(F.min("place").alias("start"), F.count("*").cast("int").alias("length"))
    return runs.groupBy("doc_id", "text_key").agg(
        F.sum("length").cast("long").alias("n_dropped"), F.array_sort(F.collect_list(F.struct("start", "length"))).alias("dropped")
    )


def keep_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines that a bitmap of ``line_bitmaps`` drops; a null bitmap drops none."""

    def between(lines: Column) -> Column:
        ends = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda r: r["start"] + r["length"]))
        starts = F.concat(dropped["start"], F.array(F.size(lines)))
        return F.flatten(F.zip_with(ends, starts, lambda a, b: F.slice(lines, a + 1, b - a)))

    # The one-element array names the split text, so that it is split once and not for each stretch.
    kept = F.transform(F.array(text_lines(text)), between)[0]
    return F.when(dropped.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(kept, "\n"))


def without_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept) for every row of ``docs``: its text without the lines that ``line_bitmaps`` drops."""
    maps = line_bitmaps(docs, min_chars, min_docs).withColumnsRenamed({"doc_id": "id", "text_key": "key"})
    texts = docs.select("doc_id", "text")
    joined = texts.join(maps, texts["doc_id"].eqNullSafe(maps["id"]) & (F.xxhash64("text") == maps["key"]), "left")
    return joined.select(
        "doc_id",
        F.size(text_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        keep_lines(F.col("text"), F.col("dropped")).alias("kept"),
    )
