"""Document quality rules: word and repetition counts, and lines shared across a host's documents.

A line that stands in many of a host's distinct documents is page furniture, however
large the host is. It is removed from every document but its first holder, and a document
with too little left is rejected. Exact copies of a text count as one document, so
a copied article doesn't turn its own lines into furniture.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.columns import bring_back, set_aside

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for a null or empty text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def line_key(line: Column) -> Column:
    """Hash of a line without case and outer blanks, all numbers being alike."""
    return F.xxhash64(F.regexp_replace(F.lower(F.trim(line)), "[0-9]+", "0"))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def frequent_lines(docs: DataFrame, least: int = 20) -> DataFrame:
    """Where the rows of ``docs`` (doc_id, text, text_key, host) hold lines found in more than ``least`` of their host's distinct texts.

    Returns host, doc_id, text_key and ``cut``, the places of these lines. The document
    with the smallest doc_id that holds a line keeps it.
    """
    keys = F.transform(F.split("text", "\n"), lambda x: F.when(F.trim(x) != "", line_key(x)))
    lines = docs.where(F.length("text") > 0).select("host", "doc_id", "text_key", F.posexplode(keys).alias("place", "line")).where("line is not null")
    holders = lines.groupBy("host", "line", "text_key").agg(F.min("doc_id").alias("first_id"))
    counted = holders.groupBy("host", "line").agg(F.count("*").alias("n"), F.min("first_id").alias("first_id"))
    common = counted.where((F.col("n") > least) & F.col("first_id").isNotNull()).drop("n")
    later = lines.join(common, ["host", "line"]).where(~F.col("first_id").eqNullSafe(F.col("doc_id")))
    return later.groupBy("host", "doc_id", "text_key").agg(F.collect_set("place").alias("cut"))


def repeated_words(windows: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    ``windows`` has one hash per window. Sorting (hash, position) brings equal windows
    together; the gaps between their sorted positions give the words they cover.
    """
    at = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def equal_neighbours(at: Column) -> Column:
        pairs = F.zip_with(F.slice(at, 1, F.size(at) - 1), F.slice(at, 2, F.size(at) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        same = F.filter(pairs, lambda p: p["a"]["h"] == p["b"]["h"])
        return F.sort_array(F.array_distinct(F.flatten(F.transform(same, lambda p: F.array(p["a"]["i"], p["b"]["i"])))))

    def words_covered(starts: Column) -> Column:
        gaps = F.zip_with(F.slice(starts, 1, F.size(starts) - 1), F.slice(starts, 2, F.size(starts) - 1), lambda a, b: F.least(b - a, F.lit(3)))
        return F.aggregate(gaps, F.lit(3), lambda total, gap: total + gap)

    covered = bound(bound(at, equal_neighbours), words_covered)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(F.lit(0)).cast("long")


def text_counts(docs: DataFrame) -> DataFrame:
    """Adds the counts that the fixed rules use, and ``base_failed``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_replace(x, SPACE, "") != "")
    pairs = F.when(F.size("words") >= 3, F.sequence(F.lit(1), F.size("words") - 2)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(
        pairs, lambda i: F.xxhash64(F.element_at("words", i), F.element_at("words", i + 1), F.element_at("words", i + 2))
    )
    counts = {
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_words(F.col("windows")),
    }
    # A generator keeps later filters from being pushed below the counts and repeating them.
    row = F.inline(F.array(F.struct(*[c.alias(name) for name, c in counts.items()])))
    counted = docs.withColumn("words", words_of(F.col("text"))).withColumn("windows", windows).select(*docs.columns, row)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def judge_quality(
    docs: DataFrame, least: int = 20, least_words: int = 50, least_left: float = 0.3, carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source), with its counts, cleaned text and verdict.

    Adds ``clean_text`` (the text without its host's frequent lines), ``n_words_left``
    and ``kept``. A document is rejected if it fails the fixed rules, or if the removal
    leaves fewer than ``least_words`` words or less than ``least_left`` of them. A null
    text counts as empty and is rejected; a null source is a host of its own. Repeated
    rows each get their verdict; of the other columns only those in ``carry`` are kept.
    """
    base = docs.select("doc_id", "text", "source", *carry)
    base = base.withColumn("host", F.coalesce("source", F.lit(""))).withColumn("text_key", F.xxhash64("text"))
    cuts = frequent_lines(base, least).withColumnsRenamed({"host": "at", "doc_id": "id", "text_key": "key"})
    counted = text_counts(base)
    on = counted["doc_id"].eqNullSafe(cuts["id"]) & (counted["text_key"] == cuts["key"]) & (counted["host"] == cuts["at"])
    joined = counted.join(cuts, on, "left")
    stay = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("cut", i))
    clean = F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.array_join(stay, "\n"))
    left = F.when(F.col("clean_text") == F.col("text"), F.col("n_words")).otherwise(F.size(words_of(F.col("clean_text"))))
    depleted = (left < least_words) | (left < least_left * F.col("n_words"))
    return (
        joined.withColumn("clean_text", clean)
        .withColumn("n_words_left", F.coalesce(left, F.lit(0)).cast("long"))
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(depleted, F.lit(True)))
        .drop("host", "text_key", "at", "id", "key", "cut")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns, without their hosts' frequent lines."""
    judged = judge_quality(set_aside(docs, ["doc_id", "text", "source"]), carry=("rest",)).where("kept")
    return bring_back(judged, docs.columns, ["doc_id", "source"], {"text": F.col("clean_text")})
