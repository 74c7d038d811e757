"""Corpus jobs over stored tables: each reads its whole table and returns the full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.decontaminate import find_leaks
from gridcast.llm.extract import extract_pages
from gridcast.llm.lines import without_shared_lines
from gridcast.llm.neardup import near_duplicates
from gridcast.llm.pii import KINDS, personal_data, span_digest
from gridcast.llm.quality import judge_quality
from gridcast.llm.repeats import remove_repeats
from gridcast.llm.scoring import score_documents
from gridcast.llm.segment import Vocabulary, encode_samples
from gridcast.llm.urlrules import judge_urls

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_words_left"
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, data_dir, "pages"), rules)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle=3, radius=2)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data(table(spark, data_dir, "documents"))
    base = {k: F.col(k) for k in KINDS}
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(span_digest(base), 256).alias("base_sha256"),
        span_digest(base | {"context": F.col("context")}).alias("spans"),
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item or an edited copy of it, with the alignment score."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_pages(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three distinct sampled segmentations of every document, and whether each decodes to its text."""
    return encode_samples(table(spark, data_dir, "documents"), Vocabulary.load(), k=3, verify=True)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one holds."""
    kept = remove_repeats(table(spark, data_dir, "documents"), width=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of every document, learnt from six sevenths of them."""
    return score_documents(table(spark, data_dir, "documents"))


def document_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without long lines that five or more documents share."""
    kept = without_shared_lines(table(spark, data_dir, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
