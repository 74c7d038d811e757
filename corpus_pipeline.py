"""Prepares a document table for training, stage by stage.

Each stage takes the rows that the stage before has left, and all but the last return the
columns of ``documents``. The last returns piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.decontaminate import find_leaks
from gridcast.llm.neardup import one_of_each_group
from gridcast.llm.pii import redact
from gridcast.llm.quality import keep_good
from gridcast.llm.queries import table
from gridcast.llm.segment import Vocabulary, encode_samples
from gridcast.session import fresh_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, and lines that their host repeats everywhere."""
    return keep_good(docs).withColumn("n_chars", F.length("text").cast("long"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return one_of_each_group(docs, shingle=3, radius=2)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = find_leaks(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Samples distinct segmentations of every text."""
    return encode_samples(docs, Vocabulary.load(), k=3)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_of_benchmark),
    ("personal data", without_personal_data),
    ("segmentation", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each stored in the shared work folder before the next reads it."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
