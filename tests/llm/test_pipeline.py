"""The corpus pipeline from end to end over a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from gridcast.llm import segment

from .test_operators import sentence

#: A table may carry columns that share names with those the operators work with.
SCHEMA = "doc_id long, text string, source string, text_key string, n_chars long"


def test_the_pipeline_drops_bad_copied_and_leaked_documents_and_keeps_clean_ones(spark, tmp_path, monkeypatch):
    rng = random.Random(21)
    pieces = [(p, i + 256, -1.0 - i / 9) for i, p in enumerate(["▁", "b", "a", "ba", "▁ba", "ti"])]
    monkeypatch.setattr(segment.Vocabulary, "load", lambda: segment.Vocabulary(pieces, list(range(256)), 300))
    clean = [sentence(rng, 120) for _ in range(12)]
    item = sentence(rng, 40)
    # The mail address is made up for the test.
    made = [*clean, clean[3], f"{sentence(rng, 60)} {item} {sentence(rng, 20)}", f"{sentence(rng, 80)} write to jo@example.org", "short", None, ""]
    rows = [(2**60 + i, t, "s", "k", len(t or "")) for i, t in enumerate(made)] + [(None, sentence(rng, 90), None, None, None)]
    spark.createDataFrame([*rows, rows[2]], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
    kept = {r.doc_id: r for r in docs.collect()}
    assert sorted(kept, key=lambda i: i or 0) == [None, *range(2**60, 2**60 + 12), 2**60 + 14]
    assert "[EMAIL]" in kept[2**60 + 14].text and kept[2**60 + 1].text == clean[1] and kept[2**60 + 1].text_key == "k"
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in encoded.select("doc_id").distinct().collect()} == set(kept)


def test_the_pipeline_takes_an_empty_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(segment.Vocabulary, "load", lambda: segment.Vocabulary([("▁", 256, -1.0)], list(range(256)), 300))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
