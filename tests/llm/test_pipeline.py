"""The corpus pipeline's stages on documents made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def _prose(seed: int, n: int = 60) -> str:
    return " ".join(f"w{(seed * 7919 + i * i * 31) % 100_003}" for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Columns of unlucky names, two texts under one id, copies, and rows without id or text."""
    leak = _prose(50)
    rows = [(1, _prose(1)), (1, _prose(2)), (2, _prose(1)), (3, _prose(1) + " more"), (4, _prose(4)), (4, _prose(4)),
            (5, None), (6, ""), (None, _prose(7)), (8, _prose(8, 20) + " " + leak + " " + _prose(9, 20))]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("web")).withColumn("lang", F.lit("en"))
    for name in ("_drop", "_doc", "_key", "text_key", "leaked", "document", "row", "n", "score"):
        table = table.withColumn(name, F.lit(name))
    return table


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, _prose(50))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _ids(df):
    return sorted((r["doc_id"] if r["doc_id"] is not None else -1 for r in df.collect()))


def test_near_copies_leave_one_and_other_texts_stay(spark, docs, folder):
    kept = pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert sum(t is not None and t.startswith(_prose(1)) for t in texts) == 1
    assert _prose(2) in texts and texts.count(_prose(4)) == 1 and _prose(7) in texts
    assert None in texts and "" in texts and len(texts) == 7


def test_benchmark_leaks_go(spark, docs, folder):
    kept = pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _ids(kept) == [-1, 1, 1, 2, 3, 4, 4, 5, 6]


def test_repeated_lines_go(spark, docs, folder):
    kept = pipeline.drop_repeated_lines(spark, docs, folder)
    assert kept.columns == docs.columns
    # Each text is one line here; its copies lose it and go.
    assert _ids(kept) == [-1, 1, 1, 3, 4, 4, 5, 6, 8]


def test_mix_takes_every_kept_document(spark, docs, folder):
    mixed = pipeline.mix_to_weights(spark, docs, folder)
    size = mixed.agg(F.sum("size"), F.sum("taken")).first()
    assert mixed.count() == docs.count() and size[1] == round(1.5 * size[0])
