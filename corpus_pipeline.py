"""Prepare training text: drop poor documents, repeated lines, near copies and benchmark leaks, then mix.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``, where ``docs`` are the
documents that the step before it kept and ``sf_dir`` is the folder of tables, which also holds the
labels and the benchmark. All steps but the last return the columns of ``docs``; the last adds how
many words of each document the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.common import table, written
from sensorwatch.llm.decontamination import contaminated
from sensorwatch.llm.lines import without_repeated_lines
from sensorwatch.llm.mixing import mix_sources
from sensorwatch.llm.near_duplicates import near_duplicates
from sensorwatch.llm.quality import quality_scores, train_quality


def _named(docs: DataFrame) -> DataFrame:
    """Each row as ``row``, next to ``document``, a hash of its id and text. Inside ``row`` no column of
    the documents can clash with another."""
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("document"))


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a classifier, fitted on the labelled ones, takes for good text."""
    machine = train_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), F.lit(True))
    return quality_scores(docs, machine).where("score >= 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one; documents that had nothing else go."""
    cleaned = without_repeated_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.trim("text") == "")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Id and text together name a document, so different texts under one id are judged apart.
    """
    named = _named(docs)
    groups = near_duplicates(named.select(F.col("document").alias("doc_id"), "row.text"))
    kept = groups.where("kept").select(F.col("doc_id").alias("document")).distinct()
    return named.join(kept, "document", "left_semi").dropDuplicates(["document"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold half or more of a benchmark item."""
    named = _named(docs)
    leaks = contaminated(named.select(F.col("document").alias("doc_id"), "row.text"), table(spark, sf_dir, "benchmark"))
    return named.join(leaks.select(F.col("doc_id").alias("document")).distinct(), "document", "left_anti").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words the mix takes of each document, at the target weights of the sources."""
    return mix_sources(docs).drop("text_key")


STAGES = [
    ("quality", drop_poor_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes its result for the next to read."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
