"""Text quality by a factorisation machine over hashed words and the structure of the text.

Features are a text's hashed words, weighted by their share, and statistics of its layout, each cut
into ranges of the training sample. Every pair of features interacts through short learned vectors;
the sum-of-squares identity gives all pairs together in time linear in the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.common import id_fold, table
from sensorwatch.llm.words import Words, flat_bytes, shingles, slices, split_words

BUCKETS = 1 << 14
RANGES = 10          # ranges each structure statistic is cut into
FACTORS = 6
FIT_ROWS = 10_000    # labelled texts that the model is fitted on at most

_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[65:91] = _LETTER[128:] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True


def structure(words: Words, texts: pa.Array) -> np.ndarray:
    """Statistics of each text's layout, one row per text; all are 0 for a text without words."""
    n, counts = words.n_rows, np.maximum(words.counts, 1)
    row = words.row

    def share(mask: np.ndarray) -> np.ndarray:
        """Share of a text's words for which ``mask`` holds."""
        return np.bincount(row, weights=mask, minlength=n) / counts

    def per_byte(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[words.start + words.length] - sums[words.start]

    letters, uppers = per_byte(_LETTER[words.data]), per_byte(_UPPER[words.data])
    last = words.data[words.start + words.length - 1] if len(row) else words.data[:0]
    before = words.data[words.start + np.maximum(words.length - 2, 0)] if len(row) else last
    line_feeds = np.bincount(np.repeat(np.arange(n), np.diff(flat_bytes(texts)[0])), weights=words.data == 10, minlength=n)
    runs = np.bincount(shingles(words, 3)[0], minlength=n)
    return np.stack([
        np.log1p(words.counts),
        np.bincount(row, weights=words.length, minlength=n) / counts,
        share(letters == 0),
        share((uppers == letters) & (letters > 1)),
        share((last == before) & ~_LETTER[last] & (words.length > 1)),
        share(per_byte(_DIGIT[words.data]) > 0),
        share(~_LETTER[last]),
        share(letters < words.length - 1),
        runs / np.maximum(words.counts - 2, 1),
        line_feeds / counts,
    ], axis=1) * (words.counts > 0)[:, None]


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed words of each text as (text, bucket, weight), sorted by text."""
    key = words.row.astype(np.int64) * BUCKETS + (words.hash % np.uint64(BUCKETS)).astype(np.int64)
    key, times = np.unique(key, return_counts=True)
    row = key // BUCKETS
    return row, key % BUCKETS, np.sqrt(times / np.maximum(words.counts, 1)[row])


@dataclass
class Machine:
    """A fitted factorisation machine and the ranges its statistics are cut at."""

    edges: np.ndarray      # (statistics, RANGES - 1)
    bias: float
    weight: np.ndarray     # one per feature
    factor: np.ndarray     # (features, FACTORS)

    def features(self, row: np.ndarray, bucket: np.ndarray, value: np.ndarray, stats: np.ndarray):
        """Word features joined by one range feature per statistic, sorted by text."""
        n, k = stats.shape
        ranges = np.stack([np.searchsorted(self.edges[j], stats[:, j], side="right") for j in range(k)], axis=1)
        index = BUCKETS + np.arange(k) * RANGES + ranges
        rows = np.concatenate([row, np.repeat(np.arange(n), k)])
        order = np.argsort(rows, kind="stable")
        return rows[order], np.concatenate([bucket, index.ravel()])[order], \
            np.concatenate([value, np.full(n * k, 0.3)])[order]

    def margin(self, row: np.ndarray, index: np.ndarray, value: np.ndarray):
        """Log-odds per text, and the factor sums that training needs. Every text has features."""
        starts = np.concatenate([[0], np.flatnonzero(np.diff(row)) + 1])
        scaled = self.factor[index] * value[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = 0.5 * (sums**2 - np.add.reduceat(scaled**2, starts)).sum(axis=1)
        return self.bias + np.add.reduceat(self.weight[index] * value, starts) + pairs, sums


def fit_machine(samples: list[tuple[np.ndarray, np.ndarray]], stats: np.ndarray, labels: np.ndarray,
                epochs: int = 12, rate: float = 0.1) -> Machine:
    """Fit on word features (bucket, weight) per text, statistics, and 0/1 labels."""
    rng = np.random.default_rng(8)
    edges = np.quantile(stats, np.linspace(0, 1, RANGES + 1)[1:-1], axis=0).T
    features = BUCKETS + stats.shape[1] * RANGES
    machine = Machine(edges, 0.0, np.zeros(features), rng.normal(0, 0.02, (features, FACTORS)))
    seen_weight, seen_factor, seen_bias = np.full(features, 1e-6), np.full((features, FACTORS), 1e-6), 1e-6
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 128):
            chosen = order[at:at + 128]
            row = np.repeat(np.arange(len(chosen)), [len(samples[i][0]) for i in chosen])
            row, index, value = machine.features(
                row, np.concatenate([samples[i][0] for i in chosen]), np.concatenate([samples[i][1] for i in chosen]), stats[chosen])
            margin, sums = machine.margin(row, index, value)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen])
            slope = error[row] * value
            step_weight = np.bincount(index, weights=slope, minlength=features) + 1e-4 * machine.weight
            step_factor = np.stack([
                np.bincount(index, weights=slope * (sums[row, f] - machine.factor[index, f] * value), minlength=features)
                for f in range(FACTORS)], axis=1) + 1e-4 * machine.factor
            seen_weight += step_weight**2
            seen_factor += step_factor**2
            seen_bias += error.sum() ** 2
            machine.weight -= rate * step_weight / np.sqrt(seen_weight)
            machine.factor -= 0.3 * rate * step_factor / np.sqrt(seen_factor)
            machine.bias -= rate * error.sum() / np.sqrt(seen_bias)
    return machine


def train_quality(docs: DataFrame, labels: DataFrame, fold: Column, rows: int = FIT_ROWS) -> Machine | None:
    """Fit on labelled texts for which ``fold`` holds, at most ``rows`` of them, drawn by id hash.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; others are left out). Returns None when there
    are no such texts.
    """
    marked = labels.where("quality in (0, 1) and doc_id is not null").where(fold).groupBy("doc_id").agg(F.max("quality").alias("label"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            row, bucket, weight = word_features(words)
            cuts = np.searchsorted(row, np.arange(words.n_rows + 1))
            stats = structure(words, batch.column("text"))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "label": batch.column("label"),
                "bucket": pa.array([bucket[a:b].astype(np.int16).tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                "weight": pa.array([weight[a:b].astype(np.float32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                "stats": pa.array([s.tobytes() for s in stats], pa.binary())})

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if batch.num_rows]
        if not found:
            return
        found = pa.Table.from_batches(found)
        # Views of the received table, in order of the ids, so that the sample is held once.
        order = np.argsort(found.column("doc_id").to_numpy(), kind="stable")
        samples = [(np.frombuffer(b.as_buffer(), np.int16), np.frombuffer(w.as_buffer(), np.float32))
                   for b, w in zip(found.column("bucket"), found.column("weight"))]
        stats = np.stack([np.frombuffer(s, np.float64) for s in found.column("stats").to_pylist()])[order]
        machine = fit_machine([samples[i] for i in order], stats, found.column("label").to_numpy()[order].astype(np.float64))
        yield pa.record_batch({"bias": pa.array([float(machine.bias)]), **{
            name: pa.array([getattr(machine, name).tobytes()], pa.binary()) for name in ("edges", "weight", "factor")}})

    # The sample is bounded and one task fits the model, so that only the model reaches the driver.
    fitted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(chosen, "doc_id").mapInArrow(
        run, "doc_id long, label int, bucket binary, weight binary, stats binary").repartition(1).mapInArrow(
        fit, "bias double, edges binary, weight binary, factor binary").collect()
    if not fitted:
        return None
    edges, weight, factor = (np.frombuffer(fitted[0][name]) for name in ("edges", "weight", "factor"))
    return Machine(edges.reshape(-1, RANGES - 1), fitted[0]["bias"], weight, factor.reshape(len(weight), -1))


def quality_scores(docs: DataFrame, machine: Machine | None) -> DataFrame:
    """Per row of ``docs``: ``row`` (a struct of all its columns) and ``score`` from 0 to 1.

    Null and empty texts are scored like a text without words. Without a model every score is 0.5.
    Extra columns come back untouched inside ``row``, whatever their names.
    """
    framed = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            if machine is None:
                score = np.full(batch.num_rows, 0.5)
            else:
                words = split_words(batch.column("text"))
                margin, _ = machine.margin(*machine.features(*word_features(words), structure(words, batch.column("text"))))
                score = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
            yield pa.record_batch({"row": batch.column("row"), "score": pa.array(score)})

    schema = framed.select("row").schema.add("score", "double")
    return framed.mapInArrow(run, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; labels of a third of the ids are held out from training."""
    docs = table(spark, tables_dir, "documents")
    machine = train_quality(docs, table(spark, tables_dir, "labels"), id_fold(3) != 1)
    return quality_scores(docs.select("doc_id", "text"), machine).select(
        "row.doc_id", "score").select("doc_id", (id_fold(3) == 1).alias("held_out"), "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted"))
