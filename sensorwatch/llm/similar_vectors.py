"""Vectors of high cosine similarity, through learned binary codes and multi-index hash tables.

Iterative quantisation learns rotations whose signs give balanced binary codes. Codes are cut into
short substrings, one hash table each; vectors that agree on a substring are compared by their
original values. The number of tables is set so that pairs exactly at the threshold are found with
the wanted recall, measured on vectors placed at that similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.common import group_bounds, table, whole_groups, written
from sensorwatch.llm.components import components

FIT_ROWS = 20_000     # distinct vectors that the rotations are learned from
BUCKET_ROWS = 256     # vectors a bucket holds on average
BLOCK = 1024          # vectors of a larger bucket compared in one block
RECALL = 0.998


def learn_rotation(unit: np.ndarray, rng: np.random.Generator, rounds: int = 40) -> np.ndarray:
    """An orthogonal rotation bringing centred vectors close to the corners of a cube."""
    size = unit.shape[1]
    rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
    for _ in range(rounds):
        turned = unit @ rotation
        left, _, right = np.linalg.svd(np.where(turned >= 0, 1.0, -1.0).T @ unit)
        rotation = (left @ right).T
    return rotation


def learn_tables(sample: np.ndarray, n: int, cosine: float, recall: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Centre, projection (one column per bit) and substring length for ``n`` vectors."""
    rng = np.random.default_rng(5)
    bits = max(8, int(np.ceil(np.log2(max(n, 1) / BUCKET_ROWS))))
    centre = sample.mean(axis=0)
    noise = rng.standard_normal(sample.shape)
    noise -= (noise * sample).sum(axis=1, keepdims=True) * sample
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-300)
    near = cosine * sample + np.sqrt(1 - cosine**2) * noise
    columns: list[np.ndarray] = []
    spare = np.zeros((sample.shape[1], 0))
    missed = np.ones(len(sample), dtype=bool)
    while missed.mean() > 1 - recall:
        while spare.shape[1] < bits:
            spare = np.hstack([spare, learn_rotation(sample - centre, rng)])
        taken, spare = spare[:, :bits], spare[:, bits:]
        columns.append(taken)
        missed &= (((sample - centre) @ taken >= 0) != ((near - centre) @ taken >= 0)).any(axis=1)
    return centre, np.hstack(columns), bits


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``unit``, the vector at length one as float64 bytes; null where it has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for value in batch.column("embedding"):
                array = np.array(value.as_py() or [], dtype=np.float64)
                top = np.abs(array).max(initial=0.0)
                if not np.isfinite(top) or top == 0 or np.isnan(array).any():
                    units.append(None)
                    continue
                array = array / top
                units.append((array / np.linalg.norm(array)).tobytes())
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "unit": pa.array(units, pa.binary())})

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")) \
        .mapInArrow(run, "vec_id long, unit binary")


def _stack(column: pa.ChunkedArray | pa.Array, dtype, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(-1, width)


def _hashed(classes: DataFrame, centre: np.ndarray, projection: np.ndarray, bits: int) -> DataFrame:
    """One row per vector and table: ``place``, ``code``, and all codes of the vector."""
    tables = projection.shape[1] // bits
    powers = 1 << np.arange(bits, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _stack(batch.column("unit"), np.float64, len(centre))
            codes = (((unit - centre) @ projection >= 0).reshape(-1, tables, bits) @ powers).astype(np.int64)
            every = pa.array([row.tobytes() for row in codes], pa.binary())
            for t in range(tables):
                yield pa.record_batch({
                    "place": pa.array(np.full(len(codes), t, np.int32)), "code": pa.array(codes[:, t].copy()),
                    "id": batch.column("id"), "copies": batch.column("copies"), "unit": batch.column("unit"), "codes": every})

    return classes.mapInArrow(run, "place int, code long, id long, copies long, unit binary, codes binary")


def _linked_in_blocks(blocks: DataFrame, size: int, tables: int, cosine: float) -> DataFrame:
    """Compare the vectors of each block; ``id``, found partners ``n`` and ``least``, a link to the
    smallest vector of its linked group there. A pair counts in the first table that holds it."""
    keys = ["place", "code", "i", "j"]

    def run(group: pa.Table) -> Iterator[pa.RecordBatch]:
        bounds = group_bounds(*(group.column(k).to_numpy() for k in keys))
        place, i, j = (group.column(k).to_numpy() for k in ("place", "i", "j"))
        ids, copies, own = (group.column(k).to_numpy() for k in ("id", "copies", "own"))
        unit = _stack(group.column("unit"), np.float64, size)
        codes = _stack(group.column("codes"), np.int64, tables)
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            at = slice(lo, hi)
            linked = unit[at] @ unit[at].T >= cosine
            np.fill_diagonal(linked, False)
            if i[lo] != j[lo]:
                linked &= own[at][:, None] != own[at][None, :]
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            part, label = codes[at], np.arange(hi - lo)
            new = np.ones(len(a), dtype=bool)
            for t in range(place[lo]):
                new &= part[a, t] != part[b, t]
            found = np.bincount(a[new], weights=copies[at][b[new]], minlength=hi - lo).astype(np.int64)
            label = np.argsort(np.argsort(ids[at]))
            while True:
                lower = label.copy()
                np.minimum.at(lower, a, label[b])
                if (lower == label).all():
                    break
                label = lower
            touched = np.unique(a)
            yield pa.record_batch({"id": pa.array(ids[at][touched]), "n": pa.array(found[touched]),
                                   "least": pa.array(np.sort(ids[at])[label[touched]])})

    return (blocks.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(whole_groups(keys, run, rows=2048), "id long, n long, least long"))


def _described(usable: DataFrame, size: int, cosine: float, recall: float) -> DataFrame:
    """Links and component of each distinct vector among vectors of one length: ``of``, ``n_links``, ``component_id``."""
    classes = written(usable.distinct().groupBy("unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    n = classes.count()
    if n > BUCKET_ROWS:
        sample = classes.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).select("unit").toArrow()
        centre, projection, bits = learn_tables(_stack(sample.column("unit"), np.float64, size), n, cosine, recall)
    else:     # one bucket holds them all
        centre, projection, bits = np.zeros(size), np.zeros((size, 1)), 1

    hashed = written(_hashed(classes, centre, projection, bits), "codes")
    crowded = hashed.groupBy("place", "code").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1))).cast("int")
    blocks = hashed.join(crowded, ["place", "code"], "left").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))).select(
        "place", "code", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        "own", "id", "copies", "unit", "codes")
    found = written(_linked_in_blocks(blocks, size, projection.shape[1] // bits, cosine), "found")
    partners = found.groupBy("id").agg(F.sum("n").alias("n"))
    named = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    return classes.join(partners, "id", "left").join(named, F.col("id") == F.col("node"), "left").select(
        F.col("unit").alias("of"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))


def similar_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = RECALL) -> DataFrame:
    """Per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Two vectors are linked when their cosine is at least ``cosine``. Vectors that are null, empty or
    zero, or hold null or non-finite components link with nothing, and so do rows without an id.
    Vectors of different length have no cosine, so each length is searched by itself. Repeated rows
    count once as partners. Equal vectors are compared once, with their number. An empty table gives
    an empty result.
    """
    units = written(unit_vectors(vectors), "units")
    usable = units.where("unit is not null and vec_id is not null")
    lengths = sorted(row.bytes for row in usable.select(F.octet_length("unit").alias("bytes")).distinct().collect())
    if not lengths:
        return units.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    described = reduce(DataFrame.union, [
        _described(usable.where(F.octet_length("unit") == n), n // 8, cosine, recall) for n in lengths])
    matched = units.join(described, (F.col("unit") == F.col("of")) & F.col("vec_id").isNotNull(), "left")
    component = F.coalesce("component_id", "vec_id")
    return matched.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                          component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings grouped by links of cosine 0.9 or more."""
    return similar_vectors(table(spark, tables_dir, "embeddings"))
