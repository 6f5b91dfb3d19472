"""Whiten vectors: turn them so that their components are uncorrelated and each has variance one.

Entries are first cut to whole steps, so sums and means are exact. The distinct centred vectors become
the rows of a distributed block matrix; its product with its own transpose is the scatter, whose
eigenvectors give the whitening matrix. A second block product projects every row.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.common import table, written

STEPS = 64              # whole steps per unit
SHIFT = 1_000_000
BLOCK_ROWS = 1024
# Entries from here on have no whole number of steps that fits a long.
TOO_LARGE = 2.0 ** 56
# Eigenvalues below this share of the largest are rounding noise of a direction without variance.
NO_VARIANCE = 1e-12


def whole_steps(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries as whole numbers. Null vectors and those that hold null,
    non-finite or too large entries are left out."""
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < TOO_LARGE, F.lit(False)))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + F.lit(SHIFT).cast("long"))
    return vectors.where(usable).select("vec_id", steps.alias("x"))


def _indexed(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Write ``rows`` with an ``index`` from 0 without gaps; also return their number.

    Rows are numbered within their task; only the number of rows per task passes through the driver.
    """
    task_bits = 33          # monotonically_increasing_id keeps the task number above these
    numbered = written(rows.withColumn("_at", F.monotonically_increasing_id()), name)
    task = F.shiftright("_at", task_bits)
    counts = sorted(tuple(r) for r in numbered.groupBy(task.alias("task")).count().collect())
    starts, total = [], 0
    for number, count in counts:
        starts.append((number, total))
        total += count
    if not starts:
        return numbered.withColumn("index", F.col("_at")).drop("_at"), 0
    before = rows.sparkSession.createDataFrame(starts, "task long, start long")
    placed = numbered.withColumn("task", task).join(F.broadcast(before), "task")
    index = F.col("start") + F.col("_at") - F.shiftleft(F.col("task"), task_bits)
    return placed.withColumn("index", index).drop("_at", "task", "start"), total


def _blocks(rows: DataFrame, centre: list[tuple[int, float]], n_rows: int) -> BlockMatrix:
    """The centred rows as a block matrix; ``centre`` holds each mean as whole part and fraction."""
    whole = F.array(*[F.lit(w).cast("long") for w, _ in centre])
    part = F.array(*[F.lit(f) for _, f in centre])
    centred = F.zip_with(F.zip_with("x", whole, lambda x, w: (x - w).cast("double")), part, lambda x, f: x - f)
    vectors = rows.select("index", array_to_vector(centred).alias("row"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "row"), n_rows, len(centre))
    return matrix.toBlockMatrix(BLOCK_ROWS, len(centre))


def _gram(matrix: BlockMatrix, splits: int) -> np.ndarray:
    """Transpose times matrix. The long side is summed in ``splits`` parts, so that no task gets all of it."""
    left = matrix.transpose()._java_matrix_wrapper
    product = left.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _times(matrix: BlockMatrix, weights: np.ndarray) -> BlockMatrix:
    """Rows times a small local matrix."""
    spark = SparkSession.getActiveSession()
    local = DenseMatrix(*weights.shape, weights.ravel(order="F").tolist())
    right = BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), weights.shape[0], weights.shape[1])
    return matrix.multiply(right)


def _rows(matrix: BlockMatrix) -> DataFrame:
    """``index`` and ``values`` of the rows of a block matrix."""
    rows = callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return MLUtils.convertVectorColumnsToML(rows, "vector").select("index", vector_to_array("vector").alias("values"))


def _whiten_alike(rows: DataFrame, width: int, components: int) -> DataFrame | None:
    """Whiten vectors of one length; None if no direction has any variance."""
    spark = rows.sparkSession
    fit, n = _indexed(rows.select("x").distinct(), "fit-vectors")
    sums = [int(r["total"]) for r in fit.select(F.posexplode("x").alias("at", "entry")).groupBy("at").agg(
        F.sum(F.col("entry").cast("decimal(20,0)")).alias("total")).orderBy("at").collect()]
    centre = [(s // n, s % n / n) for s in sums]
    splits = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // BLOCK_ROWS)))

    fit_matrix = _blocks(fit, centre, n)
    values, turned = np.linalg.eigh(_gram(fit_matrix, splits) / n)
    order = np.argsort(values)[::-1]
    values, turned = values[order], turned[:, order]
    used = int(np.sum(values[:components] > max(values[0], 0) * NO_VARIANCE))
    if not used:
        return None
    whitening = turned[:, :used] / np.sqrt(values[:used])
    error = np.abs(_gram(_times(fit_matrix, whitening), splits) / n - np.eye(used)).max()

    every, total = _indexed(rows, "all-vectors")
    far = F.zip_with("x", F.array(*[F.lit(s // n).cast("long") for s in sums]), lambda x, w: x - w)
    far = F.zip_with(far, F.array(*[F.lit(s % n).cast("long") for s in sums]),
                     lambda d, r: F.try_subtract(F.try_multiply(d, F.lit(n).cast("long")), r))
    deviation = F.aggregate(far, F.lit(0).cast("long"), lambda acc, d: F.try_add(acc, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(v / values.sum())) for v in values[:used]])
    projected = _rows(_times(_blocks(every, centre, total), whitening))
    return every.select("index", "vec_id", deviation.alias("deviation")).join(projected, "index").select(
        "vec_id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"))


RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def whitened_vectors(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project ``vectors`` (vec_id, embedding) on their leading whitened components.

    One row per usable vector and component: the number ``n`` of distinct vectors, the vector's exact
    squared distance from their sum in units of 1/n steps (null where it exceeds a long), its
    whitened value, the component's share of the variance, and how far the covariance of the
    whitened distinct vectors is from the identity. Each distinct vector counts once for the
    fit. Directions without variance give no component, so a table of one vector gives no rows, nor
    does an empty one. Vectors of different lengths are whitened apart; repeated rows all appear.
    """
    rows = written(whole_steps(vectors), "steps")
    widths = sorted(r[0] for r in rows.select(F.size("x")).distinct().collect() if r[0] > 0)
    parts = [_whiten_alike(rows.where(F.size("x") == width), width, components) for width in widths]
    empty = rows.sparkSession.createDataFrame([], RESULT)
    return reduce(DataFrame.unionByName, [part for part in parts if part is not None], empty)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors of the embeddings table on up to 16 whitened components."""
    return whitened_vectors(table(spark, tables_dir, "embeddings"))
