"""Mixing sources to target weights: exact token budgets cut from a hash-random order per source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.common import WORD_PATTERN, table, written

PIECE_ROWS = 20_000     # rows whose running sum is taken in one sorted piece, on average


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words per source: ``share`` of all words, dealt by weight.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order (null last) take the
    weights in turn. No target exceeds ``most`` times its source; what a capped source leaves is
    dealt to the others by weight until no target is above its cap. One row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int") + 1)) \
        .withColumn("cap", most * F.col("source_size")).withColumn("fills_at", F.col("cap") / F.col("weight"))
    rising = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    upto = rising.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    # Level: words per unit of weight when this source and all that fill later share what is left.
    level = (share * F.sum("source_size").over(every) - (F.sum("cap").over(upto) - F.col("cap"))) / F.sum("weight").over(rest)
    # The first source, in filling order, that stays below its cap sets the level for the rest.
    settled = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", (-F.col("level")).alias("below"))))
    dealt = weighted.withColumn("level", level).withColumn("water", -settled.over(every)["below"])
    return dealt.select("source", "source_size", F.coalesce(F.least("cap", F.col("water") * F.col("weight")), "cap").alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_key``, ``source``, ``size``, ``source_size``,
    ``target`` and ``taken``, the words that the mix takes from it.

    Rows of a source are put in an order drawn from a hash of id and text, so reruns agree. Whole
    passes over the source come first, then the order is cut where the target is reached; the row
    at the cut gives only its first words. Null and wordless texts have size 0 and give nothing.
    Null sources form one source. Repeated rows count each time. Other columns are ignored.
    """
    sized = written(docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text", F.lit("order")).alias("place")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sources.drop("rows"), weights, share, most).withColumnRenamed("source", "named")
    plan = written(sources.drop("source_size").join(targets, F.col("source").eqNullSafe(F.col("named"))).select(
        F.col("source").alias("named"), "source_size", "target",
        F.ceil(F.col("rows") / PIECE_ROWS).alias("pieces")), "targets")
    # Equal stretches of the hash range; the first half of the hash picks the stretch.
    stretch = F.floor((F.shiftrightunsigned("place", 32) * F.col("pieces")) / F.lit(2**32)).alias("piece")
    laid = sized.join(plan, F.col("source").eqNullSafe(F.col("named"))).select(
        sized["*"], "source_size", "target", stretch, F.shiftrightunsigned("place", 1).alias("rank"))
    sums = laid.groupBy("source", "piece").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("source").alias("of"), F.col("piece").alias("at"),
                          F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "piece").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = laid.withColumn("upto", F.sum("size").over(within)).join(
        offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("at")))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - passes * F.col("source_size") - (F.col("offset") + F.col("upto") - F.col("size"))
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least("size", left))
    return ordered.select("doc_id", "text_key", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed at weights 3, 1, 2 to one and a half times their words."""
    return mix_sources(table(spark, tables_dir, "documents")).drop("text_key")
