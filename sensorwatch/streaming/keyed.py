"""Tables kept current from a stream, whose files and work don't pile up with the batches.

    <table>/data/v=<batch>/part=<part>   rows of one part (such as a day) as that batch left them
    <table>/list/v=<batch>               which batch holds each part now
    <table>/seen/v=<batch>               ranges of record offsets merged so far, per topic partition

A batch rewrites only the parts it touches; the list comes last and makes it count. A batch that is
replayed after a failure starts from the list before it, so it never applies twice. Folders that no
list needs any more are removed by the run that made them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.streaming.snapshots import file_system, snapshot_versions

BLOCK = 1_000_000       # offsets whose rows are numbered in one task


def offset_ranges(records: DataFrame, block: int = BLOCK) -> DataFrame:
    """Unbroken ranges (``first``, ``last``) of the offsets in each partition, cut at block ends."""
    piece = F.floor(F.col("offset") / block)
    turn = F.row_number().over(Window.partitionBy("partition", "piece").orderBy("offset"))
    numbered = records.select("partition", "offset").distinct().withColumn("piece", piece).withColumn("run", F.col("offset") - turn)
    return numbered.groupBy("partition", "piece", "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")) \
        .select("partition", "first", "last")


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Merge ranges that overlap or follow one another. One row per range passes the window."""
    order = Window.partitionBy("partition").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("new", (F.col("first") > F.coalesce(reached, F.lit(-2)) + 1).cast("int"))
    return starts.withColumn("group", F.sum("new").over(order)).groupBy("partition", "group").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).drop("group")


def not_seen(records: DataFrame, seen: DataFrame | None) -> DataFrame:
    """One row per record that lies in no range of ``seen``."""
    records = records.dropDuplicates(["partition", "offset"])
    if seen is None:
        return records
    old = seen.select(F.col("partition").alias("_partition"), "first", "last")
    return records.join(old, (F.col("partition") == F.col("_partition")) & F.col("offset").between(F.col("first"), F.col("last")), "left_anti")


class KeyedTable:
    """One run's hold on a keyed table. ``merge`` combines a key's old and new rows."""

    def __init__(self, root: str, merge: Callable[[DataFrame], DataFrame]):
        self.root, self.merge = root, merge
        self._made: list[str] = []      # folders that this run wrote

    def _path(self, kind: str, version: int) -> str:
        return os.path.join(self.root, kind, f"v={version}")

    def _write(self, rows: DataFrame, path: str, by: str | None = None) -> None:
        writer = rows.write.mode("overwrite")
        (writer.partitionBy(by) if by else writer).parquet(path)
        self._made.append(path)

    def _before(self, spark: SparkSession, batch: int) -> int | None:
        return max((v for v in snapshot_versions(spark, os.path.join(self.root, "list")) if v < batch), default=None)

    def seen(self, spark: SparkSession, batch: int) -> DataFrame | None:
        before = self._before(spark, batch)
        return None if before is None else spark.read.parquet(self._path("seen", before))

    def apply(self, changes: DataFrame, batch: int, seen: DataFrame | None = None) -> None:
        """Merge ``changes`` (with a text column ``part``) into the parts they touch."""
        spark = changes.sparkSession
        before = self._before(spark, batch)
        places = current_parts(spark, self.root, before)
        self._forget(spark, places, before)
        data = self._path("data", batch)
        touched = {row["part"] for row in changes.select("part").distinct().collect()}
        old = _read_parts(spark, self.root, {part: v for part, v in places.items() if part in touched})
        self._write(self.merge(changes if old is None else changes.unionByName(old)), data, "part")
        if seen is not None:
            self._write(seen, self._path("seen", batch))
        places |= dict.fromkeys(touched, batch)
        rows = spark.createDataFrame(sorted(places.items()), "part string, version long").coalesce(1)
        self._write(rows, self._path("list", batch))

    def _forget(self, spark: SparkSession, places: dict[str, int], newest: int | None) -> None:
        """Remove this run's folders that the newest finished batch doesn't need."""
        needed = {self._path("data", v) for v in places.values()}
        if newest is not None:
            needed |= {self._path("list", newest), self._path("seen", newest)}
        for path in [path for path in self._made if path not in needed]:
            fs, target = file_system(spark, path)
            fs.delete(target, True)
            self._made.remove(path)


def current_parts(spark: SparkSession, root: str, version: int | None = None) -> dict[str, int]:
    """Batch that holds each part, by the given list or the newest."""
    if version is None:
        version = max(snapshot_versions(spark, os.path.join(root, "list")), default=None)
    if version is None:
        return {}
    return {row["part"]: row["version"] for row in spark.read.parquet(os.path.join(root, "list", f"v={version}")).collect()}


def _read_parts(spark: SparkSession, root: str, places: dict[str, int]) -> DataFrame | None:
    if not places:
        return None
    return spark.read.option("basePath", os.path.join(root, "data")).parquet(
        *[os.path.join(root, "data", f"v={version}", f"part={part}") for part, version in places.items()]).drop("v") \
        .withColumn("part", F.col("part").cast("string"))


def read_keyed(spark: SparkSession, root: str) -> DataFrame | None:
    """The table as the newest finished batch left it; None before the first."""
    rows = _read_parts(spark, root, current_parts(spark, root))
    return None if rows is None else rows.drop("part")
