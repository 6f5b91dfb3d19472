"""Numbered folders, each a finished state of something, complete once Spark has left its success mark."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its terms."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_complete(spark: SparkSession, folder: str) -> bool:
    files, path = file_system(spark, os.path.join(folder, "_SUCCESS"))
    return files.exists(path)


def snapshot_versions(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    """Numbers of the snapshots under ``root`` (folders ``v=<number>``), by default only of those with _SUCCESS."""
    fs, jroot = file_system(spark, root)
    if not fs.exists(jroot):
        return []
    found = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if name.startswith("v=") and (not complete or fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            found.append(int(name[2:]))
    return sorted(found)


def read_snapshot(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest complete snapshot, or the newest older than batch ``before``."""
    versions = [v for v in snapshot_versions(spark, root) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(os.path.join(root, f"v={versions[-1]}"))
