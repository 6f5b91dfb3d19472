"""Merge the many small files of a CSV output into few large ones, while its job may run on.

A job that writes every few seconds leaves thousands of small files. Spark's own log of the output
names them all, and the job needs that log to restart, so neither is touched. A merge copies the rows
of all files not merged yet into a folder of its own, next to a list of the files it took:

    <output>/_merged/files/v=<n>     names of the merged files
    <output>/_merged/rows/v=<n>      their rows, as CSV

The rows' success mark makes a merge count. One that broke off has none and is ignored; the next merge
takes the same files again. Readers take the merged rows and those files that no merge took. Small
files stay where they are until whoever runs the output removes them (:func:`merged_files`).

Rows can also be replaced (see ``relabelling``): such a merge takes everything the output holds, earlier
merges included, whose lists name them ``v=<n>``. It may depend on a folder of rows elsewhere (``needs``)
and then counts only once that is complete, so that two outputs change in the same moment.
"""

from __future__ import annotations

import math
import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sensorwatch.streaming.sinks import WRITE_OPTIONS, read_csv_output
from sensorwatch.streaming.snapshots import is_complete, snapshot_versions

FILE_BYTES = 50 * 1024 * 1024     # about what the record limit of an output file allows
_LIST = "name string, version int, needs string"


def _folders(path: str, kind: str, versions: list[int]) -> list[str]:
    return [os.path.join(path, "_merged", kind, f"v={version}") for version in versions]


def _name(file: str) -> str:
    return file.rpartition("/")[2]


def _state(spark: SparkSession, path: str) -> tuple[list[int], set[str]]:
    """The merges that hold rows now, and the names of the files and merges whose rows were taken."""
    merges = snapshot_versions(spark, os.path.join(path, "_merged", "rows"))
    if not merges:
        return [], set()
    entries = spark.read.schema(_LIST).parquet(*_folders(path, "files", merges)).collect()
    unmet = {folder for folder in {entry["needs"] for entry in entries} if folder and not is_complete(spark, folder)}
    void = {entry["version"] for entry in entries if entry["needs"] in unmet}
    taken = {entry["name"] for entry in entries if entry["version"] not in void}
    return [merge for merge in merges if merge not in void and f"v={merge}" not in taken], taken


def merged_files(spark: SparkSession, path: str) -> set[str]:
    """Names of the files whose rows have been merged or replaced; they are no longer read."""
    return {name for name in _state(spark, path)[1] if not name.startswith("v=")}


def current_files(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """What holds the output's rows now: folders of merged rows, and files that no merge took."""
    merges, taken = _state(spark, path)
    committed = map(unquote, spark.read.schema("line string").text(path).inputFiles())
    return _folders(path, "rows", merges), sorted(file for file in committed if _name(file) not in taken)


def read_merged_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every row of a CSV output once, whether merged or not."""
    folders, files = current_files(spark, path)
    return read_csv_output(spark, folders + files, schema) if folders or files else spark.createDataFrame([], schema)


def list_taken(spark: SparkSession, path: str, taken: list[str], needs: str | None = None) -> str:
    """Name what a new merge takes from the output, and return the folder for its rows.

    Nothing changes for readers until that folder is complete, and ``needs`` too if it is given.
    """
    attempts = snapshot_versions(spark, os.path.join(path, "_merged", "files"), complete=False)
    version = attempts[-1] + 1 if attempts else 0
    (names,), (rows,) = _folders(path, "files", [version]), _folders(path, "rows", [version])
    spark.createDataFrame([(_name(item), version, needs) for item in taken], _LIST).coalesce(1).write.parquet(names)
    return rows


def merge_output(spark: SparkSession, path: str, schema: StructType, file_bytes: int = FILE_BYTES) -> int:
    """Merge all small files that no earlier merge took; return how many there were.

    The number of new files follows from the size of the data, ``file_bytes`` each. Values are copied as
    the text they were written as, since reading and formatting times costs more than the copy.
    """
    _, files = current_files(spark, path)
    if not files:
        return 0
    size = spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0]
    rows = list_taken(spark, path, files)
    texts = StructType([StructField(name, StringType()) for name in schema.names])
    read_csv_output(spark, files, texts).coalesce(math.ceil(size / file_bytes)).write.options(**WRITE_OPTIONS).csv(rows)
    return len(files)
