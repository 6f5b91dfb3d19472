"""Landing folder of station JSON-lines files, read as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch import schema as S


def read_landing(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                 stream: bool = True, skip_dirs: int = 0, packed: bool = False) -> DataFrame:
    """Lines of landed files with the fixed four-field schema (no inference), the file's path
    relative to ``folder`` and the 1-based line number.

    Each file is read whole and split into lines, which is how line numbers are known; station
    files are small. Empty lines are skipped but still counted. ``skip_dirs`` leading folder
    levels (such as one folder per delivery) are left out of ``source_file``. A file stream takes
    every file once, across restarts.

    Listing and opening millions of tiny files takes far longer than reading them. ``packed`` reads
    Parquet files that hold many station files each: ``path``, relative as above, and ``value``, the text.
    """
    reader = spark.readStream if stream else spark.read
    if packed:
        reader = reader.format("parquet").schema("path string, value string")
    else:
        reader = reader.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder).select(F.col("value"), F.col("path" if packed else "_metadata.file_path").alias("path"))
    root = folder.rstrip("/") + "/"
    rel = F.col("path") if packed else F.substring_index(F.col("path"), root, -1) if not root.startswith("/") else \
        F.regexp_extract(F.col("path"), "^(?:file:)?/*" + _escape(root.lstrip("/")) + "(.*)$", 1)
    if skip_dirs:
        rel = F.regexp_replace(rel, "^([^/]*/){%d}" % skip_dirs, "")
    lines = files.select(rel.alias("source_file"),
                         F.posexplode(F.split(F.col("value"), "\r?\n")).alias("i", "line"))
    lines = lines.where(F.trim(F.col("line")) != "")
    return lines.select("source_file", (F.col("i") + 1).cast("int").alias("line_no"),
                        F.inline(F.array(F.from_json("line", S.READING))))


def _escape(text: str) -> str:
    import re
    return re.escape(text)
