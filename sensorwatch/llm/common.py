"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.session import run_folder

# Words of a text: runs of anything but space and tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, which cuts its lineage."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_fold(modulus: int, column: str = "doc_id"):
    """Remainder of the id's CRC-32 (taken of its decimal text); null ids count as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")), F.lit(modulus))


def sum_arrays(parts: DataFrame) -> DataFrame:
    """Add up equally long int64 arrays by key.

    ``parts`` has columns ``key`` (long), ``part`` (int, spreads one key's arrays over several
    tasks) and ``data`` (binary). Two steps keep any one task from receiving every array of a key.
    """
    def add(table: pa.Table) -> pa.Table:
        total = None
        for value in table.column("data"):
            array = np.frombuffer(value.as_buffer(), dtype=np.int64)
            total = array.copy() if total is None else total + array
        return pa.table({"key": table.column("key")[:1].cast(pa.int64()), "part": pa.array([0], pa.int32()),
                         "data": pa.array([total.tobytes()], pa.binary())})

    schema = "key long, part int, data binary"
    return parts.groupBy("key", "part").applyInArrow(add, schema).groupBy("key").applyInArrow(add, schema)


def whole_groups(keys: list[str], work: Callable[[pa.Table], Iterator[pa.RecordBatch]], rows: int = 4096):
    """A ``mapInArrow`` function over rows sorted by ``keys`` that hands on whole groups together.

    Many small groups are worked on in one call, which costs far less than one call per group.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        count = 0     # rows added since the last hand-over
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            count += batch.num_rows
            if count < rows:
                continue
            whole = pa.Table.from_batches(held).combine_chunks()
            cut = last_group_start(whole, keys)
            if cut:
                yield from work(whole.slice(0, cut))
            rest = whole.slice(cut)
            held, count = rest.to_batches(), 0
        if held:
            yield from work(pa.Table.from_batches(held).combine_chunks())

    return run


def last_group_start(table: pa.Table, keys: list[str]) -> int:
    """Row at which the last group of a table sorted by ``keys`` begins."""
    same = np.ones(table.num_rows, dtype=bool)
    for key in keys:
        column = table.column(key).to_numpy(zero_copy_only=False)
        same &= column == column[-1]
    differing = np.flatnonzero(~same)
    return int(differing[-1]) + 1 if len(differing) else 0


def group_bounds(*columns: np.ndarray) -> np.ndarray:
    """Offsets of the runs of equal values in sorted columns, closed by the row count."""
    n = len(columns[0])
    change = np.zeros(max(n - 1, 0), dtype=bool)
    for column in columns:
        change |= column[1:] != column[:-1]
    return np.concatenate([[0], np.flatnonzero(change) + 1, [n]]) if n else np.zeros(1, np.int64)
