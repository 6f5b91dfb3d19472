"""Stream sinks: append-only CSV folders, a console monitor, Parquet folders, and read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sensorwatch import schema as S

# CSV layout of the outputs: header line, RFC 4180 quoting, UTF-8, six-digit times with offset.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# A file whose values may hold line breaks is read by one task, so files are kept to some 50 MB.
WRITE_OPTIONS = CSV_OPTIONS | {"maxRecordsPerFile": "500000"}

AVAILABLE_NOW = "available-now"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``trigger`` is an interval such as '5 seconds', 'available-now' (drain, then stop),
    'once', or None for Spark's default of back-to-back batches."""
    if trigger is None:
        return writer
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def _csv(df: DataFrame, columns, path: str, checkpoint: str, trigger: str | None,
         name: str | None) -> StreamingQuery:
    writer = df.select(*columns).writeStream.format("csv").options(**WRITE_OPTIONS) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start(path)


def write_readings(df: DataFrame, path: str, checkpoint: str, trigger: str | None = S.TRIGGER,
                   name: str | None = None) -> StreamingQuery:
    """Append every labelled reading (eight columns) to a CSV folder with a header.

    The folder's commit log and ``checkpoint`` belong together: a restart on the same pair
    continues where it stopped, writing no batch twice.
    """
    return _csv(df, S.ALL_READINGS_COLUMNS, path, checkpoint, trigger, name)


def write_anomalies(df: DataFrame, path: str, checkpoint: str, trigger: str | None = S.TRIGGER,
                    name: str | None = None) -> StreamingQuery:
    """Append anomalous readings (seven columns, no flag) to a CSV folder with a header."""
    return _csv(df.where("is_anomaly"), S.ANOMALY_COLUMNS, path, checkpoint, trigger, name)


def monitor(df: DataFrame, name: str = S.MONITOR_NAME, trigger: str | None = S.TRIGGER,
            num_rows: int = 20, capture: str | None = None) -> StreamingQuery:
    """Print each micro-batch of labelled readings, record time first, cells untruncated.

    Without a checkpoint the monitor starts at the source's start position on every run. With
    ``capture``, each batch is also appended to that Parquet folder, so what the feed carried can be
    inspected afterwards. Only the printed rows reach the driver; Spark's console sink would send it
    the whole batch.
    """
    feed = df.select(*S.MONITOR_COLUMNS)

    def show_and_keep(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(num_rows, truncate=False)
        if capture is not None:
            batch.write.mode("append").parquet(capture)

    writer = feed.writeStream.foreachBatch(show_and_keep).queryName(name)
    return with_trigger(writer, trigger).start()


def write_parquet(df: DataFrame, path: str, checkpoint: str, trigger: str | None = S.TRIGGER,
                  mode: str = "append", name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, trigger).start(path)


def read_csv_output(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Read a CSV output folder (or chosen files of it) back with its schema; quoted line breaks are kept.

    Nulls are written as nothing and empty text as a pair of quotes. Naming a null text that no
    output holds makes the reader keep the two apart.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").option("nullValue", "\u0001").csv(path)
