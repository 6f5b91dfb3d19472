"""Message sources: a live broker topic, or a folder of stored message records replayed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorwatch import schema as S
from sensorwatch.sources.tables import stream_table

DEFAULT_SERVERS = "localhost:9092"
DEFAULT_TOPIC = "field-temperatures"


def topic_options(servers: str = DEFAULT_SERVERS, topic: str = DEFAULT_TOPIC, starting: str = "latest",
                  max_per_trigger: int | None = S.MAX_PER_TRIGGER, fail_on_data_loss: bool = False,
                  ending: str | None = None, min_partitions: int | None = None, **client: str) -> dict[str, str]:
    """Options of Spark's Kafka source. ``client`` adds ``kafka.*`` client settings, such as
    ``request.timeout.ms`` or ``retry.backoff.ms``. ``max_per_trigger=None`` removes the cap."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
    if ending is not None:
        opts["endingOffsets"] = ending
    if min_partitions is not None:
        opts["minPartitions"] = str(min_partitions)
    for key, value in client.items():
        opts[f"kafka.{key.replace('_', '.')}"] = str(value)
    return opts


def read_topic(spark: SparkSession, **options) -> DataFrame:
    """Subscribe to the readings topic (needs the spark-sql-kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**topic_options(**options)).load()


def read_topic_range(spark: SparkSession, offsets: dict[int, tuple[int, int]], servers: str = DEFAULT_SERVERS,
                     topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Batch read of chosen offsets per partition (start inclusive, end exclusive)."""
    import json
    start = json.dumps({topic: {str(p): s for p, (s, _) in offsets.items()}})
    end = json.dumps({topic: {str(p): e for p, (_, e) in offsets.items()}})
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("assign", json.dumps({topic: [int(p) for p in offsets]}))
            .option("startingOffsets", start).option("endingOffsets", end).load())


def read_message_folder(spark: SparkSession, folder: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored message records (Parquet, topic record schema) in ``folder`` as a stream.

    Each file is taken once; ``glob`` selects file names, ``max_files_per_trigger`` caps a batch.
    """
    reader = spark.readStream.schema(S.MESSAGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_message_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored message table as a stream, whether it is one file or a folder of part files."""
    return stream_table(spark, path, S.MESSAGE)


def ingest(spark: SparkSession, folder: str | None = None, glob: str | None = None, **topic) -> DataFrame:
    """Raw records (value bytes and record time, plus partition and offset) from a topic, or from a
    message folder when ``folder`` is given."""
    src = read_message_folder(spark, folder, glob) if folder else read_topic(spark, **topic)
    return src.select("value", "timestamp", "partition", "offset")
