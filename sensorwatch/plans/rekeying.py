"""Copy a topic without keys into one keyed by city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.functions.cities import fold_city
from sensorwatch.operators.messages import decode_readings
from sensorwatch.operators.sequence import POS, sequence_positions
from sensorwatch.plans.common import distinct_records, materialise, utc
from sensorwatch.session import run_folder
from sensorwatch.sources import tables
from sensorwatch.streaming.publishing import publish

NEW_TOPIC = "field-temperatures-by-city"
STRETCH_SECONDS = 10


def rekey_topic(spark: SparkSession, tables_dir: str, folder: str | None = None, partitions: int = 3,
                topic: str = NEW_TOPIC) -> DataFrame:
    """Every record once, keyed by its city and numbered in the order sent, as a message folder.

    All messages of a city share a partition, so consumers receive them in order of record time, whatever
    the city's spelling. Records without a readable city have no key and are spread over all partitions.
    Each message names the ``source_partition`` and ``source_offset`` it came from; payloads are not changed.
    Stretches of record time are numbered side by side, so a busy partition takes many tasks.
    """
    utc(spark)
    folder = folder or run_folder(spark, "keyed-topic")
    records = decode_readings(distinct_records(tables.messages(spark, tables_dir)),
                              keep=["partition", "offset", "timestamp_type", "value"])
    city = F.nullif(fold_city(F.col("city")), F.lit(""))
    keyed = records.select(
        F.lit(topic).alias("topic"), F.encode(city, "UTF-8").alias("key"), "value", F.col("kafka_timestamp").alias("timestamp"),
        "timestamp_type", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    spread = F.coalesce(F.when(F.col("key").isNotNull(), F.xxhash64("key")), F.col("source_offset"))
    keyed = materialise(spark, keyed, "keyed-messages").withColumn("partition", F.pmod(spread, F.lit(partitions)).cast("int"))
    numbered = sequence_positions(keyed, ["partition"], ["timestamp", "source_partition", "source_offset"],
                                  F.floor(F.unix_seconds("timestamp") / STRETCH_SECONDS))
    messages = numbered.withColumn("offset", (F.col(POS) - 1).cast("long"))
    publish(messages.select("topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value",
                            "source_partition", "source_offset"), folder)
    return spark.read.parquet(folder).select(
        "partition", "offset", "key", "value", "timestamp", "source_partition", "source_offset")
