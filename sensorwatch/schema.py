"""Schemas and defaults shared by every job."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Default verdict thresholds in degrees Celsius: above HIGH is hot, below LOW is cold.
LOW_THRESHOLD = -30.0
HIGH_THRESHOLD = 40.0
UNIT = "°C"

# Verdict labels.
HIGH_TEMP = "HIGH_TEMP"
LOW_TEMP = "LOW_TEMP"
NORMAL = "NORMAL"

# Stream settings: trigger interval, per-trigger record cap, window length and lateness bound.
TRIGGER = "5 seconds"
MAX_PER_TRIGGER = 1000
WINDOW = "30 seconds"
LATENESS = "1 minute"
MONITOR_NAME = "TemperatureMonitor"

# The JSON payload of one message: four nullable fields.
READING = StructType(
    [
        StructField("batch_id", StringType()),
        StructField("city", StringType()),
        StructField("temperature", DoubleType()),
        StructField("timestamp", StringType()),
    ]
)

# A message record as a broker topic (or a dump of one) delivers it.
MESSAGE = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestamp_type", IntegerType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

# A line of a landed station file, with its file name and line number.
LANDED = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("batch_id", StringType()),
        StructField("city", StringType()),
        StructField("temperature", DoubleType()),
        StructField("timestamp", StringType()),
    ]
)

PROFILE = StructType(
    [
        StructField("profile", StringType()),
        StructField("low_threshold", DoubleType()),
        StructField("high_threshold", DoubleType()),
        StructField("unit", StringType()),
    ]
)

# Columns of the two CSV outputs and the console feed, in order.
ALL_READINGS_COLUMNS = [
    "batch_id", "city", "temperature", "timestamp", "processing_time",
    "anomaly_type", "is_anomaly", "anomaly_details",
]
ANOMALY_COLUMNS = [c for c in ALL_READINGS_COLUMNS if c != "is_anomaly"]
MONITOR_COLUMNS = ["kafka_timestamp"] + ALL_READINGS_COLUMNS

ALL_READINGS = StructType(
    [
        StructField("batch_id", StringType()),
        StructField("city", StringType()),
        StructField("temperature", DoubleType()),
        StructField("timestamp", TimestampType()),
        StructField("processing_time", TimestampType()),
        StructField("anomaly_type", StringType()),
        StructField("is_anomaly", BooleanType()),
        StructField("anomaly_details", StringType()),
    ]
)
ANOMALIES = StructType([f for f in ALL_READINGS.fields if f.name != "is_anomaly"])

WINDOW_STATS = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("city", StringType()),
        StructField("n_readings", LongType()),
        StructField("n_anomalies", LongType()),
        StructField("min_temperature", DoubleType()),
        StructField("max_temperature", DoubleType()),
        StructField("avg_temperature", DoubleType()),
    ]
)
