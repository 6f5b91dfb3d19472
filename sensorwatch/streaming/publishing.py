"""Send readings as messages to a topic or a message folder, at once or as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensorwatch import schema as S
from sensorwatch.operators.messages import encode_readings
from sensorwatch.sources.messages import DEFAULT_TOPIC
from sensorwatch.streaming import sinks

RETRIES = 5
RETRY_WAIT_MS = 1000
REQUEST_TIMEOUT_MS = 60_000


def producer_options(servers: str, topic: str = DEFAULT_TOPIC, retries: int = RETRIES,
                     retry_wait_ms: int = RETRY_WAIT_MS, request_timeout_ms: int = REQUEST_TIMEOUT_MS,
                     **client: str) -> dict[str, str]:
    """Options of Spark's Kafka sink. ``client`` adds further producer settings, such as
    ``compression_type`` or ``linger_ms``.

    The client gives up on a message after its delivery timeout, whatever retries are left, so that
    timeout leaves room for all of them.
    """
    delivery_ms = (retries + 1) * request_timeout_ms + retries * retry_wait_ms
    settings = {"retries": retries, "retry_backoff_ms": retry_wait_ms, "request_timeout_ms": request_timeout_ms,
                "delivery_timeout_ms": delivery_ms} | client
    return {"kafka.bootstrap.servers": servers, "topic": topic} | {
        f"kafka.{name.replace('_', '.')}": str(value) for name, value in settings.items()}


def publish(messages: DataFrame, folder: str | None = None, servers: str | None = None, **producer) -> None:
    """Write key/value messages to a topic (``servers``) or append them to a message folder (Parquet).

    ``producer`` holds the arguments of :func:`producer_options`.
    """
    if servers:
        messages.write.format("kafka").options(**producer_options(servers, **producer)).save()
    else:
        messages.write.mode("append").parquet(folder)


def start_messages(messages: DataFrame, checkpoint: str, folder: str | None = None, servers: str | None = None,
                   trigger: str | None = S.TRIGGER, **producer) -> StreamingQuery:
    """Send a stream of key/value messages to a topic or a message folder.

    A restart on the same checkpoint goes on after the last message sent. The folder holds each
    message once; a topic may receive those of an interrupted batch again.
    """
    if not servers:
        return sinks.write_parquet(messages, folder, checkpoint, trigger)
    writer = messages.writeStream.format("kafka").options(**producer_options(servers, **producer)) \
        .option("checkpointLocation", checkpoint)
    return sinks.with_trigger(writer, trigger).start()


def start_publishing(readings: DataFrame, checkpoint: str, **target) -> StreamingQuery:
    """Send each reading (batch_id, city, temperature, timestamp) as it arrives, in the wire format
    that the detector reads. ``target`` holds the further arguments of :func:`start_messages`."""
    return start_messages(encode_readings(readings), checkpoint, **target)
