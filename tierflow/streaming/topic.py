"""Publishing records to the topic: one JSON message per record."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierflow.operators.messages import encode
from tierflow.streaming.common import with_trigger


def kafka_sink_options(servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Options for ``write.format("kafka")`` or ``writeStream.format("kafka")``."""
    opts = {"kafka.bootstrap.servers": servers, "topic": topic}
    opts.update(extra)
    return opts


def publish_to_kafka(records: DataFrame, servers: str, topic: str, **extra: str) -> None:
    """Send every record as one unkeyed message. Needs the spark-sql-kafka connector."""
    encode(records).select("value").write.format("kafka").options(**kafka_sink_options(servers, topic, **extra)).save()


def publish_to_files(records: DataFrame, path: str) -> None:
    """Write every record as an envelope ``(value, timestamp)`` to envelope files, read back by the ingest."""
    encode(records).write.mode("errorifexists").parquet(path)


def stream_to_files(records: DataFrame, path: str, checkpoint: str, trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Publish records to envelope files as they arrive, each exactly once.

    The folder keeps a log of the files of every finished micro-batch. A
    micro-batch that is written again after a restart is already in it and
    adds no message, and files of a broken-off write are not. Readers, batch
    or stream, follow that log if they are given the folder itself.
    """
    writer = encode(records).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start(path)


def stream_to_kafka(
    records: DataFrame, servers: str, topic: str, checkpoint: str, trigger: Mapping[str, object] | None = None, **extra: str
) -> StreamingQuery:
    """Publish records to Kafka as they arrive. Needs the spark-sql-kafka connector.

    None is lost, but Kafka's sink has no transactions: after a failure the
    messages of the last micro-batch may be sent twice.
    """
    messages = encode(records).select("value").writeStream.format("kafka").options(**kafka_sink_options(servers, topic, **extra))
    return with_trigger(messages.option("checkpointLocation", checkpoint), trigger).start()
