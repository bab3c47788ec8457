"""Topic envelopes: the Kafka source and its offline stand-in.

On a cluster the stream comes from Kafka (``read_topic``). Offline, and for
replays, the same envelope columns are read from Parquet files: a file
stream picks up new files as they land, in order, and the checkpoint
records which files each micro-batch took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.schema import ENVELOPE_SCHEMA


def kafka_source_options(
    servers: str, topic: str, starting_offsets: str = "latest", **extra: str
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` subscribing to one topic.

    ``starting_offsets`` is "latest" (skip what was sent before the first
    start), "earliest", or a JSON offset map. It only applies to a fresh
    checkpoint; a restart always resumes after the last committed batch.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    opts.update(extra)
    return opts


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest", **extra: str) -> DataFrame:
    """Kafka stream of envelopes. Needs the spark-sql-kafka connector on the classpath."""
    return spark.readStream.format("kafka").options(**kafka_source_options(servers, topic, starting_offsets, **extra)).load()


def read_envelope_files(spark: SparkSession, path: str) -> DataFrame:
    """Envelope files read in batch, with the Kafka envelope schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_envelope_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelope files read as a stream. ``path`` may be a folder or a glob."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
