"""Reports over topic envelopes: decoding, parsing, positions and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierflow.operators import feed, messages
from tierflow.sources.tables import TableFolder


def decode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Each envelope's message text and time."""
    return messages.decode(TableFolder(spark, folder).feed)


def parse_decision_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every envelope parsed into the five decision fields beside its partition, offset and time."""
    return messages.parse(TableFolder(spark, folder).feed, keep=("partition", "offset"))


def message_fields_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Every field name that messages carry, to notice renamed or new ones, which parsing drops."""
    return messages.fields_seen(TableFolder(spark, folder).feed)


REDELIVERED_ENVELOPES_SQL = """
SELECT topic, partition, "offset", count(*) AS copies FROM decision_feed
GROUP BY topic, partition, "offset" HAVING count(*) > 1
"""


def redelivered_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Positions delivered more than once, with their number of copies."""
    return feed.redelivered(TableFolder(spark, folder).feed)


PARTITION_OFFSET_GAPS_SQL = """
WITH p AS (SELECT DISTINCT topic, partition, "offset" FROM decision_feed),
l AS (SELECT topic, partition, "offset", lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM p)
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""


def partition_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing offsets inside each partition's observed range."""
    return feed.offset_gaps(TableFolder(spark, folder).feed)


LATE_MESSAGES_SQL = """
WITH p AS (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM decision_feed),
w AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM p)
SELECT topic, partition, "offset", "timestamp",
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1000000.0 AS lateness_seconds
FROM w WHERE "timestamp" < prior_max
"""


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages older than some message before them in their partition, and by how much."""
    return feed.late_positions(TableFolder(spark, folder).feed)


FEED_PARTITION_SUMMARY_SQL = """
SELECT topic, partition, count(*) AS messages, count(DISTINCT "offset") AS positions,
       min("offset") AS min_offset, max("offset") AS max_offset, min("timestamp") AS min_ts, max("timestamp") AS max_ts,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS null_values
FROM decision_feed GROUP BY topic, partition
"""


def feed_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: messages, positions, offset and time range, empty values."""
    return feed.partition_summary(TableFolder(spark, folder).feed)


def message_lateness_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate lateness quantiles across the topic, to choose a settle delay for loads."""
    return feed.lateness_quantiles(TableFolder(spark, folder).feed)


PRODUCER_RETRY_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT topic, partition, "offset", value, "timestamp" FROM decision_feed),
l AS (SELECT *, lag("offset") OVER w AS prev_offset, lag(value) OVER w AS prev_value, lag("timestamp") OVER w AS prev_ts
      FROM p WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset"))
SELECT topic, partition, "offset", prev_offset AS previous_offset,
       (epoch_ms("timestamp") - epoch_ms(prev_ts))::BIGINT AS delay_ms
FROM l WHERE value IS NOT NULL AND octet_length(value) > 0 AND value = prev_value
"""


def producer_retry_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Messages repeating the value of the message just before them in their partition."""
    return feed.retry_pairs(TableFolder(spark, folder).feed)
