"""Topic-position analytics over envelopes: redeliveries, gaps, lateness, retries.

A topic partition can be far hotter than the rest, so ordered work over one
partition is never given to a single task. Offsets are cut into fixed-size
blocks: windows run per (topic, partition, block), and a small per-block
summary carries what a block needs from the blocks before it (the last
position, the greatest timestamp so far). The summary has one row per
non-empty block, so its window stays small whatever the partition's size.

All analytics first reduce envelopes to distinct positions: copies of an
envelope are identical, and the dedup is a partially aggregated group-by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.schema import POSITION

# Offsets per block: bounds the rows any one window task orders.
DEFAULT_BLOCK = 1 << 18

_PART = ["topic", "partition"]


def positions(feed: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per distinct (topic, partition, offset) with its value, timestamp and block."""
    return (
        feed.groupBy(*POSITION)
        .agg(F.first("value").alias("value"), F.first("timestamp").alias("timestamp"))
        .withColumn("block", F.expr(f"`offset` div {int(block)}"))
    )


def _blocks(feed: DataFrame, block: int) -> DataFrame:
    return feed.withColumn("block", F.expr(f"`offset` div {int(block)}"))


def with_prior_max(feed: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Distinct positions with their time and ``prior_max``, the greatest time at smaller offsets of the partition.

    ``prior_max`` is NULL for a partition's first position. Message values are not read.
    """
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    times = _blocks(feed.groupBy(*POSITION).agg(F.max("timestamp").alias("timestamp")), block)
    rows = times.withColumn("in_block", F.max("timestamp").over(before.partitionBy(*_PART, "block").orderBy("offset")))
    # Copies of an envelope are identical, so a block's greatest time needs no de-duplication.
    by_block = _blocks(feed, block).groupBy(*_PART, "block").agg(F.max("timestamp").alias("greatest"))
    earlier = by_block.select(*_PART, "block", F.max("greatest").over(before.partitionBy(*_PART).orderBy("block")).alias("in_earlier"))
    return rows.join(earlier, [*_PART, "block"]).select(*POSITION, "timestamp", F.greatest("in_block", "in_earlier").alias("prior_max"))


def with_previous(feed: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Distinct positions with the position before each in its partition: ``previous`` (offset, value, timestamp)."""
    this = F.struct("offset", "value", "timestamp")
    rows = positions(feed, block).withColumn("in_block", F.lag(this).over(Window.partitionBy(*_PART, "block").orderBy("offset")))
    last = _blocks(feed, block).groupBy(*_PART, "block").agg(F.max_by(this, "offset").alias("last"))
    earlier = last.select(*_PART, "block", F.lag("last").over(Window.partitionBy(*_PART).orderBy("block")).alias("in_earlier"))
    return rows.join(earlier, [*_PART, "block"]).select(
        *POSITION, "value", "timestamp", F.coalesce("in_block", "in_earlier").alias("previous")
    )


def redelivered(feed: DataFrame) -> DataFrame:
    """Positions delivered in two or more envelope rows, with their number of copies."""
    return feed.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def offset_gaps(feed: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Maximal runs of absent offsets strictly inside each partition's observed range."""
    offsets = feed.select(*POSITION, F.expr(f"`offset` div {int(block)}").alias("block"))
    in_block = Window.partitionBy(*_PART, "block").orderBy("offset")
    last = offsets.groupBy(*_PART, "block").agg(F.max("offset").alias("last"))
    before = last.select(*_PART, "block", F.lag("last").over(Window.partitionBy(*_PART).orderBy("block")).alias("last_before"))
    rows = offsets.distinct().withColumn("lag_offset", F.lag("offset").over(in_block)).join(before, [*_PART, "block"])
    previous = F.coalesce("lag_offset", "last_before")
    return rows.where(F.col("offset") - previous > 1).select(
        *_PART,
        (previous + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - previous - 1).alias("missing"),
    )


def _seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def late_positions(feed: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Positions whose time is earlier than some position before them in the partition."""
    h = with_prior_max(feed, block)
    return h.where(F.col("timestamp") < F.col("prior_max")).select(
        *_PART, "offset", "timestamp",
        _seconds_between(F.col("prior_max"), F.col("timestamp")).alias("lateness_seconds"),
    )


def lateness_quantiles(
    feed: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Approximate quantiles of lateness over all positions (0 when not late).

    ``percentile_approx`` is a mergeable sketch: each task summarises its
    rows and only the sketches are combined. Rank error is at most
    ``1 / accuracy`` of the position count.
    """
    h = with_prior_max(feed, block)
    lateness = F.greatest(F.lit(0.0), F.coalesce(_seconds_between(F.col("prior_max"), F.col("timestamp")), F.lit(0.0)))
    qs = list(quantiles)
    agg = h.agg(F.percentile_approx(lateness, qs, accuracy).alias("v"))
    return agg.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("lateness_seconds"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.lateness_seconds").cast("double").alias("lateness_seconds"))


def retry_pairs(feed: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Positions repeating the value of the previous position in the partition (a producer retry)."""
    h = with_previous(feed, block)
    return h.where((F.length("value") > 0) & (F.col("value") == F.col("previous.value"))).select(
        *_PART, "offset",
        F.col("previous.offset").alias("previous_offset"),
        F.timestamp_diff("MILLISECOND", F.col("previous.timestamp"), F.col("timestamp")).alias("delay_ms"),
    )


def partition_summary(feed: DataFrame) -> DataFrame:
    """Per topic partition: messages, distinct positions, offset and time range, empty values."""
    return feed.groupBy(*_PART).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("offset").alias("positions"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
        F.count_if(F.col("value").isNull() | (F.length("value") == 0)).alias("null_values"),
    )
