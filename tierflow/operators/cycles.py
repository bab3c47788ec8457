"""Load schedule, pending work and skew reports."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.time import ts_literal
from tierflow.operators.increments import mark_of
from tierflow.schema import FLOOR, PAYLOAD, TS


def _hour(c) -> Column:
    """Whole hours since the epoch: the bucket key of the range join."""
    return F.timestamp_diff("HOUR", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), c)


def cycle_windows(cycles: DataFrame) -> DataFrame:
    """Each cycle with the stamp range it is the first to see: ``(prev_load_ts, load_ts]``.

    The first cycle has no lower end. The schedule is a small dimension (a
    few loads a day), so one ordered window over it is cheap.
    """
    w = Window.orderBy("load_ts", "cycle_id")
    return cycles.select("cycle_id", "load_ts", F.lag("load_ts").over(w).alias("prev_load_ts"))


def assign_cycles(df: DataFrame, cycles: DataFrame, ts: str = TS) -> DataFrame:
    """Adds ``cycle_id`` and ``load_ts``: the cycle with the smallest ``load_ts >= ts``.

    A range join done as an equi-join on the hour bucket: each cycle is
    listed under every hour its range touches, each row probes the hour of
    its stamp (stamps before the first cycle probe the first cycle's hour),
    and the range condition picks the one match. Rows with a NULL stamp or
    later than every cycle get no cycle and are dropped.
    """
    win = cycle_windows(cycles)
    first_load = cycles.agg(F.min("load_ts")).scalar()
    buckets = win.select(
        "cycle_id", "load_ts", "prev_load_ts",
        F.explode(F.sequence(_hour(F.coalesce("prev_load_ts", "load_ts")), _hour(F.col("load_ts")))).alias("hour"),
    )
    probe = df.where(F.col(ts).isNotNull()).withColumn("hour", _hour(F.greatest(F.col(ts), first_load)))
    cond = (
        (probe["hour"] == buckets["hour"])
        & (buckets["prev_load_ts"].isNull() | (probe[ts] > buckets["prev_load_ts"]))
        & (probe[ts] <= buckets["load_ts"])
    )
    return probe.join(buckets, cond, "inner").drop(buckets["hour"]).drop(probe["hour"]).drop("prev_load_ts")


def increment_sizes(staging: DataFrame, cycles: DataFrame, ts: str = TS) -> DataFrame:
    """Per scheduled cycle: staging rows it is the first to see and their distinct payloads."""
    assigned = assign_cycles(staging.select(*PAYLOAD, ts), cycles, ts)
    per_payload = assigned.groupBy("cycle_id", *PAYLOAD).agg(F.count(F.lit(1)).alias("n"))
    per_cycle = per_payload.groupBy("cycle_id").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_payloads")
    )
    return (
        cycles.select("cycle_id", "load_ts")
        .join(per_cycle, "cycle_id", "left")
        .select(
            "cycle_id", "load_ts",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("distinct_payloads", F.lit(0)).cast("bigint").alias("distinct_payloads"),
        )
    )


def load_delays(staging: DataFrame, cycles: DataFrame, floor: datetime.datetime = FLOOR, ts: str = TS) -> DataFrame:
    """Per scheduled load: its staging rows and exact quantiles of their wait from message time to load time, in seconds.

    Rows are first counted per delay, of which a load has at most one for each
    second since the load before, so no task orders single rows.
    """
    assigned = assign_cycles(staging.select(ts).where(F.col(ts) > ts_literal(floor)), cycles, ts)
    counts = assigned.groupBy("load_ts", F.timestamp_diff("SECOND", F.col(ts), F.col("load_ts")).alias("delay")).agg(
        F.count(F.lit(1)).alias("n")
    )
    load = Window.partitionBy("load_ts")
    ranked = counts.withColumn("upto", F.sum("n").over(load.orderBy("delay"))).withColumn("total", F.sum("n").over(load))
    delays = ranked.groupBy("load_ts").agg(
        F.sum("n").alias("rows"),
        *[F.min(F.when(F.col("upto") * 100 >= F.col("total") * p, F.col("delay"))).alias(f"p{p}_seconds") for p in (50, 90, 99)],
        F.max("delay").alias("max_seconds"),
    )
    return cycles.select("load_ts").distinct().join(delays, "load_ts", "left").fillna(0, "rows")


def pending_counts(
    source: DataFrame, target: DataFrame, hop: str, load_ts: datetime.datetime, floor: datetime.datetime = FLOOR, ts: str = TS
) -> DataFrame:
    """One hop: the target's mark and the source rows pending, future, behind and NULL-stamped."""
    mark = mark_of(target, ts, floor)
    t, upto = F.col(ts), ts_literal(load_ts)
    return source.agg(
        F.count_if((t > mark) & (t <= upto)).alias("pending_rows"),
        F.count_if(t > upto).alias("future_rows"),
        F.count_if(t <= mark).alias("behind_rows"),
        F.count_if(t.isNull()).alias("null_rows"),
    ).select(F.lit(hop).alias("hop"), mark.alias("target_mark"), "*")


def hot_keys(df: DataFrame, key: str = "uid", n: int = 20) -> DataFrame:
    """The ``n`` most frequent non-NULL keys with their share of all rows (NULLs in the total)."""
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        key,
        "rows",
        (F.col("rows") / total).alias("share"),
    )


def approx_distinct_by_load(raw: DataFrame, key: str = "uid", rsd: float = 0.01, ts: str = TS) -> DataFrame:
    """Per load stamp: exact rows and a HyperLogLog++ estimate of distinct keys.

    The sketch is fixed-size per group and merges across tasks, so no
    distinct set is ever built; ``rsd`` 1% keeps each estimate well inside 5%.
    """
    return raw.groupBy(ts).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).cast("double").alias("distinct_uids_estimate"),
    )


