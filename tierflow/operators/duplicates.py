"""Duplicate audits.

A duplicate group is a set of two or more rows equal on the five payload
columns within one load. Values compare exactly (case, spacing and Unicode
form matter) and NULL equals NULL, which is exactly how ``groupBy`` keys
behave. Duplicates are reported and logged, never removed.

Every grouping here is a hash aggregate with a map-side partial step, so a
payload (or uid) that holds a large share of all rows is combined before
the shuffle and never lands in one task whole.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.operators.increments import as_ts_col, increment
from tierflow.schema import PAYLOAD, TS


def duplicate_groups(df: DataFrame, keys: Sequence[str] = PAYLOAD + (TS,)) -> DataFrame:
    """Groups of two or more equal rows, with their size in ``count``.

    Over a restamped increment the stamp is constant, so grouping on all six
    columns groups on the payload.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def duplicate_total(groups: DataFrame) -> DataFrame:
    """One row: number of groups and of surplus rows. Zeros when there are none."""
    return groups.agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def log_rows(groups: DataFrame, ts: str = TS) -> DataFrame:
    """Duplicate-log rows: one (uid, stamp) per group, no distinct."""
    return groups.select("uid", ts)


def worst_first(groups: DataFrame, n: int = 20, keys: Sequence[str] = PAYLOAD) -> DataFrame:
    """The ``n`` largest groups, largest first, ties broken by the keys.

    Strings order by Unicode code points with NULL first. The limit runs as a
    distributed top-k; only ``n`` rows reach the final ranking.
    """
    order = [F.col("count").desc()] + [F.col(k).asc_nulls_first() for k in keys]
    top = groups.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *keys, "count"
    )


def duplicates_all_at_once(
    staging: DataFrame, lower: datetime.datetime, upper: datetime.datetime, keys: Sequence[str] = PAYLOAD, ts: str = TS
) -> DataFrame:
    """Duplicate groups as if every staging row in ``(lower, upper]`` were one load."""
    return (
        increment(staging, lower, upper, ts)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("count"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
        .where(F.col("count") > 1)
    )


def repeat_uids_across_loads(raw: DataFrame, ts: str = TS) -> DataFrame:
    """uids raw received in two or more loads: per uid, loads, rows and first/last load."""
    per_load = raw.where(F.col("uid").isNotNull()).groupBy("uid", ts).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_load.groupBy("uid")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.sum("n").cast("bigint").alias("rows"),
            F.min(ts).alias("first_load"),
            F.max(ts).alias("last_load"),
        )
        .where(F.col("loads") > 1)
    )


def duplicate_log_summary(log: DataFrame, ts: str = TS) -> DataFrame:
    """Per load stamp of the log: rows, distinct uids, NULL-uid rows and repeated rows."""
    pairs = log.groupBy(ts, "uid").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(ts).agg(
        F.sum("n").cast("bigint").alias("log_rows"),
        F.count("uid").alias("distinct_uids"),
        F.coalesce(F.sum(F.when(F.col("uid").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_uid_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def audit_log_against_raw(raw: DataFrame, log: DataFrame, keys: Sequence[str] = PAYLOAD, ts: str = TS) -> DataFrame:
    """Per load stamp: duplicate groups present in raw beside the log rows for that load."""
    raw_groups = (
        raw.groupBy(ts, *keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .select(ts, F.lit(1).alias("g"), F.lit(0).alias("l"))
    )
    logged = log.select(ts, F.lit(0).alias("g"), F.lit(1).alias("l"))
    return (
        raw_groups.unionByName(logged)
        .groupBy(ts)
        .agg(F.sum("g").cast("bigint").alias("raw_groups"), F.sum("l").cast("bigint").alias("log_rows"))
        .withColumn("excess_log_rows", F.col("log_rows") - F.col("raw_groups"))
    )


def unloaded_rows(staging: DataFrame, raw: DataFrame, mark, keys: Sequence[str] = PAYLOAD, ts: str = TS) -> DataFrame:
    """Payloads staged at or before ``mark`` that raw holds fewer times, with how many are missing.

    Compared on the payload only, as raw restamps rows. One shuffle: both
    sides are tagged, unioned and counted per payload.
    """
    s = staging.where(F.col(ts).isNotNull() & (F.col(ts) <= as_ts_col(mark))).select(
        *keys, F.lit(1).alias("s"), F.lit(0).alias("r")
    )
    r = raw.select(*keys, F.lit(0).alias("s"), F.lit(1).alias("r"))
    counted = s.unionByName(r).groupBy(*keys).agg(F.sum("s").alias("s"), F.sum("r").alias("r"))
    return counted.where(F.col("s") > F.col("r")).select(*keys, (F.col("s") - F.col("r")).cast("bigint").alias("missing"))


#: Rows that one step of ``missed_rows`` makes of one row.
_COPIES = 10_000


def missed_rows(staging: DataFrame, raw: DataFrame, keys: Sequence[str] = PAYLOAD) -> DataFrame:
    """The payloads that ``staging`` has more often than ``raw``, as many times as raw lacks them.

    A payload missing many times is multiplied in two steps, with its parts
    dealt to other tasks between them.
    """
    s = staging.select(*keys, F.lit(1).alias("n"))
    r = raw.select(*keys, F.lit(-1).alias("n"))
    lacking = s.unionByName(r).groupBy(*keys).agg(F.sum("n").alias("missing")).where("missing > 0")
    parts = lacking.withColumn("part", F.explode(F.expr(f"sequence(0, (missing - 1) div {_COPIES})")))
    parts = parts.repartition(*keys, "part")
    size = F.least(F.lit(_COPIES), F.col("missing") - F.col("part") * _COPIES)
    return parts.select(*keys, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("copy")).select(*keys)
