"""High-water marks and increments.

A layer's mark is the greatest ``create_ts`` it holds, or the floor when it
is empty. A load takes the source rows with ``mark < create_ts <= load_ts``
(strict below, so rows equal to the mark or with NULL stamps are never
taken; bounded above, so consecutive increments never overlap) and then
restamps them with the load time. The filter always runs on the original
stamp, before the restamp.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.time import floor_literal, ts_literal
from tierflow.schema import FLOOR, PAYLOAD, TS


def mark_frame(target: DataFrame, ts: str = TS, floor: datetime.datetime = FLOOR) -> DataFrame:
    """One row, one column ``mark``: ``coalesce(max(ts), floor)``."""
    return target.agg(F.coalesce(F.max(ts), floor_literal(floor)).alias("mark"))


def mark_of(target: DataFrame, ts: str = TS, floor: datetime.datetime = FLOOR) -> Column:
    """The mark as a scalar subquery, for use inside a lazy plan."""
    return mark_frame(target, ts, floor).scalar()


def collect_mark(target: DataFrame, ts: str = TS, floor: datetime.datetime = FLOOR) -> datetime.datetime:
    """The mark as a Python value: read once, before any write, and reused."""
    return mark_frame(target, ts, floor).first()["mark"]


def as_ts_col(v: Column | datetime.datetime) -> Column:
    return ts_literal(v) if isinstance(v, datetime.datetime) else v


def increment(
    source: DataFrame, mark: Column | datetime.datetime, upto: Column | datetime.datetime, ts: str = TS
) -> DataFrame:
    """Source rows with ``mark < ts <= upto``. Pushed into the Parquet scan."""
    return source.where((F.col(ts) > as_ts_col(mark)) & (F.col(ts) <= as_ts_col(upto)))


def restamp(df: DataFrame, load_ts: Column | datetime.datetime, cols: Sequence[str] = PAYLOAD, ts: str = TS) -> DataFrame:
    """Keep ``cols`` and replace the stamp with one load time for the whole load."""
    return df.select(*[F.col(c) for c in cols], as_ts_col(load_ts).alias(ts))


def next_increment(
    source: DataFrame,
    target: DataFrame,
    load_ts: datetime.datetime,
    floor: datetime.datetime = FLOOR,
    cols: Sequence[str] = PAYLOAD,
    ts: str = TS,
) -> DataFrame:
    """Rows the next load would take from ``source`` into ``target``, restamped. Writes nothing."""
    return restamp(increment(source, mark_of(target, ts, floor), load_ts, ts), load_ts, cols, ts)
