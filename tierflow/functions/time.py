"""Timestamps: layers store UTC wall-clock ``timestamp_ntz`` values.

Topic envelopes carry instants (``timestamp``). Converting through epoch
microseconds keeps the result independent of the session time zone and of
daylight-saving gaps.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tierflow.schema import FLOOR

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_wall_clock(instant: Column | str) -> Column:
    """``timestamp`` instant -> its UTC wall-clock time as ``timestamp_ntz``."""
    col = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.expr(_EPOCH_NTZ))


def utc_instant(wall_clock: Column | str) -> Column:
    """UTC wall-clock ``timestamp_ntz`` -> the ``timestamp`` instant it names."""
    col = F.col(wall_clock) if isinstance(wall_clock, str) else wall_clock
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), col))


def ts_literal(value: datetime.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a naive UTC wall-clock time.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    if value.tzinfo is not None:
        raise ValueError("layer stamps are naive UTC wall-clock times")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def instant_literal(value: datetime.datetime) -> Column:
    """A ``timestamp`` literal for an aware datetime, independent of any time zone setting."""
    if value.tzinfo is None:
        raise ValueError("an instant needs a time zone")
    micros = round(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def floor_literal(floor: datetime.datetime = FLOOR) -> Column:
    return ts_literal(floor)


# Pattern of stamps given as text in settings, such as a floor.
STAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"


def parse_stamp(text: Column | str, pattern: str = STAMP_PATTERN) -> Column:
    """Text -> ``timestamp_ntz`` with an explicit pattern; NULL when the text does not match."""
    col = F.lit(text) if isinstance(text, str) else text
    return F.try_to_timestamp(col, F.lit(pattern)).cast("timestamp_ntz")


def read_stamp(spark: SparkSession, text: str) -> datetime.datetime:
    """A stamp given as text in a setting, as a value; an error when it does not match the pattern."""
    value = spark.range(1).select(parse_stamp(text)).first()[0]
    if value is None:
        raise ValueError(f"not a stamp of the form {STAMP_PATTERN}: {text!r}")
    return value
