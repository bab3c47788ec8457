"""Intermediate results that several later steps read, and filters of fixed size over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.session import new_run_dir

#: Spark's bitmap functions keep this many bits in a bitmap of 4 KB.
BITS = 32_768
#: At most so many bitmaps: 8 MB in all, whatever the input.
BITMAPS = 2_048


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows, written to the folder that the cluster shares and read back.

    Later steps then start from files that survive the loss of an executor,
    and the work behind the rows is done once.
    """
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def place(*columns: Column | str) -> Column:
    """The bit that stands for these values in a filter made by ``bit_filter``."""
    return F.pmod(F.xxhash64(*columns), F.lit(BITS * BITMAPS))


def bit_filter(places: DataFrame) -> DataFrame:
    """A filter over the column ``place``, small enough to send to every task whatever the number of rows."""
    return places.groupBy(F.bitmap_bucket_number("place").alias("bitmap")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))


def with_likely(rows: DataFrame, filters: DataFrame) -> DataFrame:
    """Add ``likely``: true for every row whose ``place`` the filter holds, and for few others."""
    byte = F.expr("cast(conv(hex(substring(bits, cast(bitmap_bit_position(place) div 8 as int) + 1, 1)), 16, 10) as int)")
    there = byte.bitwiseAND(F.expr("shiftleft(1, cast(bitmap_bit_position(place) % 8 as int))")) != 0
    joined = rows.join(F.broadcast(filters), F.bitmap_bucket_number("place") == F.col("bitmap"), "left")
    return joined.select(*rows.columns, F.coalesce(there, F.lit(False)).alias("likely"))
