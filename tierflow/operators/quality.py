"""Data-quality reports over staging: value profile and record validation."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.time import ts_literal
from tierflow.schema import FLOOR, PAYLOAD, TS

# Whitespace that counts as padding at either end of a value.
PADDING = " \t\n"


def value_profile(staging: DataFrame, cols: Sequence[str] = PAYLOAD) -> DataFrame:
    """Per payload column: rows, NULLs, empty and padded strings, distinct values, longest value.

    The columns are unpivoted and counted per (column, value) first, a
    partially aggregated step, so distinct counts never need one
    ``count(distinct)`` expansion per column.
    """
    long = staging.select(*cols).unpivot([], list(cols), "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    pad = rf"\A[{PADDING}]|[{PADDING}]\z".replace("\t", "\\t").replace("\n", "\\n")
    v = F.col("value")
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(v == "", F.col("n"))), F.lit(0)).cast("bigint").alias("empties"),
        F.coalesce(F.sum(F.when((v != "") & v.rlike(pad), F.col("n"))), F.lit(0)).cast("bigint").alias("padded"),
        F.count(v).alias("distinct_values"),
        F.max(F.char_length(v)).cast("bigint").alias("max_chars"),
    )
    # An empty table has a row for each column too.
    names = staging.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, cols))).alias("column_name"))
    return names.join(profile, "column_name", "left").fillna(0, ["rows", "nulls", "empties", "padded", "distinct_values"])


def record_problems(decision_codes: Sequence[str] = ("A", "B", "C", "a", "b", "c"), floor: datetime.datetime = FLOOR):
    """Array of rule codes a staging row breaks, in a fixed order (empty when none)."""
    uid, decision, ts = F.col("uid"), F.col("decision"), F.col(TS)
    checks = [
        F.when(uid.isNull(), F.lit("uid_null")),
        F.when(uid.isNotNull() & ~uid.rlike(r"\A[0-9]{1,7}\z"), F.lit("uid_format")),
        F.when(decision.isNull(), F.lit("decision_null")),
        F.when(decision.isNotNull() & ~decision.isin(*decision_codes), F.lit("decision_value")),
        F.when(ts.isNull(), F.lit("create_ts_null")),
        F.when(ts.isNotNull() & (ts <= ts_literal(floor)), F.lit("create_ts_floor")),
    ]
    return F.filter(F.array(*checks), lambda c: c.isNotNull())


def invalid_records(staging: DataFrame) -> DataFrame:
    """Staging rows breaking at least one rule, with every rule they break."""
    return (
        staging.select(*PAYLOAD, TS, record_problems().alias("problems"))
        .where(F.size("problems") > 0)
    )
