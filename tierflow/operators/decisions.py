"""Decision flags: classification and the reports built on it."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.flags import good_decision_flag, is_good_decision
from tierflow.schema import TS
from tierflow.session import new_run_dir


def present(df: DataFrame, ts: str = TS) -> DataFrame:
    """Flag every row's decision and narrow to the presentation columns.

    Rows are flagged, never filtered; address, city and zipcode are dropped,
    so a scan feeding this reads only uid, decision and the stamp.
    """
    return df.select("uid", "decision", good_decision_flag("decision").alias("is_good_decision"), ts)


def flag_counts(presentation: DataFrame) -> DataFrame:
    """Rows per stored flag value (NULL is its own group)."""
    return presentation.groupBy("is_good_decision").agg(F.count(F.lit(1)).alias("rows"))


def flag_counts_by_load(presentation: DataFrame, ts: str = TS) -> DataFrame:
    """Per presentation load: rows flagged true, false, NULL and anything else, with the good share."""
    flag = F.col("is_good_decision")
    return presentation.groupBy(ts).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(flag == "true").alias("true_rows"),
        F.count_if(flag == "false").alias("false_rows"),
        F.count_if(flag.isNull()).alias("null_rows"),
        F.count_if(~flag.isin("true", "false")).alias("other_rows"),
    ).withColumn("good_share", F.col("true_rows") / F.col("rows"))


def decision_mix_by_city(raw: DataFrame) -> DataFrame:
    """Per stored city value: rows, rows with a good decision, rows without a decision."""
    return raw.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_good_decision("decision")).alias("good_rows"),
        F.count_if(F.col("decision").isNull()).alias("null_decision_rows"),
    )


def good_rate_by_day(staging: DataFrame, ts: str = TS) -> DataFrame:
    """Per UTC message date: volume, good rows, rows with a decision and the good rate."""
    return (
        staging.groupBy(F.to_date(ts).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_good_decision("decision")).alias("good_rows"),
            F.count("decision").alias("flagged_rows"),
        )
        .withColumn(
            "good_rate",
            F.when(F.col("flagged_rows") > 0, F.col("good_rows") / F.col("flagged_rows")),
        )
    )


def flag_mismatches(presentation: DataFrame, production: DataFrame, ts: str = TS) -> DataFrame:
    """Rows of either layer whose stored flag differs from the rule (NULL vs value differs)."""

    def check(df: DataFrame, layer: str) -> DataFrame:
        expected = good_decision_flag("decision")
        return df.select(
            F.lit(layer).alias("layer"), "uid", "decision", "is_good_decision", expected.alias("expected"), ts
        ).where(~F.col("is_good_decision").eqNullSafe(F.col("expected")))

    return check(presentation, "presentation").unionByName(check(production, "production"))


def latest_flag_per_uid(presentation: DataFrame, ts: str = TS) -> DataFrame:
    """Per non-NULL uid: latest load, its rows in that load and whether any is good.

    Two partially aggregated steps (per uid and load, then per uid the values
    of the greatest load), so a hot uid is combined map-side instead of being
    sorted in one window task.
    """
    per_load = (
        presentation.where(F.col("uid").isNotNull())
        .groupBy("uid", ts)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.col("is_good_decision").eqNullSafe("true")).alias("good"),
        )
    )
    return per_load.groupBy("uid").agg(
        F.max(ts).alias("last_load"),
        F.max_by("n", ts).alias("rows_at_last_load"),
        F.max_by("good", ts).alias("any_good"),
    )


_RUNS = "uid string, decision string, valid_from timestamp_ntz, valid_to timestamp_ntz, messages bigint, opens boolean, closes boolean"
_RUN_COLUMNS = [column.split()[0] for column in _RUNS.split(", ")]


def _differ(values: pa.Array) -> np.ndarray:
    """Whether each value differs from the one before it; the first does not."""
    return np.append(False, pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The periods among the rows of one task, which come by uid, time and decision.

    The first period ``opens`` the task and the last one ``closes`` it: these
    may go on in the tasks beside it. A batch leaves its last period to the next.
    """
    last, opens = None, True

    def out(uids: pa.Array, decisions: pa.Array, begins: pa.Array, ends: pa.Array, messages: np.ndarray, closes: bool) -> pa.RecordBatch:
        nonlocal opens
        edges = (np.arange(len(uids)) == 0) & opens, np.full(len(uids), closes)
        opens = False
        return pa.RecordBatch.from_arrays([uids, decisions, begins, ends, pa.array(messages), *map(pa.array, edges)], names=_RUN_COLUMNS)

    for batch in batches:
        if not batch.num_rows:
            continue
        uids, times, decisions = batch.column(0), batch.column(1), batch.column(2)
        weights = np.ones(batch.num_rows, np.int64)
        if last:
            # The period so far stands before the batch as one row, at the time of its last message.
            uids, times, decisions = (pa.concat_arrays(pair) for pair in zip((last[0], last[3], last[1]), (uids, times, decisions)))
            weights = np.append(last[4], weights)
        # Of different decisions at the same time only the first counts.
        moments = _differ(uids) | _differ(times)
        moments[0] = True
        codes = decisions.dictionary_encode().indices.to_numpy()
        kept = np.flatnonzero(codes == codes[np.flatnonzero(moments)[np.cumsum(moments) - 1]])
        uids, times, decisions, codes = *(x.take(pa.array(kept)) for x in (uids, times, decisions)), codes[kept]
        others = _differ(uids)
        starts = np.flatnonzero(others | np.append(True, codes[1:] != codes[:-1]))
        messages = np.add.reduceat(weights[kept], starts)
        owners, values, begins = (x.take(pa.array(starts)) for x in (uids, decisions, times))
        if last:
            begins = pa.concat_arrays([last[2], begins[1:]])
        if len(starts) > 1:
            ends = pc.if_else(pa.array(others[starts[1:]]), pa.scalar(None, times.type), begins[1:])
            yield out(owners[:-1], values[:-1], begins[:-1], ends, messages[:-1], False)
        last = owners[-1:], values[-1:], begins[-1:], times[-1:], messages[-1:]
    if last:
        yield out(*last[:3], pa.nulls(1, last[2].type), last[4], True)


def _joined(runs: DataFrame) -> DataFrame:
    """Join periods that tasks have cut: at most two rows for each task.

    A row that ``opens`` its task goes on with the one before it if that has
    the same uid and decision. ``valid_to`` is where the row after it begins,
    which may be known before.
    """
    order = Window.partitionBy("uid").orderBy("valid_from")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = runs.select(
        "*",
        F.lag("decision").over(order).alias("previous"),
        F.lag("valid_to").over(order).alias("ended"),
        (F.sum("messages").over(upto) - F.col("messages")).alias("before"),
        F.sum("messages").over(whole).alias("total"),
        F.last("valid_to").over(whole).alias("end"),
    )
    starts = placed.where(~F.col("opens") | ~F.col("decision").eqNullSafe(F.col("previous")))
    return starts.select(
        "uid", "decision", "valid_from",
        F.coalesce(F.lead("ended").over(order), F.lead("valid_from").over(order), "end").alias("valid_to"),
        (F.coalesce(F.lead("before").over(order), "total") - F.col("before")).alias("messages"),
    )


def decision_history(staging: DataFrame, ts: str = TS, unit: str = "day") -> DataFrame:
    """Per uid, the periods in which its decision stayed the same, with their number of messages.

    Letter case is ignored. Of different decisions at the same time only the
    first in code point order counts. ``valid_to`` is NULL for a uid's last
    period. Rows without uid, decision or time are left out. ``unit`` is the
    span of time of a uid that stays in one task; a frequent uid is cut between
    such spans. Each task's periods are written to the shared folder, and only
    those at its two ends are compared with those of other tasks.
    """
    known = staging.where(F.col("uid").isNotNull() & F.col("decision").isNotNull() & F.col(ts).isNotNull())
    rows = known.select("uid", ts, F.upper("decision").alias("decision")).repartitionByRange("uid", F.date_trunc(unit, ts))
    path = new_run_dir(staging.sparkSession, "decision-periods")
    rows.sortWithinPartitions("uid", ts, "decision").mapInArrow(_runs, _RUNS).write.parquet(path)
    runs, cut = staging.sparkSession.read.schema(_RUNS).parquet(path), F.col("opens") | F.col("closes")
    return runs.where(~cut).drop("opens", "closes").unionByName(_joined(runs.where(cut)))


@F.pandas_udf(T.StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Unicode NFC, for which Spark has no function."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def _common_form(text: str) -> Column:
    """Composed accents, lower case, runs of white space and commas as one space, nothing around it."""
    # ASCII text is composed already and need not go to Python.
    composed = F.coalesce(_composed(F.when(F.col(text).rlike(r"[^\x00-\x7F]"), F.col(text))), F.col(text))
    return F.trim(F.regexp_replace(F.lower(composed), "[ \\t\\n\\r,]+", " "))


def contradictory_addresses(raw: DataFrame, ts: str = TS) -> DataFrame:
    """Addresses, however written, that have both good and other decisions: rows and latest load of each kind.

    Rows are counted per spelling first, so that each spelling is brought to its common form once.
    """
    good = good_decision_flag("decision") == "true"
    spellings = (
        raw.where(F.col("address").isNotNull() & F.col("city").isNotNull() & F.col("decision").isNotNull())
        .groupBy("address", "city")
        .agg(
            F.count_if(good).alias("good"),
            F.count_if(~good).alias("other"),
            F.max(F.when(good, F.col(ts))).alias("last_good"),
            F.max(F.when(~good, F.col(ts))).alias("last_other"),
        )
    )
    return (
        spellings.select(_common_form("address").alias("address"), _common_form("city").alias("city"), "good", "other", "last_good", "last_other")
        .where((F.col("address") != "") & (F.col("city") != ""))
        .groupBy("address", "city")
        .agg(
            F.sum("good").alias("good_rows"),
            F.sum("other").alias("other_rows"),
            F.max("last_good").alias("last_good_load"),
            F.max("last_other").alias("last_other_load"),
        )
        .where((F.col("good_rows") > 0) & (F.col("other_rows") > 0))
    )
