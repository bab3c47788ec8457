"""Load cycles: every layer brought up to date for one load time, and replays of the schedule."""

from __future__ import annotations

import dataclasses
import datetime
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.time import ts_literal
from tierflow.operators.counts import layer_counts
from tierflow.plans import files
from tierflow.plans.loads import LoadMetrics, finish_raw, load_presentation, load_raw, load_schedule, write_next_raw
from tierflow.plans.publish import Reconciliation, publish_production
from tierflow.plans.store import DUPLICATE_LOG, PRESENTATION, PRODUCTION, RAW, STAGING, LayerStore
from tierflow.schema import FLOOR, TS

# Messages younger than this may still be in flight when a live cycle starts.
SETTLE_DELAY = datetime.timedelta(seconds=60)


def settled_load_ts(now: datetime.datetime | None = None, delay: datetime.timedelta = SETTLE_DELAY) -> datetime.datetime:
    """Load time for a live cycle: now (UTC) minus a settle delay, so rows still in flight wait for the next cycle."""
    now = now or datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    return now - delay


class CycleFailed(RuntimeError):
    """A cycle stopped at a failed step; later steps did not run."""


@dataclasses.dataclass(frozen=True)
class CycleResult:
    load_ts: datetime.datetime
    raw: LoadMetrics
    presentation: LoadMetrics
    publish: Reconciliation


def run_cycle(
    store: LayerStore,
    load_ts: datetime.datetime,
    floor: datetime.datetime = FLOOR,
    written: Future[LoadMetrics] | None = None,
    after_raw: Callable[[LoadMetrics], None] | None = None,
    published: bool = False,
) -> CycleResult:
    """Raw load, presentation load, publish: one load time, in that order, stopping at the first failure.

    The raw load may have been ``written`` ahead; ``after_raw`` is called once it is finished.
    If the cycle before has just ``published``, production keeps its rows and gets the new load.
    """
    try:
        raw = load_raw(store, load_ts, floor) if written is None else finish_raw(store, written.result())
        if after_raw:
            after_raw(raw)
        presentation = load_presentation(store, load_ts, floor)
        publish = publish_production(store, since=presentation.mark if published else None)
    except Exception as err:
        raise CycleFailed(f"load cycle for {load_ts} failed: {err}") from err
    return CycleResult(load_ts, raw, presentation, publish)


def count_report(store: LayerStore) -> DataFrame:
    """One row of counts over the five tables of the store."""
    return layer_counts(
        store.spark,
        store.production(),
        store.read(PRESENTATION),
        store.read(RAW),
        store.read(STAGING),
        store.read(DUPLICATE_LOG),
    )


def named_layers(spark: SparkSession, database: str) -> DataFrame:
    """The five layers of a database read by name: one row each with its rows, greatest stamp and columns."""
    reports = []
    for layer in (STAGING, RAW, DUPLICATE_LOG, PRESENTATION, PRODUCTION):
        table = spark.sql(f"SELECT * FROM {database}.{layer}")
        columns = F.array(*[F.lit(c) for c in table.columns])
        counts = table.agg(F.count(F.lit(1)).alias("rows"), F.max(TS).alias("latest_ts"))
        reports.append(counts.select(F.lit(layer).alias("layer"), "rows", "latest_ts", columns.alias("columns")))
    return reduce(DataFrame.unionByName, reports)


CYCLE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("cycle_id", T.LongType()),
        T.StructField("load_ts", T.TimestampNTZType()),
        T.StructField("raw_added", T.LongType()),
        T.StructField("duplicate_groups", T.LongType()),
        T.StructField("presentation_added", T.LongType()),
        T.StructField("production_rows", T.LongType()),
    ]
)


def scheduled_after(cycles: DataFrame, mark: datetime.datetime) -> list[tuple[int, datetime.datetime]]:
    """Scheduled (cycle_id, load_ts) after ``mark``, in load order. The schedule is a few rows a day."""
    rows = cycles.where(F.col("load_ts") > ts_literal(mark)).orderBy("load_ts", "cycle_id").select("cycle_id", "load_ts").collect()
    return [(r["cycle_id"], r["load_ts"]) for r in rows]


def _unfinished(store: LayerStore, raw_mark: datetime.datetime, floor: datetime.datetime) -> bool:
    """Whether presentation or production lacks rows of raw's newest load."""
    return store.mark(PRESENTATION, floor) < raw_mark or store.production().count() != store.read(PRESENTATION).count()


def replay_cycles(store: LayerStore, cycles: DataFrame, floor: datetime.datetime = FLOOR) -> DataFrame:
    """Run the cycle for every scheduled load time after raw's mark, in order (a backfill).

    Given staging rows are first laid out by date, so that no cycle reads all
    of them. Layers are written after every cycle, and a rerun resumes from the
    layers' own marks. A cycle that stopped after its raw load is finished by
    the next one, or by itself if it was the last. Stops at the first failed
    cycle. Returns one row per cycle run: what it added and production's size
    afterwards.
    """
    spark: SparkSession = store.spark
    mark = store.mark(RAW, floor)
    due = scheduled_after(cycles, mark)
    if not due and _unfinished(store, mark, floor):
        due = [(cycles.where(F.col("load_ts") == ts_literal(mark)).agg(F.max("cycle_id")).first()[0], mark)]
    if len(due) > 1:
        store.date_given_staging()
    report = []
    # While a cycle fills presentation and publishes, the next one's raw load is written, unseen until its turn.
    with ThreadPoolExecutor(1) as ahead:
        written = ahead.submit(write_next_raw, store, due[0][1], mark) if due else None
        for (cycle_id, load_ts), following in zip(due, [*due[1:], None]):
            upcoming: list[Future[LoadMetrics]] = []

            def write_ahead(raw: LoadMetrics, following=following, upcoming=upcoming) -> None:
                if following:
                    upcoming.append(ahead.submit(write_next_raw, store, following[1], raw.load_ts if raw.written else raw.mark))

            result = run_cycle(store, load_ts, floor, written, write_ahead, published=bool(report))
            written = upcoming[0] if upcoming else None
            loaded = (result.raw.written, result.raw.duplicate_groups, result.presentation.written, result.publish.target_count)
            report.append((cycle_id, load_ts, *loaded))
    return spark.createDataFrame(report, CYCLE_REPORT_SCHEMA)


def reload_since(store: LayerStore, since: datetime.datetime, cycles: DataFrame, floor: datetime.datetime = FLOOR) -> Reconciliation:
    """Take back every load after ``since``, run the scheduled ones of that period again, and publish.

    The period ends with raw's newest load when the reload first starts. It is
    noted before anything is removed, so a rerun after a failure finishes the
    same period. Readers of production see its old rows until the publish.
    """
    spark = store.spark
    upto = None
    if files.exists(spark, store.reload_log_path):
        # A note for each start and end: one more start than ends means that a reload broke off.
        notes = store.reload_log().where(F.col("since") == ts_literal(since)).groupBy("upto").agg(F.sum(F.when(F.col("finished"), -1).otherwise(1)).alias("open"))
        upto = notes.where("open > 0").agg(F.max("upto")).first()[0]
    if upto is None:
        upto = store.mark(RAW, floor)
        store.record_reload(since, upto, finished=False)
    for layer in (PRESENTATION, DUPLICATE_LOG, RAW):
        store.drop_loads(layer, after=since)
    load_schedule(store, [ts for _, ts in scheduled_after(cycles, since) if ts <= upto], floor)
    result = publish_production(store)
    store.record_reload(since, upto, finished=True)
    return result


def backfill(store: LayerStore, cycles: DataFrame, floor: datetime.datetime = FLOOR) -> DataFrame:
    """Replay the whole schedule into a store whose layers start empty; returns the final counts."""
    replay_cycles(store, cycles, floor)
    return count_report(store)
