"""The two incremental loads: staging -> raw (with the duplicate audit) and raw -> presentation.

Both follow the same steps:

1. Read the target's mark once, as a value, before anything is written
   (the newest load of the target).
2. Take ``mark < create_ts <= load_ts`` from the source. The filter reaches
   the scan: only the source partitions inside the window are listed and
   read (dates for staging, load times for raw), and row-group statistics
   on ``create_ts`` skip the rest.
3. Stop when the increment is empty.
4. Write the increment restamped with ``load_ts`` as the target's partition
   of that time. Row counts are observed while the rows are written, not by
   reading them again.

``load_schedule`` does the same for many load times in one pass over the data.
"""

from __future__ import annotations

import dataclasses
import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tierflow.functions.time import ts_literal
from tierflow.operators.cycles import assign_cycles
from tierflow.operators.decisions import present
from tierflow.operators.duplicates import log_rows, missed_rows
from tierflow.operators.increments import increment, restamp
from tierflow.plans.store import DUPLICATE_LOG, PRESENTATION, RAW, STAGING, LayerStore
from tierflow.schema import FLOOR, PAYLOAD, TS

#: Load times that one pass of ``load_schedule`` covers; the catalog takes the partitions of a pass in one call.
LOADS_PER_PASS = 100


@dataclasses.dataclass(frozen=True)
class LoadMetrics:
    """What one load step read and wrote. ``recovered`` rows are those of ``fetched`` that earlier loads had missed."""

    step: str
    load_ts: datetime.datetime
    mark: datetime.datetime
    fetched: int
    written: int
    duplicate_groups: int | None
    recovered: int = 0


def _count(obs: Observation, name: str = "rows") -> int:
    return int(obs.get.get(name, 0) or 0)


def staging_window(store: LayerStore, mark: datetime.datetime, load_ts: datetime.datetime) -> DataFrame:
    """Staging rows with ``mark < create_ts <= load_ts``, read from the date partitions that can hold them."""
    return increment(store.read_window(STAGING, mark, load_ts), mark, load_ts)


def write_duplicates(store: LayerStore, batch: DataFrame, load_ts: datetime.datetime) -> tuple[int, int]:
    """Write the log of the groups of equal rows in one load's batch; gives its rows and groups. One job counts and writes."""
    read, logged = Observation("batch"), Observation("groups")
    sizes = batch.groupBy(*PAYLOAD, TS).agg(F.count(F.lit(1)).alias("count")).observe(read, F.sum("count").alias("rows"))
    store.write_load(DUPLICATE_LOG, log_rows(sizes.where("count > 1").observe(logged, F.count(F.lit(1)).alias("rows"))), load_ts)
    return _count(read), _count(logged)


def write_raw(store: LayerStore, rows: DataFrame, load_ts: datetime.datetime, mark: datetime.datetime) -> LoadMetrics:
    """Write the duplicate log and the rows of a raw load. Readers see neither before ``finish_raw``."""
    # Both jobs read the increment, so it is kept until the load is over.
    batch = restamp(rows, load_ts).persist()
    try:
        fetched, groups = write_duplicates(store, batch, load_ts)
        if not fetched:
            return LoadMetrics("raw", load_ts, mark, 0, 0, 0)
        written = Observation("written")
        store.write_load(RAW, batch.observe(written, F.count(F.lit(1)).alias("rows")), load_ts)
        return LoadMetrics("raw", load_ts, mark, fetched, _count(written), groups)
    finally:
        batch.unpersist()


def finish_raw(store: LayerStore, load: LoadMetrics) -> LoadMetrics:
    """Let readers see a written raw load, its log first."""
    if load.written:
        # A load that broke off between log and raw may have left its log.
        store.drop_loads(DUPLICATE_LOG, after=load.mark)
        store.add_loads(DUPLICATE_LOG, [load.load_ts] if load.duplicate_groups else [])
        store.add_loads(RAW, [load.load_ts])
    return load


def write_next_raw(store: LayerStore, load_ts: datetime.datetime, mark: datetime.datetime) -> LoadMetrics:
    """Write the raw load of the staging rows after ``mark``, up to ``load_ts``."""
    if load_ts <= mark:
        return LoadMetrics("raw", load_ts, mark, 0, 0, 0)
    return write_raw(store, staging_window(store, mark, load_ts), load_ts, mark)


def load_raw(store: LayerStore, load_ts: datetime.datetime, floor: datetime.datetime = FLOOR) -> LoadMetrics:
    """Load new staging rows into raw, logging the increment's duplicate groups first.

    Duplicates are logged and still loaded. Both writes replace what an
    earlier attempt at the same load left, so a retry never doubles rows.
    """
    return finish_raw(store, write_next_raw(store, load_ts, store.mark(RAW, floor)))


def load_raw_with_missed(store: LayerStore, load_ts: datetime.datetime, floor: datetime.datetime = FLOOR) -> LoadMetrics:
    """The same, together with earlier staging rows that raw never received, such as late arrivals.

    A staging row up to the mark was missed if raw has its payload less often
    than staging, whatever the times. Compares all of staging with all of raw,
    so it belongs in a nightly load rather than in every one.
    """
    mark = store.mark(RAW, floor)
    if load_ts <= mark:
        return LoadMetrics("raw", load_ts, mark, 0, 0, 0)
    missed = Observation("missed")
    earlier = store.read_records(STAGING).where(F.col(TS) <= ts_literal(mark))
    rows = missed_rows(earlier, store.read_records(RAW)).observe(missed, F.count(F.lit(1)).alias("rows"))
    both = staging_window(store, mark, load_ts).select(*PAYLOAD).unionByName(rows)
    return dataclasses.replace(finish_raw(store, write_raw(store, both, load_ts, mark)), recovered=_count(missed))


def load_presentation(store: LayerStore, load_ts: datetime.datetime, floor: datetime.datetime = FLOOR) -> LoadMetrics:
    """Load new raw rows into presentation, flagging each decision.

    Reads only uid, decision and create_ts from raw; rows are flagged and
    never filtered.
    """
    mark = store.mark(PRESENTATION, floor)
    if load_ts <= mark:
        return LoadMetrics("presentation", load_ts, mark, 0, 0, None)
    batch = increment(store.read_window(RAW, mark, load_ts).select("uid", "decision", TS), mark, load_ts)
    fetched, written = Observation("fetched"), Observation("written")
    rows = present(
        restamp(batch.observe(fetched, F.count(F.lit(1)).alias("rows")), ts_literal(load_ts), cols=("uid", "decision"))
    ).observe(written, F.count(F.lit(1)).alias("rows"))
    store.write_load(PRESENTATION, rows, load_ts)
    if _count(fetched):
        store.add_loads(PRESENTATION, [load_ts])
    return LoadMetrics("presentation", load_ts, mark, _count(fetched), _count(written), None)


def present_without_duplicates(store: LayerStore) -> None:
    """Rebuild presentation from all of raw, taking each group of equal raw rows once.

    Rows keep raw's load times, so later presentation loads go on from there.
    """
    store.replace_rows(PRESENTATION, present(store.read_records(RAW).distinct()))


def _stamped(store: LayerStore, rows: DataFrame, due: list[datetime.datetime]) -> DataFrame:
    """Each row with the first load time that takes it."""
    times = store.spark.createDataFrame(list(enumerate(due)), "cycle_id long, load_ts timestamp_ntz")
    return assign_cycles(rows, times).drop(TS, "cycle_id").withColumnRenamed("load_ts", TS)


def load_schedule(store: LayerStore, load_times: Iterable[datetime.datetime], floor: datetime.datetime = FLOOR) -> list[LoadMetrics]:
    """Run the raw and presentation loads for many load times, such as a backlog, and give what each wrote.

    The layers then hold what single loads in ascending order would have
    written: each row under the first load time that takes it, duplicates
    logged load by load. But staging is read once for LOADS_PER_PASS loads
    instead of once for each. Each pass is visible in a layer as a whole or not
    at all, and a rerun goes on from the layers' marks.
    """
    times = sorted(set(load_times))
    metrics = []
    for at in range(0, len(times), LOADS_PER_PASS):
        metrics += _raw_pass(store, times[at : at + LOADS_PER_PASS], floor)
        metrics += _presentation_pass(store, times[at : at + LOADS_PER_PASS], floor)
    return metrics


def _raw_pass(store: LayerStore, times: list[datetime.datetime], floor: datetime.datetime) -> list[LoadMetrics]:
    mark = store.mark(RAW, floor)
    due = [t for t in times if t > mark]
    if not due:
        return []
    store.drop_loads(DUPLICATE_LOG, after=mark)
    batch = _stamped(store, staging_window(store, mark, due[-1]).select(*PAYLOAD, TS), due).persist()
    try:
        sizes = batch.groupBy(*PAYLOAD, TS).agg(F.count(F.lit(1)).alias("count"))
        # One row for each load time.
        loads = sizes.groupBy(TS).agg(F.sum("count").alias("rows"), F.count_if(F.col("count") > 1).alias("groups")).orderBy(TS).collect()
        if loads:
            store.write_loads(DUPLICATE_LOG, log_rows(sizes.where("count > 1")))
            store.write_loads(RAW, batch)
        store.add_loads(DUPLICATE_LOG, [r[TS] for r in loads if r["groups"]])
        store.add_loads(RAW, [r[TS] for r in loads])
    finally:
        batch.unpersist()
    return [LoadMetrics("raw", r[TS], mark, r["rows"], r["rows"], r["groups"]) for r in loads]


def _presentation_pass(store: LayerStore, times: list[datetime.datetime], floor: datetime.datetime) -> list[LoadMetrics]:
    mark = store.mark(PRESENTATION, floor)
    due = [t for t in times if t > mark]
    if not due:
        return []
    source = increment(store.read_window(RAW, mark, due[-1]).select("uid", "decision", TS), mark, due[-1])
    rows = _stamped(store, source, due)
    loads = rows.groupBy(TS).agg(F.count(F.lit(1)).alias("rows")).orderBy(TS).collect()
    if loads:
        store.write_loads(PRESENTATION, present(rows))
        store.add_loads(PRESENTATION, [r[TS] for r in loads])
    return [LoadMetrics("presentation", r[TS], mark, r["rows"], r["rows"], None) for r in loads]
