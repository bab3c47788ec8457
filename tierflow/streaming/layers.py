"""Continuous layer loads: each new micro-batch of the source becomes one load of the target.

The target's mark is read once, when the stream first starts, and kept beside
the checkpoint, so a restart takes up the rows that were waiting; afterwards
the checkpoint decides which source rows are new. Each micro-batch gets one
load time (at least the start time), recorded against its batch id before
anything is written, so a replayed batch reuses it and its writes replace
the same load-stamp partitions instead of adding a second copy.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierflow.functions.time import ts_literal
from tierflow.operators.decisions import present
from tierflow.operators.increments import restamp
from tierflow.plans import files
from tierflow.plans.loads import write_duplicates
from tierflow.plans.store import DUPLICATE_LOG, PRESENTATION, RAW, LayerStore
from tierflow.schema import FLOOR, TS
from tierflow.streaming.common import with_trigger

def _utc_now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)


class BatchClock:
    """Load time per micro-batch, kept beside the checkpoint: one small folder per batch id.

    A replayed batch finds its own folder and reuses the time; nothing else
    is read, however many batches the stream has run.
    """

    def __init__(self, spark: SparkSession, path: str, not_before: datetime.datetime):
        self.spark, self.path, self.not_before = spark, path, not_before

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={int(batch_id)}"

    def _known(self, batch_id: int) -> datetime.datetime | None:
        folder = self._folder(batch_id)
        row = self.spark.read.schema("load_ts timestamp_ntz").parquet(folder).first() if files.exists(self.spark, folder) else None
        return row and row["load_ts"]

    def load_ts(self, batch_id: int) -> datetime.datetime:
        known = self._known(batch_id)
        if known is not None:
            return known
        ts = max(_utc_now(), self.not_before)
        before = self._known(batch_id - 1) if batch_id else None
        if before is not None:
            # Two batches must never share a load time, even if the system clock steps back.
            ts = max(ts, before + datetime.timedelta(microseconds=1))
        self.spark.createDataFrame([(ts,)], "load_ts timestamp_ntz").coalesce(1).write.mode("overwrite").parquet(self._folder(batch_id))
        return ts


def _first_start(spark: SparkSession, checkpoint: str, mark: datetime.datetime) -> tuple[datetime.datetime, datetime.datetime]:
    """The target's mark and the time when the stream on this checkpoint first started."""
    folder, schema = f"{checkpoint}/first_start", "mark timestamp_ntz, started timestamp_ntz"
    known = spark.read.schema(schema).parquet(folder).first() if files.exists(spark, folder) else None
    if known is None:
        known = (mark, _utc_now())
        spark.createDataFrame([known], schema).coalesce(1).write.mode("overwrite").parquet(folder)
    return known[0], known[1]


def stream_load_raw(
    staging: DataFrame,
    store: LayerStore,
    checkpoint: str,
    floor: datetime.datetime = FLOOR,
    trigger: Mapping[str, object] | None = None,
    metrics_path: str | None = None,
) -> StreamingQuery:
    """Run the staging -> raw load continuously.

    Rows with ``create_ts`` after raw's mark at start are loaded; each
    micro-batch's duplicate groups are logged before its rows go to raw. With
    ``metrics_path``, a table there gets one row for each micro-batch, also
    for those without a row to load (see ``read_load_metrics``).
    """
    spark = staging.sparkSession
    mark, started = _first_start(spark, checkpoint, store.mark(RAW, floor))
    clock = BatchClock(spark, f"{checkpoint}/load_times", started)
    new = F.col(TS) > ts_literal(mark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The counts and both writes read the batch.
        batch = batch.persist()
        try:
            seen = batch.agg(F.count(F.lit(1)), F.count_if(new), F.min(TS), F.max(TS)).first()
            load = _load_batch(store, batch.where(new), clock.load_ts(batch_id)) if seen[1] else (0, 0, None)
            if metrics_path:
                row = spark.createDataFrame([(seen[0], *load, seen[2], seen[3])], LOAD_METRICS_SCHEMA)
                # A batch that runs again replaces its row.
                row.coalesce(1).write.mode("overwrite").parquet(f"{metrics_path}/batch_id={int(batch_id)}")
        finally:
            batch.unpersist()

    writer = (staging if metrics_path else staging.where(new)).writeStream.foreachBatch(handle)
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def _load_batch(store: LayerStore, batch: DataFrame, load_ts: datetime.datetime) -> tuple[int, int, datetime.datetime]:
    """Load a micro-batch into raw; gives the rows written, the duplicate groups logged and the load time."""
    rows, written = restamp(batch, ts_literal(load_ts)), Observation("written")
    _, groups = write_duplicates(store, rows, load_ts)
    store.write_load(RAW, rows.observe(written, F.count(F.lit(1)).alias("rows")), load_ts)
    store.add_loads(DUPLICATE_LOG, [load_ts] if groups else [])
    store.add_loads(RAW, [load_ts])
    return int(written.get["rows"]), groups, load_ts


LOAD_METRICS_SCHEMA = (
    "received bigint, written bigint, duplicate_groups bigint, load_ts timestamp_ntz, first_message timestamp_ntz, last_message timestamp_ntz"
)


def read_load_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """One row for each micro-batch of a continuous raw load.

    It has the rows received and written, the duplicate groups logged, the load
    time (NULL if nothing was written) and the earliest and latest message time.
    """
    return spark.read.schema(f"batch_id bigint, {LOAD_METRICS_SCHEMA}").parquet(metrics_path)


def stream_load_presentation(
    raw: DataFrame,
    store: LayerStore,
    checkpoint: str,
    floor: datetime.datetime = FLOOR,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Run the raw -> presentation load continuously, flagging decisions as rows arrive."""
    spark = raw.sparkSession
    mark, started = _first_start(spark, checkpoint, store.mark(PRESENTATION, floor))
    clock = BatchClock(spark, f"{checkpoint}/load_times", started)
    source = raw.select("uid", "decision", TS).where(F.col(TS) > ts_literal(mark))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        load_ts = clock.load_ts(batch_id)
        store.write_load(PRESENTATION, present(restamp(batch, ts_literal(load_ts), cols=("uid", "decision"))), load_ts)
        store.add_loads(PRESENTATION, [load_ts])

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()
