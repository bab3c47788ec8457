"""Streaming jobs against their batch equivalents."""

import datetime

import pytest

from tests.helpers import data_folder
from tierflow.operators.messages import parse
from tierflow.session import new_run_dir
from tierflow.sources.envelopes import read_envelope_stream
from tierflow.sources.tables import stream_path
from tierflow.streaming.common import DRAIN_TRIGGER, wait
from tierflow.streaming.monitor import start_partition_monitor

FOLDER = "sf0.001"


def _feed(spark):
    return spark.read.parquet(f"{data_folder(FOLDER)}/decision_feed.parquet")


def test_monitor_updates_each_part_of_its_state_in_a_task_of_its_own(spark):
    run = new_run_dir(spark, "monitor-tasks")
    envelopes = read_envelope_stream(spark, stream_path(data_folder(FOLDER), "decision_feed"))
    query = wait(start_partition_monitor(envelopes, f"{run}/progress", f"{run}/checkpoint", DRAIN_TRIGGER))
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in [tracker.getStageInfo(s).numTasks for s in stages]


def test_batch_clock_reuses_a_batch_time(spark):
    from tierflow.streaming.layers import BatchClock

    start = datetime.datetime(2024, 1, 1)
    clock = BatchClock(spark, f"{new_run_dir(spark, 'clock')}/load_times", start)
    first = clock.load_ts(0)
    assert clock.load_ts(0) == first  # a replayed batch keeps its load time
    assert clock.load_ts(1) >= first >= start


def test_restarted_layer_streams_load_rows_that_were_waiting(spark):
    from tierflow.plans import LayerStore
    from tierflow.schema import RECORD_TABLE_SCHEMA
    from tierflow.streaming.layers import stream_load_presentation, stream_load_raw

    run = new_run_dir(spark, "restart-layers")
    store = LayerStore(spark, f"{run}/store").create()
    sources = {"staging": (f"{run}/staging", stream_load_raw), "raw": (f"{run}/raw", stream_load_presentation)}
    for day in (1, 2):
        # Message times long before the first start, so the loads written by then look newer than these rows.
        rows = [(str(day * 10 + i), "Hill 1", "Bari", "1", "A", datetime.datetime(2024, 1, day)) for i in range(4)]
        for path, load in sources.values():
            spark.createDataFrame(rows, RECORD_TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(path)
            stream = spark.readStream.schema(RECORD_TABLE_SCHEMA).parquet(path)
            wait(load(stream, store, f"{path}-checkpoint", trigger=DRAIN_TRIGGER))
    assert store.read("raw").count() == 8
    assert store.read("presentation").count() == 8
