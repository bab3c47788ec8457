"""Physical plans: filters reach the scan, columns are pruned, groupings combine map-side, no Python in the plan."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_folder, run_job
from tierflow.jobs import decisions, feed, layers, loads
from tierflow.plans.files import child_dirs
from tierflow.plans.loads import load_raw, staging_window
from tierflow.plans.store import DUPLICATE_LOG, RAW, STAGING


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_mark_and_load_time_reach_the_scan(spark):
    text = formatted(run_job(decisions.presentation_increment, spark, data_folder("sf0.01")))
    assert "GreaterThan(create_ts,ScalarSubquery" in text
    assert "LessThanOrEqual(create_ts,2024-01-24T00:00)" in text
    assert "ReadSchema: struct<uid:string,decision:string,create_ts:timestamp_ntz>" in text


def test_groupings_aggregate_partially_before_the_shuffle(spark):
    for df in (run_job(layers.duplicate_groups, spark, data_folder("sf0.01")), decisions.latest_flag_per_uid(spark, data_folder("sf0.01"))):
        text = formatted(df)
        assert text.count("HashAggregate") >= 2
        assert "partial_" in text


def test_cycle_range_join_is_a_broadcast_equi_join(spark):
    text = formatted(layers.increment_sizes_by_cycle(spark, data_folder("sf0.01")))
    assert "BroadcastHashJoin" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize(
    "job",
    [decisions.presentation_increment, decisions.classify_decisions, layers.duplicate_groups, feed.parse_decision_messages,
     feed.late_messages, decisions.staging_value_profile],
)
def test_no_python_in_plans(spark, job):
    text = formatted(run_job(job, spark, data_folder("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_loads_read_only_their_window(spark):
    store = loads.store_over(spark, data_folder("sf0.001"), "window", ("staging", "raw"))
    mark, load_ts = store.mark(RAW, dt.datetime(2001, 1, 1)), dt.datetime(2024, 1, 17)
    load_raw(store, load_ts)
    written = store.read_window(RAW, mark, load_ts).where(F.col("create_ts") > F.lit(mark))
    assert any("create_ts=2024-01-17" in f for f in written.inputFiles())
    assert not any("create_ts=" in f for f in store.read_window(RAW, load_ts, dt.datetime(2024, 1, 24)).inputFiles())
    store.append_staging(store.given[STAGING].limit(100))
    staged = formatted(staging_window(store, mark, load_ts))
    assert "PartitionFilters: [isnotnull(create_date" in staged
    assert "GreaterThan(create_ts,2024-01-16" in staged and "LessThanOrEqual(create_ts,2024-01-17" in staged


def test_a_load_writes_only_its_increment(spark):
    store = loads.store_over(spark, data_folder("sf0.001"), "increment", ("staging", "raw", "duplicate_log"))
    metrics = load_raw(store, dt.datetime(2024, 1, 24))
    under = {layer: spark.read.parquet(store.path(layer)).count() for layer in (RAW, DUPLICATE_LOG)}
    assert 0 < metrics.written < store.read(RAW).count()
    assert under == {RAW: metrics.written, DUPLICATE_LOG: metrics.duplicate_groups}
    assert not list(child_dirs(spark, store.path(STAGING)))


def test_gaps_read_offsets_only(spark):
    text = formatted(feed.partition_offset_gaps(spark, data_folder("sf0.001")))
    assert "value:binary" not in text and "timestamp:timestamp" not in text


def test_lateness_and_latest_flags_need_no_sort_aggregate(spark):
    folder = data_folder("sf0.01")
    late = formatted(feed.late_messages(spark, folder))
    assert "value:binary" not in late
    for text in (late, formatted(decisions.latest_flag_per_uid(spark, folder))):
        assert "SortAggregate" not in text
