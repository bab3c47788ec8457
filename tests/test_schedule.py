"""Many loads in one pass, reloads that break off, and the whole way from topic to production."""

import datetime as dt

import pytest

from tests.helpers import assert_same_rows, data_folder, duckdb_rows
from tests.test_plans import formatted
from tierflow.jobs import loads
from tierflow.operators.decisions import present
from tierflow.operators.messages import parse
from tierflow.plans import LayerStore, load_presentation, load_raw, load_schedule, publish_production, reload_since, replay_cycles
from tierflow.plans.files import child_dirs
from tierflow.plans.loads import staging_window
from tierflow.plans.store import DUPLICATE_LOG, PRESENTATION, RAW, STAGING
from tierflow.schema import RECORD_TABLE_SCHEMA
from tierflow.session import new_run_dir
from tierflow.sources.tables import TableFolder

SINCE = dt.datetime(2024, 1, 12)


def test_one_pass_equals_single_loads(spark):
    folder = data_folder("odd")
    times = [dt.datetime(2024, 1, 16) + dt.timedelta(hours=h) for h in (6, 12, 30, 96, 97)]
    together, single = (loads.store_over(spark, folder, label) for label in ("together", "single"))
    metrics = load_schedule(together, times)
    steps = [step(single, load_ts) for load_ts in times for step in (load_raw, load_presentation)]
    counts = {(m.step, m.load_ts, m.written, m.duplicate_groups) for m in steps if m.written}
    assert {(m.step, m.load_ts, m.written, m.duplicate_groups) for m in metrics} == counts
    for layer in (RAW, DUPLICATE_LOG, PRESENTATION):
        assert_same_rows(together.read(layer).collect(), single.read(layer).collect(), layer)
    assert load_schedule(together, times) == []


@pytest.mark.parametrize("broken", ["drop_loads", "write_loads", "add_loads", "write_copy"])
def test_a_broken_reload_finishes_the_same_period(spark, monkeypatch, broken):
    folder = data_folder("sf0.001")
    store, cycles = loads.store_over(spark, folder, "broken-reload"), TableFolder(spark, folder).load_cycles
    given = dict(store.given)
    before = store.production().count()

    def fail(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(LayerStore, broken, fail)
        with pytest.raises(KeyboardInterrupt):
            reload_since(store, SINCE, cycles)
    again = LayerStore(spark, store.root, given)
    assert again.production().count() == before
    reload_since(again, SINCE, cycles)
    assert_same_rows(again.production().collect(), duckdb_rows(folder, loads.RELOAD_SINCE_SQL), broken)


def test_a_replay_reads_and_copies_each_row_once(spark, monkeypatch):
    monkeypatch.setattr("tierflow.plans.publish.MAX_PARTS", 3)
    days = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    staging = spark.createDataFrame([("1", "Hill 1", "Bari", "1", "A", d) for d in days for _ in range(2)], RECORD_TABLE_SCHEMA)
    cycles = spark.createDataFrame(list(enumerate(days)), "cycle_id long, load_ts timestamp_ntz")
    store = LayerStore(spark, new_run_dir(spark, "replay-once"), {STAGING: staging}).create()
    assert [r["production_rows"] for r in replay_cycles(store, cycles).orderBy("load_ts").collect()] == [2, 4, 6, 8, 10]
    assert "PartitionFilters: [isnotnull(create_date" in formatted(staging_window(store, days[1], days[2]))
    # The fourth copy was written whole, since the third had three parts.
    assert {v: spark.read.parquet(store.copy_path(v)).count() for v in store.copy_parts(5)} == {5: 2, 4: 8}
    assert sorted(child_dirs(spark, f"{store.root}/production")) == ["v=4", "v=5"]
    again = LayerStore(spark, store.root, {STAGING: staging})
    assert_same_rows(again.production().collect(), store.read(PRESENTATION).collect(), "production")
    assert again.read(STAGING).count() == store.read(STAGING).count() == 10
    publish_production(store)
    assert child_dirs(spark, f"{store.root}/production") == ["v=6"] and store.production().count() == 10
