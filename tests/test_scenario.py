"""A hand-made three-cycle scenario through the stored layers, checked after every cycle."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierflow.plans import CycleFailed, LayerStore, replay_cycles, run_cycle
from tierflow.plans.cycle import count_report
from tierflow.plans.store import DUPLICATE_LOG, PRESENTATION, RAW
from tierflow.schema import RECORD_TABLE_SCHEMA
from tierflow.session import new_run_dir

D = dt.datetime
CYCLES = [D(2024, 1, 1, 12), D(2024, 1, 1, 13), D(2024, 1, 1, 14)]

# Staging rows made up for the test: (first cycle that can see the row, record).
ROWS = [
    (1, ("1", "1 Mill Lane", "Roma", "00501", "A", D(2024, 1, 1, 10, 0, 0))),
    (1, ("1", "1 Mill Lane", "Roma", "00501", "A", D(2024, 1, 1, 10, 0, 3))),
    (1, ("1", "1 Mill Lane", "Roma", "00501", "A", D(2024, 1, 1, 10, 0, 6))),
    (1, ("2", "2 Mill Lane", "Forlì", "10001", "a", D(2024, 1, 1, 10, 1, 0))),
    (1, ("2", "2 Mill Lane", "Forlì", "10001", "A", D(2024, 1, 1, 10, 1, 3))),
    (1, ("3", "3 Mill Lane", None, "20002", "B", D(2024, 1, 1, 10, 2, 0))),
    (1, ("3", "3 Mill Lane", None, "20002", "B", D(2024, 1, 1, 10, 2, 3))),
    (1, ("4", "4 Mill Lane", "Bari", "30003", None, D(2024, 1, 1, 10, 3, 0))),
    (1, ("5", "5 Mill Lane", "Bari", "40004", " A", D(2024, 1, 1, 10, 4, 0))),
    (1, ("6", "6 Mill Lane", "Roma", "50005", "C", D(2001, 1, 1))),
    (1, ("7", "7 Mill Lane", "Roma", "60006", "C", None)),
    (1, ("8", "8 Mill Lane", "Roma", "70007", "C", D(2024, 1, 1, 12, 45))),
    (2, ("1", "1 Mill Lane", "Roma", "00501", "A", D(2024, 1, 1, 12, 30))),
    (2, ("9", "9 Mill Lane", "Bari", "80008", "A", D(2024, 1, 1, 11, 59, 58))),
    (2, ("10", "10 Mill Lane", "Bari", "90009", "B", D(2024, 1, 1, 12))),
]

# After each cycle: staging, raw (= presentation = production), log rows, flags true/false/NULL.
EXPECTED = [(12, 9, 2, (5, 3, 1)), (15, 11, 2, (6, 4, 1)), (15, 11, 2, (6, 4, 1))]


@pytest.fixture()
def store(spark):
    return LayerStore(spark, new_run_dir(spark, "scenario")).create()


def test_three_cycles(spark, store):
    for i, load_ts in enumerate(CYCLES, start=1):
        new = [r for c, r in ROWS if c == i]
        if new:
            store.append_staging(spark.createDataFrame(new, RECORD_TABLE_SCHEMA))
        run_cycle(store, load_ts)
        counts = count_report(store).first()
        staging, layer, logged, flags = EXPECTED[i - 1]
        assert counts["stage_lake_count"] == staging
        assert counts["raw_count"] == counts["prese_count"] == counts["prod_count"] == layer
        assert counts["duplicates_count"] == logged
        f = {r["is_good_decision"]: r["n"] for r in store.production().groupBy("is_good_decision").agg(F.count("*").alias("n")).collect()}
        assert (f.get("true", 0), f.get("false", 0), f.get(None, 0)) == flags

    raw = store.read(RAW)
    assert raw.where(F.col("uid") == "8").count() == 1  # a future stamp is loaded once, by the cycle that reaches it
    assert raw.where(F.col("uid").isin("6", "7", "9", "10")).count() == 0  # floor, NULL, late and equal-to-mark rows
    log = {(r["uid"], r["create_ts"]) for r in store.read(DUPLICATE_LOG).collect()}
    assert log == {("1", CYCLES[0]), ("3", CYCLES[0])}
    assert store.read(PRESENTATION).where(F.col("uid") == "4").first()["is_good_decision"] is None


def test_rerun_changes_nothing(spark, store):
    store.append_staging(spark.createDataFrame([r for c, r in ROWS if c == 1], RECORD_TABLE_SCHEMA))
    run_cycle(store, CYCLES[0])
    first = count_report(store).first()
    second_run = run_cycle(store, CYCLES[0])
    assert second_run.raw.written == 0 and second_run.presentation.written == 0
    assert count_report(store).first() == first


def test_empty_store_counts_zero(spark, store):
    counts = count_report(store).first()
    assert tuple(counts) == (0, 0, 0, 0, 0)
    assert store.mark(RAW, D(2001, 1, 1)) == D(2001, 1, 1)


def test_truncate_snapshot_restore(spark, store):
    from tierflow.plans.publish import remove_backup, restore_production, snapshot_production, truncate_production
    from tierflow.plans.store import STAGING
    from tierflow.plans.files import exists

    store.append_staging(spark.createDataFrame([r for c, r in ROWS if c == 1], RECORD_TABLE_SCHEMA))
    run_cycle(store, CYCLES[0])
    before = sorted(map(tuple, store.production().collect()), key=repr)
    backup = snapshot_production(store)
    truncate_production(store)
    assert store.production().count() == 0 and store.read(STAGING).count() == 12
    restore_production(store, backup)
    assert sorted(map(tuple, store.production().collect()), key=repr) == before
    remove_backup(store, backup)
    assert not exists(spark, store.backup_path(backup))


def test_parse_stamp(spark):
    from tierflow.functions.time import parse_stamp

    row = spark.range(1).select(parse_stamp("2001-01-01 00:00:00").alias("a"), parse_stamp("01/01/2001").alias("b")).first()
    assert row["a"] == D(2001, 1, 1) and row["b"] is None


@pytest.mark.parametrize("step", [DUPLICATE_LOG, RAW, PRESENTATION, "production"])
def test_one_rerun_finishes_a_broken_cycle(spark, store, monkeypatch, step):
    """The last scheduled cycle breaks off while it writes ``step``, leaving half its rows there."""
    store.append_staging(spark.createDataFrame([r for c, r in ROWS if c == 1], RECORD_TABLE_SCHEMA))
    schedule = spark.createDataFrame([(1, CYCLES[0])], "cycle_id long, load_ts timestamp_ntz")
    write_load, write_copy = LayerStore.write_load, LayerStore.write_copy

    def broken_load(self, layer, df, load_ts):
        if layer == step:
            # Files of a write that never ended: the table does not have them.
            df.limit(1).drop("create_ts").write.parquet(f"{self.path(layer)}/create_ts=2024-01-01 12%3A00%3A00")
            raise OSError("broken off")
        write_load(self, layer, df, load_ts)

    def broken_copy(self, version, rows):
        write_copy(self, version, rows.limit(1))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(LayerStore, "write_load", broken_load)
        if step == "production":
            patch.setattr(LayerStore, "write_copy", broken_copy)
        with pytest.raises(KeyboardInterrupt if step == "production" else CycleFailed):
            replay_cycles(store, schedule)

    again = LayerStore(spark, store.root)
    assert [r["cycle_id"] for r in replay_cycles(again, schedule).collect()] == [1]
    assert tuple(count_report(again).first()) == (9, 9, 9, 12, 2)
    assert replay_cycles(again, schedule).count() == 0
