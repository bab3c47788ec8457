"""Load, publish and cycle jobs agree with SQL statements of their results."""

import pytest

from tests.helpers import assert_same_rows, data_folder, duckdb_rows, run_job
from tierflow.jobs import loads

CASES = [
    (loads.load_staging_to_raw, loads.LOAD_STAGING_TO_RAW_SQL),
    (loads.load_raw_to_presentation, loads.LOAD_RAW_TO_PRESENTATION_SQL),
    (loads.recover_missed_rows, loads.RECOVER_MISSED_ROWS_SQL),
    (loads.reload_since, loads.RELOAD_SINCE_SQL),
    (loads.load_metrics, loads.LOAD_METRICS_SQL),
    (loads.publish_production, loads.PUBLISH_PRODUCTION_SQL),
    (loads.publish_without_duplicates, loads.PUBLISH_WITHOUT_DUPLICATES_SQL),
    (loads.snapshot_production, loads.SNAPSHOT_PRODUCTION_SQL),
    (loads.truncate_production, loads.TRUNCATE_PRODUCTION_SQL),
    (loads.run_load_cycle, loads.RUN_LOAD_CYCLE_SQL),
    (loads.rerun_load_cycle_idempotent, loads.RERUN_LOAD_CYCLE_IDEMPOTENT_SQL),
    (loads.partition_staging_by_date, loads.PARTITION_STAGING_BY_DATE_SQL),
    (loads.replay_load_cycles, loads.REPLAY_LOAD_CYCLES_SQL),
    (loads.backfill_from_empty_layers, loads.BACKFILL_FROM_EMPTY_LAYERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_job_matches_sql(spark, job, sql, folder):
    path = data_folder(folder)
    assert_same_rows(run_job(job, spark, path).collect(), duckdb_rows(path, sql), f"{job.__name__}@{folder}")
