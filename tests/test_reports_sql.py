"""Every report with a SQL statement of its result must agree with DuckDB, on clean and odd tables."""

import pytest

from tests.helpers import assert_same_rows, data_folder, duckdb_rows, run_job
from tierflow.jobs import decisions, feed, layers

CASES = [
    (layers.layer_count_report, layers.LAYER_COUNT_REPORT_SQL),
    (layers.reconcile_copy_counts, layers.RECONCILE_COPY_COUNTS_SQL),
    (layers.cycle_count_reconciliation, layers.CYCLE_COUNT_RECONCILIATION_SQL),
    (layers.presentation_production_diff, layers.PRESENTATION_PRODUCTION_DIFF_SQL),
    (layers.uid_layer_trail, layers.UID_LAYER_TRAIL_SQL),
    (layers.high_water_mark, layers.HIGH_WATER_MARK_SQL),
    (layers.staging_increment, layers.STAGING_INCREMENT_SQL),
    (layers.duplicate_groups, layers.DUPLICATE_GROUPS_SQL),
    (layers.duplicate_group_total, layers.DUPLICATE_GROUP_TOTAL_SQL),
    (layers.duplicate_log_rows, layers.DUPLICATE_LOG_ROWS_SQL),
    (layers.worst_duplicate_groups, layers.WORST_DUPLICATE_GROUPS_SQL),
    (layers.duplicates_all_at_once, layers.DUPLICATES_ALL_AT_ONCE_SQL),
    (layers.repeat_uids_across_loads, layers.REPEAT_UIDS_ACROSS_LOADS_SQL),
    (layers.duplicate_log_summary, layers.DUPLICATE_LOG_SUMMARY_SQL),
    (layers.audit_duplicate_log_against_raw, layers.AUDIT_DUPLICATE_LOG_AGAINST_RAW_SQL),
    (layers.hot_uids, layers.HOT_UIDS_SQL),
    (layers.pending_increment_counts, layers.PENDING_INCREMENT_COUNTS_SQL),
    (layers.unloaded_staging_rows, layers.UNLOADED_STAGING_ROWS_SQL),
    (layers.increment_sizes_by_cycle, layers.INCREMENT_SIZES_BY_CYCLE_SQL),
    (layers.load_delay_by_cycle, layers.LOAD_DELAY_BY_CYCLE_SQL),
    (feed.redelivered_envelopes, feed.REDELIVERED_ENVELOPES_SQL),
    (feed.partition_offset_gaps, feed.PARTITION_OFFSET_GAPS_SQL),
    (feed.late_messages, feed.LATE_MESSAGES_SQL),
    (feed.feed_partition_summary, feed.FEED_PARTITION_SUMMARY_SQL),
    (feed.producer_retry_pairs, feed.PRODUCER_RETRY_PAIRS_SQL),
    (decisions.contradictory_addresses, decisions.CONTRADICTORY_ADDRESSES_SQL),
    (decisions.classify_decisions, decisions.CLASSIFY_DECISIONS_SQL),
    (decisions.flag_distribution, decisions.FLAG_DISTRIBUTION_SQL),
    (decisions.flag_distribution_by_load, decisions.FLAG_DISTRIBUTION_BY_LOAD_SQL),
    (decisions.decision_mix_by_city, decisions.DECISION_MIX_BY_CITY_SQL),
    (decisions.good_rate_by_message_day, decisions.GOOD_RATE_BY_MESSAGE_DAY_SQL),
    (decisions.flag_consistency_check, decisions.FLAG_CONSISTENCY_CHECK_SQL),
    (decisions.latest_flag_per_uid, decisions.LATEST_FLAG_PER_UID_SQL),
    (decisions.decision_history, decisions.DECISION_HISTORY_SQL),
    (decisions.staging_value_profile, decisions.STAGING_VALUE_PROFILE_SQL),
    (decisions.validate_staging_records, decisions.VALIDATE_STAGING_RECORDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, job, sql, folder):
    path = data_folder(folder)
    got = run_job(job, spark, path)
    assert_same_rows(got.collect(), duckdb_rows(path, sql), f"{job.__name__}@{folder}")
