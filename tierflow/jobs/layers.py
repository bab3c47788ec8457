"""Reports across the layer tables: counts, marks, increments and duplicate audits."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators import counts, cycles, duplicates
from tierflow.operators.increments import mark_frame, mark_of, next_increment
from tierflow.schema import FLOOR
from tierflow.sources.tables import TableFolder

# SQL literals of the load time and of the floor, for the SQL statements below.
LOAD_TS_SQL = "TIMESTAMP '2024-01-24 00:00:00'"
FLOOR_SQL = "TIMESTAMP '2001-01-01 00:00:00'"


LAYER_COUNT_REPORT_SQL = """
SELECT (SELECT count(*) FROM decision_production)   AS prod_count,
       (SELECT count(*) FROM decision_presentation) AS prese_count,
       (SELECT count(*) FROM decision_raw)          AS raw_count,
       (SELECT count(*) FROM decision_staging)      AS stage_lake_count,
       (SELECT count(*) FROM duplicate_log)         AS duplicates_count
"""


def layer_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of production, presentation, raw, staging and the duplicate log, in one row."""
    t = TableFolder(spark, folder)
    return counts.layer_counts(spark, t.production, t.presentation, t.raw, t.staging, t.duplicate_log)


RECONCILE_COPY_COUNTS_SQL = """
SELECT s AS source_count, t AS target_count, s = t AS matches
FROM (SELECT (SELECT count(*) FROM decision_presentation) AS s,
             (SELECT count(*) FROM decision_production)   AS t)
"""


def reconcile_copy_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Presentation and production row counts and whether they agree: the publish check."""
    t = TableFolder(spark, folder)
    return counts.reconcile(spark, t.presentation, t.production)


CYCLE_COUNT_RECONCILIATION_SQL = """
WITH u AS (
  SELECT create_ts, 1 AS r, 0 AS p, 0 AS q FROM decision_raw
  UNION ALL SELECT create_ts, 0, 1, 0 FROM decision_presentation
  UNION ALL SELECT create_ts, 0, 0, 1 FROM decision_production)
SELECT create_ts, sum(r)::BIGINT AS raw_rows, sum(p)::BIGINT AS presentation_rows, sum(q)::BIGINT AS production_rows
FROM u GROUP BY create_ts
"""


def cycle_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per load stamp, rows in raw, presentation and production: which loads have not moved on."""
    t = TableFolder(spark, folder)
    return counts.counts_per_load(t.raw, t.presentation, t.production)


PRESENTATION_PRODUCTION_DIFF_SQL = """
WITH u AS (
  SELECT uid, decision, is_good_decision, create_ts, 1 AS p, 0 AS q FROM decision_presentation
  UNION ALL SELECT uid, decision, is_good_decision, create_ts, 0, 1 FROM decision_production),
c AS (SELECT uid, decision, is_good_decision, create_ts, sum(p) AS p, sum(q) AS q
      FROM u GROUP BY uid, decision, is_good_decision, create_ts)
SELECT uid, decision, is_good_decision, create_ts,
       CASE WHEN p > q THEN 'presentation_only' ELSE 'production_only' END AS side,
       abs(p - q)::BIGINT AS copies
FROM c WHERE p <> q
"""


def presentation_production_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows presentation and production hold a different number of times."""
    t = TableFolder(spark, folder)
    return counts.content_diff(t.presentation, t.production)


UID_LAYER_TRAIL_SQL = """
WITH u AS (
  SELECT uid, 1 AS s, 0 AS r, 0 AS p, 0 AS q, 0 AS l FROM decision_staging
  UNION ALL SELECT uid, 0, 1, 0, 0, 0 FROM decision_raw
  UNION ALL SELECT uid, 0, 0, 1, 0, 0 FROM decision_presentation
  UNION ALL SELECT uid, 0, 0, 0, 1, 0 FROM decision_production
  UNION ALL SELECT uid, 0, 0, 0, 0, 1 FROM duplicate_log)
SELECT uid, sum(s)::BIGINT AS staging_rows, sum(r)::BIGINT AS raw_rows, sum(p)::BIGINT AS presentation_rows,
       sum(q)::BIGINT AS production_rows, sum(l)::BIGINT AS log_rows
FROM u WHERE uid IS NOT NULL GROUP BY uid
"""


def uid_layer_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Per uid, its rows in staging, raw, presentation, production and the duplicate log."""
    t = TableFolder(spark, folder)
    return counts.uid_trail(t.staging, t.raw, t.presentation, t.production, t.duplicate_log)


HIGH_WATER_MARK_SQL = f"""
SELECT 'raw' AS layer, coalesce(max(create_ts), {FLOOR_SQL}) AS mark FROM decision_raw
UNION ALL SELECT 'presentation', coalesce(max(create_ts), {FLOOR_SQL}) FROM decision_presentation
UNION ALL SELECT 'production', coalesce(max(create_ts), {FLOOR_SQL}) FROM decision_production
"""


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Each layer's mark: its latest create_ts, or the floor when it has none."""
    t = TableFolder(spark, folder)
    parts = [
        mark_frame(df).select(F.lit(name).alias("layer"), "mark")
        for name, df in (("raw", t.raw), ("presentation", t.presentation), ("production", t.production))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


_INCREMENT_CTE = f"""
m AS (SELECT coalesce(max(create_ts), {FLOOR_SQL}) AS mark FROM decision_raw),
inc AS (SELECT s.uid, s.address, s.city, s.zipcode, s.decision, {LOAD_TS_SQL} AS create_ts
        FROM decision_staging s, m WHERE s.create_ts > m.mark AND s.create_ts <= {LOAD_TS_SQL})"""

STAGING_INCREMENT_SQL = f"WITH {_INCREMENT_CTE} SELECT * FROM inc"


def staging_increment(spark: SparkSession, folder: str, load_ts: datetime.datetime) -> DataFrame:
    """Staging rows the next raw load would take, restamped with the load time. Writes nothing."""
    t = TableFolder(spark, folder)
    return next_increment(t.staging, t.raw, load_ts)


_GROUPS_CTE = f"""{_INCREMENT_CTE},
g AS (SELECT uid, address, city, zipcode, decision, create_ts, count(*) AS count FROM inc
      GROUP BY uid, address, city, zipcode, decision, create_ts HAVING count(*) > 1)"""

DUPLICATE_GROUPS_SQL = f"WITH {_GROUPS_CTE} SELECT * FROM g"


def _increment_groups(spark: SparkSession, folder: str, load_ts: datetime.datetime) -> DataFrame:
    return duplicates.duplicate_groups(staging_increment(spark, folder, load_ts))


def duplicate_groups(spark: SparkSession, folder: str, load_ts: datetime.datetime) -> DataFrame:
    """Groups of identical records in the next raw load's increment, with their sizes."""
    return _increment_groups(spark, folder, load_ts)


DUPLICATE_GROUP_TOTAL_SQL = f"""WITH {_GROUPS_CTE}
SELECT count(*) AS duplicate_groups, coalesce(sum(count - 1), 0)::BIGINT AS surplus_rows FROM g"""


def duplicate_group_total(spark: SparkSession, folder: str, load_ts: datetime.datetime) -> DataFrame:
    """Number of duplicate groups in the next increment, and their surplus rows."""
    return duplicates.duplicate_total(_increment_groups(spark, folder, load_ts))


DUPLICATE_LOG_ROWS_SQL = f"WITH {_GROUPS_CTE} SELECT uid, create_ts FROM g"


def duplicate_log_rows(spark: SparkSession, folder: str, load_ts: datetime.datetime) -> DataFrame:
    """The rows the next raw load appends to the duplicate log: one (uid, load time) per group."""
    return duplicates.log_rows(_increment_groups(spark, folder, load_ts))


WORST_DUPLICATE_GROUPS_SQL = f"""WITH {_GROUPS_CTE},
r AS (SELECT row_number() OVER (ORDER BY count DESC, uid ASC NULLS FIRST, address ASC NULLS FIRST,
             city ASC NULLS FIRST, zipcode ASC NULLS FIRST, decision ASC NULLS FIRST)::INTEGER AS rank,
             uid, address, city, zipcode, decision, count FROM g)
SELECT * FROM r WHERE rank <= 20"""


def worst_duplicate_groups(spark: SparkSession, folder: str, load_ts: datetime.datetime) -> DataFrame:
    """The twenty largest duplicate groups of the next increment, largest first."""
    return duplicates.worst_first(_increment_groups(spark, folder, load_ts), 20)


DUPLICATES_ALL_AT_ONCE_SQL = f"""
SELECT uid, address, city, zipcode, decision, count(*) AS count, min(create_ts) AS first_ts, max(create_ts) AS last_ts
FROM decision_staging
WHERE create_ts > {FLOOR_SQL} AND create_ts <= TIMESTAMP '2024-02-01 00:00:00'
GROUP BY uid, address, city, zipcode, decision HAVING count(*) > 1
"""


def duplicates_all_at_once(spark: SparkSession, folder: str, upper: datetime.datetime) -> DataFrame:
    """Duplicate groups as if all of staging up to ``upper`` were loaded at once."""
    return duplicates.duplicates_all_at_once(TableFolder(spark, folder).staging, FLOOR, upper)


REPEAT_UIDS_ACROSS_LOADS_SQL = """
SELECT uid, count(DISTINCT create_ts) AS loads, count(*) AS rows, min(create_ts) AS first_load, max(create_ts) AS last_load
FROM decision_raw WHERE uid IS NOT NULL GROUP BY uid HAVING count(DISTINCT create_ts) > 1
"""


def repeat_uids_across_loads(spark: SparkSession, folder: str) -> DataFrame:
    """uids raw received in more than one load (the per-load audit never sees these)."""
    return duplicates.repeat_uids_across_loads(TableFolder(spark, folder).raw)


DUPLICATE_LOG_SUMMARY_SQL = """
WITH p AS (SELECT create_ts, uid, count(*) AS n FROM duplicate_log GROUP BY create_ts, uid)
SELECT create_ts, sum(n)::BIGINT AS log_rows, count(uid) AS distinct_uids,
       coalesce(sum(n) FILTER (WHERE uid IS NULL), 0)::BIGINT AS null_uid_rows,
       (sum(n) - count(*))::BIGINT AS repeated_rows
FROM p GROUP BY create_ts
"""


def duplicate_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per load in the duplicate log: rows, distinct uids, NULL-uid rows and repeated rows."""
    return duplicates.duplicate_log_summary(TableFolder(spark, folder).duplicate_log)


AUDIT_DUPLICATE_LOG_AGAINST_RAW_SQL = """
WITH g AS (SELECT create_ts FROM decision_raw
           GROUP BY create_ts, uid, address, city, zipcode, decision HAVING count(*) > 1),
u AS (SELECT create_ts, 1 AS g, 0 AS l FROM g UNION ALL SELECT create_ts, 0, 1 FROM duplicate_log)
SELECT create_ts, sum(g)::BIGINT AS raw_groups, sum(l)::BIGINT AS log_rows, (sum(l) - sum(g))::BIGINT AS excess_log_rows
FROM u GROUP BY create_ts
"""


def audit_duplicate_log_against_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw load: duplicate groups present in raw beside the log rows for that load."""
    t = TableFolder(spark, folder)
    return duplicates.audit_log_against_raw(t.raw, t.duplicate_log)


HOT_UIDS_SQL = """
WITH c AS (SELECT uid, count(*) AS rows FROM decision_staging WHERE uid IS NOT NULL GROUP BY uid),
r AS (SELECT row_number() OVER (ORDER BY rows DESC, uid ASC)::INTEGER AS rank, uid, rows,
             rows::DOUBLE / (SELECT count(*) FROM decision_staging) AS share FROM c)
SELECT * FROM r WHERE rank <= 20
"""


def hot_uids(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty uids with the most staging rows and their share of all rows."""
    return cycles.hot_keys(TableFolder(spark, folder).staging, "uid", 20)


def approx_distinct_uids_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw load: exact rows and an estimate of distinct uids, cheap at any scale."""
    return cycles.approx_distinct_by_load(TableFolder(spark, folder).raw)


PENDING_INCREMENT_COUNTS_SQL = f"""
WITH m AS (SELECT (SELECT coalesce(max(create_ts), {FLOOR_SQL}) FROM decision_raw) AS raw_mark,
                  (SELECT coalesce(max(create_ts), {FLOOR_SQL}) FROM decision_presentation) AS pres_mark)
SELECT 'staging_to_raw' AS hop, m.raw_mark AS target_mark,
       count(*) FILTER (WHERE create_ts > m.raw_mark AND create_ts <= {LOAD_TS_SQL}) AS pending_rows,
       count(*) FILTER (WHERE create_ts > {LOAD_TS_SQL}) AS future_rows,
       count(*) FILTER (WHERE create_ts <= m.raw_mark) AS behind_rows,
       count(*) FILTER (WHERE create_ts IS NULL) AS null_rows
FROM decision_staging, m GROUP BY m.raw_mark
UNION ALL
SELECT 'raw_to_presentation', m.pres_mark,
       count(*) FILTER (WHERE create_ts > m.pres_mark AND create_ts <= {LOAD_TS_SQL}),
       count(*) FILTER (WHERE create_ts > {LOAD_TS_SQL}),
       count(*) FILTER (WHERE create_ts <= m.pres_mark),
       count(*) FILTER (WHERE create_ts IS NULL)
FROM decision_raw, m GROUP BY m.pres_mark
"""


def pending_increment_counts(spark: SparkSession, folder: str, load_ts: datetime.datetime) -> DataFrame:
    """Per hop: rows waiting for the next load, stamped after it, behind the mark, or unstamped."""
    t = TableFolder(spark, folder)
    return cycles.pending_counts(t.staging, t.raw, "staging_to_raw", load_ts).unionByName(
        cycles.pending_counts(t.raw, t.presentation, "raw_to_presentation", load_ts)
    )


UNLOADED_STAGING_ROWS_SQL = f"""
WITH m AS (SELECT coalesce(max(create_ts), {FLOOR_SQL}) AS mark FROM decision_raw),
u AS (SELECT uid, address, city, zipcode, decision, 1 AS s, 0 AS r FROM decision_staging, m
      WHERE create_ts IS NOT NULL AND create_ts <= m.mark
      UNION ALL SELECT uid, address, city, zipcode, decision, 0, 1 FROM decision_raw),
c AS (SELECT uid, address, city, zipcode, decision, sum(s) AS s, sum(r) AS r
      FROM u GROUP BY uid, address, city, zipcode, decision)
SELECT uid, address, city, zipcode, decision, (s - r)::BIGINT AS missing FROM c WHERE s > r
"""


def unloaded_staging_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staging payloads at or before raw's mark that raw does not hold (late arrivals)."""
    t = TableFolder(spark, folder)
    return duplicates.unloaded_rows(t.staging, t.raw, mark_of(t.raw))


INCREMENT_SIZES_BY_CYCLE_SQL = """
WITH c AS (SELECT cycle_id, load_ts, lag(load_ts) OVER (ORDER BY load_ts, cycle_id) AS prev FROM load_cycles),
a AS (SELECT c.cycle_id, s.uid, s.address, s.city, s.zipcode, s.decision
      FROM decision_staging s JOIN c ON s.create_ts <= c.load_ts AND (c.prev IS NULL OR s.create_ts > c.prev)
      WHERE s.create_ts IS NOT NULL),
p AS (SELECT cycle_id, count(*) AS n FROM a GROUP BY cycle_id, uid, address, city, zipcode, decision),
g AS (SELECT cycle_id, sum(n) AS rows, count(*) AS distinct_payloads FROM p GROUP BY cycle_id)
SELECT l.cycle_id, l.load_ts, coalesce(g.rows, 0)::BIGINT AS rows, coalesce(g.distinct_payloads, 0)::BIGINT AS distinct_payloads
FROM load_cycles l LEFT JOIN g ON l.cycle_id = g.cycle_id
"""


def increment_sizes_by_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per scheduled cycle, the staging rows it is the first to see: sizes cycles, shows bursts."""
    t = TableFolder(spark, folder)
    return cycles.increment_sizes(t.staging, t.load_cycles)


LOAD_DELAY_BY_CYCLE_SQL = f"""
WITH l AS (SELECT DISTINCT load_ts FROM load_cycles),
d AS (SELECT l.load_ts, (epoch_us(l.load_ts) - epoch_us(s.create_ts)) // 1000000 AS delay
      FROM (SELECT create_ts FROM decision_staging WHERE create_ts > {FLOOR_SQL}) s ASOF JOIN l ON s.create_ts <= l.load_ts)
SELECT l.load_ts, count(delay) AS rows, quantile_disc(delay, 0.5) AS p50_seconds, quantile_disc(delay, 0.9) AS p90_seconds,
       quantile_disc(delay, 0.99) AS p99_seconds, max(delay) AS max_seconds
FROM l LEFT JOIN d ON d.load_ts = l.load_ts GROUP BY l.load_ts
"""


def load_delay_by_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per scheduled load, how long its records waited between message time and load time."""
    t = TableFolder(spark, folder)
    return cycles.load_delays(t.staging, t.load_cycles)
