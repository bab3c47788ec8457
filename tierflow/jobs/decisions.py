"""Reports on decisions and record quality."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tierflow.operators import decisions, quality
from tierflow.operators.increments import increment, mark_of, restamp
from tierflow.schema import TS
from tierflow.sources.tables import TableFolder

_FLAG = "CASE WHEN decision IN ('A', 'a') THEN 'true' WHEN decision IS NULL THEN NULL ELSE 'false' END"

CLASSIFY_DECISIONS_SQL = f"SELECT uid, decision, {_FLAG} AS is_good_decision, create_ts FROM decision_raw"


def classify_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record flagged good or not and narrowed to the presentation columns."""
    return decisions.present(TableFolder(spark, folder).raw)


FLAG_DISTRIBUTION_SQL = "SELECT is_good_decision, count(*) AS rows FROM decision_presentation GROUP BY is_good_decision"


def flag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Presentation rows per stored flag value."""
    return decisions.flag_counts(TableFolder(spark, folder).presentation)


FLAG_DISTRIBUTION_BY_LOAD_SQL = """
SELECT create_ts, count(*) AS rows,
       count(*) FILTER (WHERE is_good_decision = 'true') AS true_rows,
       count(*) FILTER (WHERE is_good_decision = 'false') AS false_rows,
       count(*) FILTER (WHERE is_good_decision IS NULL) AS null_rows,
       count(*) FILTER (WHERE is_good_decision NOT IN ('true', 'false')) AS other_rows,
       (count(*) FILTER (WHERE is_good_decision = 'true'))::DOUBLE / count(*) AS good_share
FROM decision_presentation GROUP BY create_ts
"""


def flag_distribution_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per presentation load: rows flagged true, false, NULL and other, and the good share."""
    return decisions.flag_counts_by_load(TableFolder(spark, folder).presentation)


DECISION_MIX_BY_CITY_SQL = """
SELECT city, count(*) AS rows, count(*) FILTER (WHERE decision IN ('A', 'a')) AS good_rows,
       count(*) FILTER (WHERE decision IS NULL) AS null_decision_rows
FROM decision_raw GROUP BY city
"""


def decision_mix_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records per stored city, with good and missing decisions."""
    return decisions.decision_mix_by_city(TableFolder(spark, folder).raw)


GOOD_RATE_BY_MESSAGE_DAY_SQL = """
SELECT CAST(create_ts AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE decision IN ('A', 'a')) AS good_rows, count(decision) AS flagged_rows,
       CASE WHEN count(decision) > 0 THEN (count(*) FILTER (WHERE decision IN ('A', 'a')))::DOUBLE / count(decision) END AS good_rate
FROM decision_staging GROUP BY CAST(create_ts AS DATE)
"""


def good_rate_by_message_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume and good-decision rate of incoming records by message date."""
    return decisions.good_rate_by_day(TableFolder(spark, folder).staging)


FLAG_CONSISTENCY_CHECK_SQL = f"""
SELECT * FROM (
  SELECT 'presentation' AS layer, uid, decision, is_good_decision, {_FLAG} AS expected, create_ts FROM decision_presentation
  UNION ALL
  SELECT 'production', uid, decision, is_good_decision, {_FLAG}, create_ts FROM decision_production)
WHERE is_good_decision IS DISTINCT FROM expected
"""


def flag_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Presentation and production rows whose stored flag breaks the good-decision rule."""
    t = TableFolder(spark, folder)
    return decisions.flag_mismatches(t.presentation, t.production)


LATEST_FLAG_PER_UID_SQL = """
WITH l AS (SELECT uid, max(create_ts) AS last_load FROM decision_presentation WHERE uid IS NOT NULL GROUP BY uid)
SELECT p.uid, l.last_load, count(*) AS rows_at_last_load, bool_or(coalesce(p.is_good_decision = 'true', false)) AS any_good
FROM decision_presentation p JOIN l ON p.uid = l.uid AND p.create_ts = l.last_load
GROUP BY p.uid, l.last_load
"""


def latest_flag_per_uid(spark: SparkSession, folder: str) -> DataFrame:
    """Each uid's latest presentation load and whether any of its records there is good."""
    return decisions.latest_flag_per_uid(TableFolder(spark, folder).presentation)


STAGING_VALUE_PROFILE_SQL = """
WITH u AS (
  SELECT 'uid' AS column_name, uid AS v FROM decision_staging
  UNION ALL SELECT 'address', address FROM decision_staging
  UNION ALL SELECT 'city', city FROM decision_staging
  UNION ALL SELECT 'zipcode', zipcode FROM decision_staging
  UNION ALL SELECT 'decision', decision FROM decision_staging)
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v = '') AS empties,
       count(*) FILTER (WHERE v <> '' AND (left(v, 1) IN (' ', chr(9), chr(10)) OR right(v, 1) IN (' ', chr(9), chr(10)))) AS padded,
       count(DISTINCT v) AS distinct_values, max(length(v))::BIGINT AS max_chars
FROM u GROUP BY column_name
"""


def staging_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per payload column: NULLs, empty and padded strings, distinct values and longest value."""
    return quality.value_profile(TableFolder(spark, folder).staging)


VALIDATE_STAGING_RECORDS_SQL = """
SELECT * FROM (
  SELECT uid, address, city, zipcode, decision, create_ts,
         list_filter([
           CASE WHEN uid IS NULL THEN 'uid_null' END,
           CASE WHEN uid IS NOT NULL AND NOT regexp_full_match(uid, '[0-9]{1,7}') THEN 'uid_format' END,
           CASE WHEN decision IS NULL THEN 'decision_null' END,
           CASE WHEN decision IS NOT NULL AND decision NOT IN ('A', 'B', 'C', 'a', 'b', 'c') THEN 'decision_value' END,
           CASE WHEN create_ts IS NULL THEN 'create_ts_null' END,
           CASE WHEN create_ts <= TIMESTAMP '2001-01-01 00:00:00' THEN 'create_ts_floor' END], lambda x: x IS NOT NULL) AS problems
  FROM decision_staging)
WHERE len(problems) > 0
"""


def validate_staging_records(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows breaking the record definition the loaders rely on, with every rule broken."""
    return quality.invalid_records(TableFolder(spark, folder).staging)


PRESENTATION_INCREMENT_SQL = """
WITH m AS (SELECT coalesce(max(create_ts), TIMESTAMP '2001-01-01 00:00:00') AS mark FROM decision_presentation)
SELECT uid, decision,
       CASE WHEN decision IN ('A', 'a') THEN 'true' WHEN decision IS NULL THEN NULL ELSE 'false' END AS is_good_decision,
       TIMESTAMP '2024-01-24 00:00:00' AS create_ts
FROM decision_raw, m WHERE create_ts > m.mark AND create_ts <= TIMESTAMP '2024-01-24 00:00:00'
"""


def presentation_increment(spark: SparkSession, folder: str, load_ts: datetime.datetime) -> DataFrame:
    """Which decisions arrived since the last presentation load, and which of them are good? Writes nothing.

    The raw rows the next presentation load would take (newer than
    presentation's mark, up to ``load_ts``), flagged and restamped. The plan
    reads only uid, decision and create_ts from raw and pushes the mark into
    the scan.
    """
    t = TableFolder(spark, folder)
    rows = increment(t.raw.select("uid", "decision", TS), mark_of(t.presentation), load_ts)
    return decisions.present(restamp(rows, load_ts, cols=("uid", "decision")))


CONTRADICTORY_ADDRESSES_SQL = r"""
WITH r AS (SELECT trim(regexp_replace(lower(nfc_normalize(address)), '[ \t\n\r,]+', ' ', 'g'), ' ') AS address,
                  trim(regexp_replace(lower(nfc_normalize(city)), '[ \t\n\r,]+', ' ', 'g'), ' ') AS city,
                  decision IN ('A', 'a') AS good, create_ts
           FROM decision_raw WHERE address IS NOT NULL AND city IS NOT NULL AND decision IS NOT NULL)
SELECT address, city, count(*) FILTER (WHERE good) AS good_rows, count(*) FILTER (WHERE NOT good) AS other_rows,
       max(create_ts) FILTER (WHERE good) AS last_good_load, max(create_ts) FILTER (WHERE NOT good) AS last_other_load
FROM r WHERE address <> '' AND city <> '' GROUP BY address, city HAVING bool_or(good) AND bool_or(NOT good)
"""


def contradictory_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses that raw holds both good and other decisions for, to be reviewed."""
    return decisions.contradictory_addresses(TableFolder(spark, folder).raw)


DECISION_HISTORY_SQL = """
WITH c AS (SELECT uid, create_ts, upper(decision) AS decision, count(*) AS n FROM decision_staging
           WHERE uid IS NOT NULL AND decision IS NOT NULL AND create_ts IS NOT NULL GROUP BY ALL),
f AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY uid, create_ts ORDER BY decision) = 1),
s AS (SELECT *, decision IS DISTINCT FROM lag(decision) OVER w AS starts FROM f WINDOW w AS (PARTITION BY uid ORDER BY create_ts)),
p AS (SELECT *, sum(starts::INT) OVER (PARTITION BY uid ORDER BY create_ts) AS period FROM s),
g AS (SELECT uid, decision, min(create_ts) AS valid_from, sum(n)::BIGINT AS messages FROM p GROUP BY uid, period, decision)
SELECT uid, decision, valid_from, lead(valid_from) OVER (PARTITION BY uid ORDER BY valid_from) AS valid_to, messages FROM g
"""


def decision_history(spark: SparkSession, folder: str) -> DataFrame:
    """How the decision for each uid changed over time, as periods in which it stayed the same."""
    return decisions.decision_history(TableFolder(spark, folder).staging)
