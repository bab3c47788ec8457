"""Load, publish and cycle jobs, each run in a fresh store over a folder of tables.

The store reads the given tables in place and writes to a new folder under
the session's shared folder, so a job neither changes nor copies what it was
given. Each job returns what it wrote, read back from the store.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.time import read_stamp, ts_literal
from tierflow.jobs.layers import FLOOR_SQL, LOAD_TS_SQL, STAGING_INCREMENT_SQL
from tierflow.plans import cycle as cycles
from tierflow.plans.loads import LoadMetrics, load_presentation, load_raw, load_raw_with_missed, present_without_duplicates
from tierflow.plans.publish import publish_production as publish, read_backup, snapshot_production as snapshot, truncate_production as truncate
from tierflow.plans.store import DUPLICATE_LOG, PRESENTATION, PRODUCTION, RAW, STAGING, LayerStore
from tierflow.schema import PRESENTATION_SCHEMA, RECORD_TABLE_SCHEMA, TS
from tierflow.session import new_run_dir
from tierflow.sources.tables import TableFolder, query_tables


ALL_LAYERS = (STAGING, RAW, DUPLICATE_LOG, PRESENTATION, PRODUCTION)


def store_over(spark: SparkSession, folder: str, label: str, layers: tuple[str, ...] = ALL_LAYERS) -> LayerStore:
    """A new store under the shared folder that starts with the named layers of ``folder``."""
    t = TableFolder(spark, folder)
    return LayerStore(spark, new_run_dir(spark, label), {layer: getattr(t, layer) for layer in layers}).create()


def _written(store: LayerStore, layer: str, metrics: LoadMetrics, schema: T.StructType) -> DataFrame:
    if metrics.written == 0:
        return store.spark.createDataFrame([], schema)
    return store.read(layer).where(F.col(TS) == ts_literal(metrics.load_ts))


LOAD_STAGING_TO_RAW_SQL = STAGING_INCREMENT_SQL


def load_staging_to_raw(spark: SparkSession, folder: str, load_ts: datetime.datetime) -> DataFrame:
    """Load staging rows newer than raw's mark into raw; returns the rows appended."""
    store = store_over(spark, folder, "load-raw", ("staging", "raw", "duplicate_log"))
    metrics = load_raw(store, load_ts)
    return _written(store, RAW, metrics, RECORD_TABLE_SCHEMA)


RECOVER_MISSED_ROWS_SQL = f"""
WITH m AS (SELECT coalesce(max(create_ts), {FLOOR_SQL}) AS mark FROM decision_raw),
s AS (SELECT uid, address, city, zipcode, decision, count(*) AS n FROM decision_staging, m WHERE create_ts <= mark GROUP BY ALL),
r AS (SELECT uid, address, city, zipcode, decision, count(*) AS n FROM decision_raw GROUP BY ALL),
missed AS (SELECT s.uid, s.address, s.city, s.zipcode, s.decision, s.n - coalesce(r.n, 0) AS n FROM s LEFT JOIN r
           ON s.uid IS NOT DISTINCT FROM r.uid AND s.address IS NOT DISTINCT FROM r.address AND s.city IS NOT DISTINCT FROM r.city
          AND s.zipcode IS NOT DISTINCT FROM r.zipcode AND s.decision IS NOT DISTINCT FROM r.decision)
SELECT uid, address, city, zipcode, decision, {LOAD_TS_SQL} AS create_ts FROM missed, range(1000000) t(i) WHERE i < n AND {LOAD_TS_SQL} > (SELECT mark FROM m)
UNION ALL
SELECT uid, address, city, zipcode, decision, {LOAD_TS_SQL} FROM decision_staging, m WHERE create_ts > mark AND create_ts <= {LOAD_TS_SQL}
"""


def recover_missed_rows(spark: SparkSession, folder: str, load_ts: datetime.datetime) -> DataFrame:
    """Load the next increment into raw with the earlier staging rows that past loads skipped; returns the rows appended."""
    store = store_over(spark, folder, "recover", ("staging", "raw", "duplicate_log"))
    return _written(store, RAW, load_raw_with_missed(store, load_ts), RECORD_TABLE_SCHEMA)


_FLAG = "CASE WHEN decision IN ('A', 'a') THEN 'true' WHEN decision IS NULL THEN NULL ELSE 'false' END"

LOAD_RAW_TO_PRESENTATION_SQL = f"""
WITH m AS (SELECT coalesce(max(create_ts), {FLOOR_SQL}) AS mark FROM decision_presentation)
SELECT uid, decision, {_FLAG} AS is_good_decision, {LOAD_TS_SQL} AS create_ts
FROM decision_raw, m WHERE create_ts > m.mark AND create_ts <= {LOAD_TS_SQL}
"""


def load_raw_to_presentation(spark: SparkSession, folder: str, load_ts: datetime.datetime) -> DataFrame:
    """Load raw rows newer than presentation's mark, flagged; returns the rows appended."""
    store = store_over(spark, folder, "load-presentation", ("raw", "presentation"))
    metrics = load_presentation(store, load_ts)
    return _written(store, PRESENTATION, metrics, PRESENTATION_SCHEMA)


METRICS_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("load_ts", T.TimestampNTZType()),
        T.StructField("fetched", T.LongType()),
        T.StructField("written", T.LongType()),
        T.StructField("duplicate_groups", T.LongType()),
    ]
)

LOAD_METRICS_SQL = f"""
WITH rm AS (SELECT coalesce(max(create_ts), {FLOOR_SQL}) AS mark FROM decision_raw),
pm AS (SELECT coalesce(max(create_ts), {FLOOR_SQL}) AS mark FROM decision_presentation),
inc AS (SELECT s.* FROM decision_staging s, rm WHERE s.create_ts > rm.mark AND s.create_ts <= {LOAD_TS_SQL}),
g AS (SELECT 1 FROM inc GROUP BY uid, address, city, zipcode, decision HAVING count(*) > 1),
pinc AS (SELECT r.create_ts FROM decision_raw r, pm WHERE r.create_ts > pm.mark AND r.create_ts <= {LOAD_TS_SQL}
         UNION ALL SELECT {LOAD_TS_SQL} FROM inc)
SELECT 'raw' AS step, {LOAD_TS_SQL} AS load_ts, (SELECT count(*) FROM inc) AS fetched, (SELECT count(*) FROM inc) AS written,
       (SELECT count(*) FROM g) AS duplicate_groups
UNION ALL
SELECT 'presentation', {LOAD_TS_SQL}, (SELECT count(*) FROM pinc), (SELECT count(*) FROM pinc), NULL
"""


def load_metrics(spark: SparkSession, folder: str, load_ts: datetime.datetime) -> DataFrame:
    """One cycle's raw and presentation loads: rows fetched, written and duplicate groups logged."""
    store = store_over(spark, folder, "load-metrics", ("staging", "raw", "duplicate_log", "presentation"))
    steps = [load_raw(store, load_ts), load_presentation(store, load_ts)]
    rows = [(m.step, m.load_ts, m.fetched, m.written, m.duplicate_groups) for m in steps]
    return spark.createDataFrame(rows, METRICS_SCHEMA)


PUBLISH_PRODUCTION_SQL = "SELECT uid, decision, is_good_decision, create_ts FROM decision_presentation"


def publish_production(spark: SparkSession, folder: str) -> DataFrame:
    """Replace production with a checked full copy of presentation; returns production afterwards."""
    store = store_over(spark, folder, "publish", ("presentation", "production"))
    publish(store)
    return store.production()


PUBLISH_WITHOUT_DUPLICATES_SQL = f"SELECT uid, decision, {_FLAG} AS is_good_decision, create_ts FROM (SELECT DISTINCT * FROM decision_raw)"


def publish_without_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild presentation from raw without the duplicates that loads log but pass on, and publish; returns production."""
    store = store_over(spark, folder, "without-duplicates", ("raw", "production"))
    present_without_duplicates(store)
    publish(store)
    return store.production()


SNAPSHOT_PRODUCTION_SQL = "SELECT uid, decision, is_good_decision, create_ts FROM decision_production"


def snapshot_production(spark: SparkSession, folder: str) -> DataFrame:
    """Copy production to a durable backup table; returns the backup's rows."""
    store = store_over(spark, folder, "snapshot", ("production",))
    return read_backup(store, snapshot(store))


TRUNCATE_PRODUCTION_SQL = """
SELECT count(*) AS rows_before, 0::BIGINT AS rows_after,
       ['uid string', 'decision string', 'is_good_decision string', 'create_ts timestamp_ntz'] AS columns_after
FROM decision_production
"""


def truncate_production(spark: SparkSession, folder: str) -> DataFrame:
    """Empty production and keep the table; returns its rows before and after, and its columns."""
    store = store_over(spark, folder, "truncate", ("production",))
    before = store.production().agg(F.count(F.lit(1)).alias("rows_before"))
    truncate(store)
    after = store.production()
    columns = F.array(*[F.lit(f"{name} {kind}") for name, kind in after.dtypes])
    return before.crossJoin(after.agg(F.count(F.lit(1)).alias("rows_after"))).withColumn("columns_after", columns)


#: Spark SQL: what a presentation load would read, stamped with the present time.
PRESENTATION_SOURCE_QUERY = """
SELECT uid, address, city, zipcode, decision, convert_timezone('UTC', localtimestamp()) AS create_ts
FROM decision_raw
WHERE create_ts > coalesce((SELECT max(create_ts) FROM decision_presentation), to_timestamp_ntz('2001-01-01 00:00:00'))
"""


def source_rows_by_sql(spark: SparkSession, folder: str, query: str = PRESENTATION_SOURCE_QUERY) -> DataFrame:
    """A load's source rows by a query of the caller's own over the tables of ``folder``, in Spark SQL."""
    return query_tables(spark, folder, query)


_CYCLE_COUNTS_SQL = f"""
WITH rm AS (SELECT coalesce(max(create_ts), {FLOOR_SQL}) AS mark FROM decision_raw),
pm AS (SELECT coalesce(max(create_ts), {FLOOR_SQL}) AS mark FROM decision_presentation),
inc AS (SELECT s.* FROM decision_staging s, rm WHERE s.create_ts > rm.mark AND s.create_ts <= {LOAD_TS_SQL}),
g AS (SELECT 1 FROM inc GROUP BY uid, address, city, zipcode, decision HAVING count(*) > 1),
pres AS (SELECT (SELECT count(*) FROM decision_presentation)
              + (SELECT count(*) FROM decision_raw r, pm WHERE r.create_ts > pm.mark AND r.create_ts <= {LOAD_TS_SQL})
              + (SELECT count(*) FROM inc) AS n)
SELECT (SELECT n FROM pres) AS prod_count, (SELECT n FROM pres) AS prese_count,
       (SELECT count(*) FROM decision_raw) + (SELECT count(*) FROM inc) AS raw_count,
       (SELECT count(*) FROM decision_staging) AS stage_lake_count,
       (SELECT count(*) FROM duplicate_log) + (SELECT count(*) FROM g) AS duplicates_count
"""

RUN_LOAD_CYCLE_SQL = _CYCLE_COUNTS_SQL


def run_load_cycle(spark: SparkSession, folder: str, load_ts: datetime.datetime) -> DataFrame:
    """Bring every layer up to date once for one load time; returns the counts of all five tables."""
    store = store_over(spark, folder, "cycle")
    cycles.run_cycle(store, load_ts)
    return cycles.count_report(store)


def run_live_cycle(spark: SparkSession, folder: str, floor: str = "2001-01-01 00:00:00") -> DataFrame:
    """One load cycle by the clock: up to now less the settle delay. Returns the load time and the counts of all tables."""
    store = store_over(spark, folder, "live-cycle")
    load_ts = cycles.settled_load_ts()
    cycles.run_cycle(store, load_ts, read_stamp(spark, floor))
    return cycles.count_report(store).select(ts_literal(load_ts).alias("load_ts"), "*")


RERUN_LOAD_CYCLE_IDEMPOTENT_SQL = _CYCLE_COUNTS_SQL


def rerun_load_cycle_idempotent(spark: SparkSession, folder: str, load_ts: datetime.datetime) -> DataFrame:
    """Run the same cycle twice with one load time; the counts after the second equal one run's."""
    store = store_over(spark, folder, "cycle-rerun")
    cycles.run_cycle(store, load_ts)
    cycles.run_cycle(store, load_ts)
    return cycles.count_report(store)


REPLAY_LOAD_CYCLES_SQL = f"""
WITH rm AS (SELECT coalesce(max(create_ts), {FLOOR_SQL}) AS mark FROM decision_raw),
pm AS (SELECT coalesce(max(create_ts), {FLOOR_SQL}) AS mark FROM decision_presentation),
c AS (SELECT l.cycle_id, l.load_ts,
             coalesce(lag(l.load_ts) OVER (ORDER BY l.load_ts, l.cycle_id), rm.mark) AS lo,
             row_number() OVER (ORDER BY l.load_ts, l.cycle_id) AS k
      FROM load_cycles l, rm WHERE l.load_ts > rm.mark),
a AS (SELECT c.cycle_id, s.uid, s.address, s.city, s.zipcode, s.decision
      FROM c JOIN decision_staging s ON s.create_ts > c.lo AND s.create_ts <= c.load_ts),
added AS (SELECT cycle_id, count(*) AS n FROM a GROUP BY cycle_id),
grp AS (SELECT cycle_id, count(*) AS n FROM (SELECT cycle_id FROM a GROUP BY cycle_id, uid, address, city, zipcode, decision
                                            HAVING count(*) > 1) GROUP BY cycle_id),
carried AS (SELECT count(*) AS n FROM decision_raw r, pm, c WHERE c.k = 1 AND r.create_ts > pm.mark AND r.create_ts <= c.load_ts),
per AS (SELECT c.cycle_id, c.load_ts, c.k, coalesce(added.n, 0) AS raw_added, coalesce(grp.n, 0) AS duplicate_groups,
               coalesce(added.n, 0) + CASE WHEN c.k = 1 THEN (SELECT n FROM carried) ELSE 0 END AS presentation_added
        FROM c LEFT JOIN added ON added.cycle_id = c.cycle_id LEFT JOIN grp ON grp.cycle_id = c.cycle_id)
SELECT cycle_id, load_ts, raw_added::BIGINT AS raw_added, duplicate_groups::BIGINT AS duplicate_groups,
       presentation_added::BIGINT AS presentation_added,
       ((SELECT count(*) FROM decision_presentation) + sum(presentation_added) OVER (ORDER BY k))::BIGINT AS production_rows
FROM per
"""


def replay_load_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cycle for every scheduled load time after raw's mark, reporting what each added."""
    store = store_over(spark, folder, "replay")
    return cycles.replay_cycles(store, TableFolder(spark, folder).load_cycles)


RELOAD_SINCE_SQL = f"""
WITH rm AS (SELECT coalesce(max(create_ts), {FLOOR_SQL}) AS upto FROM decision_raw),
due AS (SELECT DISTINCT load_ts FROM load_cycles, rm WHERE load_ts > TIMESTAMP '2024-01-12' AND load_ts <= upto),
r AS (SELECT * FROM decision_raw WHERE create_ts <= TIMESTAMP '2024-01-12'),
p AS (SELECT * FROM decision_presentation WHERE create_ts <= TIMESTAMP '2024-01-12'),
again AS (SELECT s.uid, s.decision, (SELECT min(load_ts) FROM due WHERE load_ts >= s.create_ts) AS create_ts FROM decision_staging s
          WHERE s.create_ts > (SELECT coalesce(max(create_ts), {FLOOR_SQL}) FROM r) AND s.create_ts <= (SELECT max(load_ts) FROM due)),
waiting AS (SELECT uid, decision, (SELECT min(load_ts) FROM due) AS create_ts FROM r
            WHERE create_ts > (SELECT coalesce(max(create_ts), {FLOOR_SQL}) FROM p) AND EXISTS (SELECT 1 FROM due))
SELECT uid, decision, is_good_decision, create_ts FROM p
UNION ALL SELECT uid, decision, {_FLAG}, create_ts FROM again
UNION ALL SELECT uid, decision, {_FLAG}, create_ts FROM waiting
"""


def reload_since(spark: SparkSession, folder: str, since: datetime.datetime) -> DataFrame:
    """Take back every load after ``since`` and run those of the schedule again; returns production afterwards."""
    store = store_over(spark, folder, "reload")
    cycles.reload_since(store, since, TableFolder(spark, folder).load_cycles)
    return store.production()


BACKFILL_FROM_EMPTY_LAYERS_SQL = f"""
WITH c AS (SELECT cycle_id, load_ts, coalesce(lag(load_ts) OVER (ORDER BY load_ts, cycle_id), {FLOOR_SQL}) AS lo FROM load_cycles),
a AS (SELECT c.cycle_id, s.uid, s.address, s.city, s.zipcode, s.decision
      FROM c JOIN decision_staging s ON s.create_ts > c.lo AND s.create_ts <= c.load_ts),
grp AS (SELECT count(*) AS n FROM (SELECT 1 FROM a GROUP BY cycle_id, uid, address, city, zipcode, decision HAVING count(*) > 1))
SELECT (SELECT count(*) FROM a) AS prod_count, (SELECT count(*) FROM a) AS prese_count, (SELECT count(*) FROM a) AS raw_count,
       (SELECT count(*) FROM decision_staging) AS stage_lake_count, (SELECT n FROM grp) AS duplicates_count
"""


def backfill_from_empty_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild raw, the duplicate log, presentation and production from staging alone, cycle by cycle."""
    store = store_over(spark, folder, "backfill", ("staging",))
    return cycles.backfill(store, TableFolder(spark, folder).load_cycles)


PARTITION_STAGING_BY_DATE_SQL = """
SELECT uid, address, city, zipcode, decision, create_ts, CAST(create_ts AS DATE) AS create_date FROM decision_staging
"""


def partition_staging_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Store staging partitioned by UTC message date; returns the stored rows read back."""
    store = LayerStore(spark, new_run_dir(spark, "staging-by-date")).create()
    store.append_staging(TableFolder(spark, folder).staging)
    return store.read(STAGING)
