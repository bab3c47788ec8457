"""The layer tables of one root folder, kept as Spark tables of one database.

* ``raw``, ``duplicate_log``, ``presentation``: Parquet tables with one
  partition for each load time
* ``staging/``          message-time records, partitioned by ``create_date``;
                        written by batch appends or by the ingest stream
                        (``streaming.ingest.ingest_to_staging`` on this path),
                        not by both
* ``production/v=N/``   copies of presentation, one per publish; in a replay a
                        copy goes on from the one before and adds new loads only
* ``production_log/``   one row per publish attempt; the newest accepted
                        version is what readers see as production
* ``reloads/``          which loads were taken back
* ``backups/``          snapshots of production

A load writes its files first and then adds its partition to the table, so
what a broken load leaves behind is never read, and its retry replaces it. A
query lists only the partitions that its window allows. The catalog has to
outlive the session where several sessions use a store, as a Hive metastore does.

With a ``database`` of the caller's choice, all five layers can be read by name
with SQL in any session: ``staging`` and ``production`` are then views, the latter
of the newest accepted copy. ``staging_by_date`` is the table that streams fill; a
session that has read it before needs ``REFRESH TABLE`` to see what came since.

A store may be laid over given tables. They are read in place and never
changed; the tables above then hold only what was written since. For many loads
in a row, given staging rows are copied once to ``given_staging/``, by date.
"""

from __future__ import annotations

import datetime
import hashlib
import uuid
from collections.abc import Iterable, Mapping
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierflow.functions.time import ts_literal
from tierflow.plans import files
from tierflow.schema import (
    DUPLICATE_LOG_SCHEMA,
    PAYLOAD,
    PRESENTATION_COLUMNS,
    PRESENTATION_SCHEMA,
    RECORD_TABLE_SCHEMA,
    TS,
)

STAGING = "staging"
RAW = "raw"
DUPLICATE_LOG = "duplicate_log"
PRESENTATION = "presentation"
PRODUCTION = "production"

STAGING_SCHEMA = T.StructType(list(RECORD_TABLE_SCHEMA.fields) + [T.StructField("create_date", T.DateType(), True)])

_SCHEMAS = {
    STAGING: STAGING_SCHEMA,
    RAW: RECORD_TABLE_SCHEMA,
    DUPLICATE_LOG: DUPLICATE_LOG_SCHEMA,
    PRESENTATION: PRESENTATION_SCHEMA,
}

PUBLISH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("action", T.StringType(), False),
        T.StructField("source_count", T.LongType(), True),
        T.StructField("target_count", T.LongType(), True),
        T.StructField("matches", T.BooleanType(), False),
        T.StructField("detail", T.StringType(), True),
        T.StructField("recorded_at", T.TimestampNTZType(), False),
        T.StructField("continues", T.LongType(), True),
    ]
)


#: The table of staging in a database that the caller names.
STAGING_BY_DATE = "staging_by_date"

#: The layers that loads write, one partition each time.
LOADED = (RAW, DUPLICATE_LOG, PRESENTATION)


def _stamp(ts: datetime.datetime) -> str:
    """A load time as Spark writes it in the name of a partition."""
    text = ts.isoformat(sep=" ")
    return text.rstrip("0") if ts.microsecond else text


def clustered(df: DataFrame, key: str) -> DataFrame:
    """Rows spread over many partition values, clustered by ``key`` before a partitioned write.

    Without it every task writes a file into every partition it meets. The
    rebalance hint groups rows by key so each partition gets few files, and
    adaptive execution still splits a partition value that is much larger
    than the rest, so a hot day or load is written by several tasks.
    """
    return df.hint("rebalance", key)


def with_create_date(df: DataFrame) -> DataFrame:
    """Staging rows with their UTC message date, the staging partition key."""
    return df.select(*PAYLOAD, TS, F.to_date(TS).alias("create_date"))


class LayerStore:
    """Read and write the layer tables of one root folder."""

    def __init__(self, spark: SparkSession, root: str, given: Mapping[str, DataFrame] | None = None, database: str | None = None):
        if given and database:
            raise ValueError("given tables are no part of named layers: add their rows with add_rows and replace_production")
        self.spark = spark
        self.root = root.rstrip("/")
        self.given = dict(given or {})
        self.named = database is not None
        self.database = database or f"layers_{hashlib.md5(self.root.encode()).hexdigest()}"
        self._given_marks: dict[str, datetime.datetime | None] = {}
        if files.exists(spark, self.reload_log_path):
            self._cut_given(self.reload_log().agg(F.min("since")).first()[0])
        self._versions: tuple[int | None, int] | None = None
        self._copies: set[int] = set()
        self._continues: dict[int, int | None] = {}

    # ---- locations -------------------------------------------------------
    def path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def table(self, layer: str) -> str:
        return f"{self.database}.{layer}"

    def copy_path(self, version: int) -> str:
        return f"{self.root}/production/v={version}"

    @property
    def publish_log_path(self) -> str:
        return f"{self.root}/production_log"

    # ---- creation --------------------------------------------------------
    def create(self) -> "LayerStore":
        """Create every table empty.

        The root must not exist yet, so a store is never created over data.
        """
        if files.exists(self.spark, self.root):
            raise FileExistsError(f"{self.root} already exists")
        for path in (self.path(STAGING), self.publish_log_path):
            files.make_dirs(self.spark, path)
        self.spark.sql(f"CREATE DATABASE {self.database}")
        for layer in LOADED:
            self._create_table(layer, layer, TS)
        if self.named:
            self._create_table(STAGING_BY_DATE, STAGING, "create_date")
            self.spark.sql(f"CREATE VIEW {self.table(STAGING)} AS SELECT {', '.join((*PAYLOAD, TS))} FROM {self.table(STAGING_BY_DATE)}")
            self._name_production(f"{self.table(PRESENTATION)} WHERE false")
        return self

    def _create_table(self, name: str, layer: str, partition: str) -> None:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in _SCHEMAS[layer].fields)
        self.spark.sql(f"CREATE TABLE {self.table(name)} ({columns}) USING parquet PARTITIONED BY ({partition}) LOCATION '{self.path(layer)}'")

    def _name_production(self, source: str) -> None:
        """Let the name of production stand for other rows."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table(PRODUCTION)} AS SELECT {', '.join(PRESENTATION_COLUMNS)} FROM {source}")

    # ---- reads -----------------------------------------------------------
    def read(self, layer: str) -> DataFrame:
        """The whole table."""
        return self._with_given(layer, self._own(layer))

    def _own(self, layer: str) -> DataFrame:
        names = _SCHEMAS[layer].fieldNames()
        if layer == STAGING:
            return self.spark.read.schema(STAGING_SCHEMA).parquet(self.path(STAGING)).select(*names)
        return self.spark.table(self.table(layer)).select(*names)

    def read_window(self, layer: str, lower: datetime.datetime, upper: datetime.datetime) -> DataFrame:
        """Rows that can have ``lower < create_ts <= upper``; callers apply the exact condition.

        The condition picks partitions: load times, or dates of staging.
        Staging is read from its root: when the ingest stream writes it, only
        the files in the sink's commit log are valid, and a root read honours
        it. In given tables the caller's condition reaches the scan.
        """
        if layer == STAGING:
            dates = [F.lit(t.date().isoformat()).cast("date") for t in (lower, upper)]
            return self.read(layer).where(F.col("create_date").between(*dates))
        return self._with_given(layer, self._own(layer).where((F.col(TS) > ts_literal(lower)) & (F.col(TS) <= ts_literal(upper))))

    def date_given_staging(self) -> None:
        """Copy given staging rows to a new folder, partitioned by date, so that each of many loads reads only its own dates.

        Only this object reads the copy. Another one over the same store starts from the given table again.
        """
        if STAGING in self.given and "create_date" not in self.given[STAGING].columns:
            path = f"{self.root}/given_staging/{uuid.uuid4().hex[:12]}"
            clustered(with_create_date(self.given[STAGING]), "create_date").write.partitionBy("create_date").parquet(path)
            self.given[STAGING] = self.spark.read.schema(STAGING_SCHEMA).parquet(path)

    def _with_given(self, layer: str, own: DataFrame) -> DataFrame:
        if layer not in self.given:
            return own
        given = self.given[layer]
        if layer == STAGING and "create_date" not in given.columns:
            given = with_create_date(given)
        return given.select(*own.columns).unionByName(own)

    def partitions(self, layer: str) -> list[datetime.datetime]:
        """Load times of this store's loads of a load-stamped layer."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.table(layer)}").collect()
        return [datetime.datetime.fromisoformat(unquote(r[0].partition("=")[2])) for r in rows]

    def mark(self, layer: str, floor: datetime.datetime) -> datetime.datetime:
        """High-water mark of a load-stamped layer: its newest load, or ``floor``.

        This store's loads are known to the catalog; a given table is asked
        once for its greatest stamp.
        """
        if layer in self.given and layer not in self._given_marks:
            self._given_marks[layer] = self.given[layer].agg(F.max(TS)).first()[0]
        stamps = [*self.partitions(layer), self._given_marks.get(layer)]
        return max((s for s in stamps if s is not None), default=floor)

    def read_records(self, layer: str) -> DataFrame:
        """staging or raw as the six record columns."""
        return self.read(layer).select(*PAYLOAD, TS)

    def read_copy(self, version: int) -> DataFrame:
        return self.spark.read.schema(PRESENTATION_SCHEMA).parquet(*[self.copy_path(v) for v in self.copy_parts(version)])

    def copy_parts(self, version: int) -> list[int]:
        """The versions whose folders hold the rows of a copy: its own and those that it goes on from."""
        if version not in self._continues:
            # One row for each publish.
            self._continues |= {r["version"]: r["continues"] for r in self.publish_log().select("version", "continues").collect()}
        parts = [version]
        while (before := self._continues.get(parts[-1])) is not None:
            parts.append(before)
        return parts

    def publish_log(self) -> DataFrame:
        return self.spark.read.schema(PUBLISH_LOG_SCHEMA).parquet(self.publish_log_path)

    def versions(self, refresh: bool = False) -> tuple[int | None, int]:
        """(newest accepted copy, next free version number).

        Read from the publish log the first time, then kept up to date by
        this object's own publishes: a store has a single writer. A number is
        free if neither the log nor a copy that was broken off has it.
        """
        if self._versions is None or refresh:
            version = F.col("version")
            known = self.publish_log().agg(F.max(F.when(F.col("matches"), version)).alias("accepted"), F.max(version).alias("tried")).first()
            copies = [int(n.partition("=")[2]) for n in files.child_dirs(self.spark, f"{self.root}/production")]
            self._versions = (known["accepted"], max([known["tried"] or 0, *copies]) + 1)
        return self._versions

    def current_version(self) -> int | None:
        """The copy readers see now, always read from the publish log."""
        return self.versions(refresh=True)[0]

    def production(self) -> DataFrame:
        """Production as readers see it: the newest accepted copy; before the first, the given table or nothing."""
        version = self.current_version()
        if version is None and PRODUCTION in self.given:
            return self.given[PRODUCTION].select(*PRESENTATION_COLUMNS)
        if version is None:
            return self.spark.createDataFrame([], PRESENTATION_SCHEMA)
        return self.read_copy(version)

    # ---- writes ----------------------------------------------------------
    def append_staging(self, records: DataFrame) -> None:
        """Append records (six columns, bound by name) to staging."""
        clustered(with_create_date(records), "create_date").write.mode("append").partitionBy("create_date").parquet(
            self.path(STAGING)
        )

    def write_load(self, layer: str, df: DataFrame, load_ts: datetime.datetime) -> None:
        """Write the files of one load, replacing what an earlier attempt left there. ``add_loads`` makes them readable."""
        names = [n for n in _SCHEMAS[layer].fieldNames() if n != TS]
        df.select(*names).write.mode("overwrite").parquet(f"{self.path(layer)}/{TS}={quote(_stamp(load_ts), safe=' ')}")

    def write_loads(self, layer: str, df: DataFrame) -> None:
        """The same for the rows of several loads, each with its load time as ``create_ts``."""
        rows = clustered(df.select(*_SCHEMAS[layer].fieldNames()), TS)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(TS).parquet(self.path(layer))

    def add_loads(self, layer: str, load_times: Iterable[datetime.datetime]) -> None:
        """Let readers see these loads, all at once."""
        parts = " ".join(f"PARTITION ({TS} = '{_stamp(t)}')" for t in load_times)
        if parts:
            self.spark.sql(f"ALTER TABLE {self.table(layer)} ADD IF NOT EXISTS {parts}")
            self.spark.catalog.refreshTable(self.table(layer))

    def add_rows(self, layer: str, df: DataFrame) -> None:
        """Write rows of finished loads, such as those of an existing table, and let readers see them."""
        self.write_loads(layer, df)
        self.add_loads(layer, [r[0] for r in df.select(TS).distinct().collect()])

    def replace_rows(self, layer: str, df: DataFrame) -> None:
        """Put other rows in place of all of a layer's loads. Run it again if it breaks off."""
        if layer in self.given:
            raise ValueError(f"{layer} is a given table, which is never changed")
        self.write_loads(layer, df)
        times = {r[0] for r in df.select(TS).distinct().collect()}
        self.add_loads(layer, times)
        self._drop_partitions(layer, [t for t in self.partitions(layer) if t not in times])
        self.spark.catalog.refreshTable(self.table(layer))

    def drop_loads(self, layer: str, after: datetime.datetime) -> None:
        """Take this store's loads after a time out of a layer."""
        self._drop_partitions(layer, [t for t in self.partitions(layer) if t > after])

    def _drop_partitions(self, layer: str, load_times: Iterable[datetime.datetime]) -> None:
        parts = ", ".join(f"PARTITION ({TS} = '{_stamp(t)}')" for t in load_times)
        if parts:
            self.spark.sql(f"ALTER TABLE {self.table(layer)} DROP IF EXISTS {parts}")

    # ---- taking loads back -------------------------------------------------
    @property
    def reload_log_path(self) -> str:
        return f"{self.root}/reloads"

    def reload_log(self) -> DataFrame:
        return self.spark.read.schema("since timestamp_ntz, upto timestamp_ntz, finished boolean").parquet(self.reload_log_path)

    def record_reload(self, since: datetime.datetime, upto: datetime.datetime | None, finished: bool) -> None:
        row = self.spark.createDataFrame([(since, upto, finished)], "since timestamp_ntz, upto timestamp_ntz, finished boolean")
        row.coalesce(1).write.mode("append").parquet(self.reload_log_path)
        self._cut_given(since)

    def _cut_given(self, since: datetime.datetime) -> None:
        """Leave out given loads after ``since``: they were taken back."""
        for layer in set(LOADED) & set(self.given):
            self.given[layer] = self.given[layer].where(F.col(TS) <= ts_literal(since))
        self._given_marks = {}

    def extend_copy(self, version: int, rows: DataFrame, continues: int) -> None:
        """Write a copy that goes on from an accepted one, whose rows it takes over; ``rows`` are only those it adds."""
        self.write_copy(version, rows)
        self._continues[version] = continues

    def write_copy(self, version: int, rows: DataFrame) -> None:
        """Write a copy of production; readers see it once the publish log accepts it."""
        self._copies.add(version)
        rows.select(*PRESENTATION_COLUMNS).write.mode("errorifexists").parquet(self.copy_path(version))

    def record_publish(
        self, version: int, action: str, source_count: int | None, target_count: int | None, matches: bool, detail: str | None = None
    ) -> None:
        """Append one row to the publish log. An accepted row is the switch readers see."""
        row = (int(version), action, source_count, target_count, bool(matches), detail, _utc_now(), self._continues.get(version))
        self.spark.createDataFrame([row], PUBLISH_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.publish_log_path)
        self._published(version, matches)

    def record_reconciled(self, version: int, action: str, source_count: int) -> tuple[int, bool]:
        """Count copy ``version`` and append its publish-log row in one job.

        The row is accepted (the switch) exactly when the copy's row count
        equals ``source_count``. Returns the copy's count and the outcome.
        """
        observed = Observation("copy")
        target = F.col("target_count")
        row = (
            self.read_copy(version)
            .agg(F.count(F.lit(1)).alias("target_count"))
            .select(
                F.lit(int(version)).cast("long").alias("version"),
                F.lit(action).alias("action"),
                F.lit(int(source_count)).cast("long").alias("source_count"),
                target,
                (target == F.lit(int(source_count))).alias("matches"),
                F.when(target != F.lit(int(source_count)), F.lit("row counts differ")).alias("detail"),
                ts_literal(_utc_now()).alias("recorded_at"),
                F.lit(self._continues.get(version)).cast("long").alias("continues"),
            )
            .observe(observed, F.max("target_count").alias("target_count"))
        )
        row.coalesce(1).write.mode("append").parquet(self.publish_log_path)
        target_count = int(observed.get["target_count"])
        matches = target_count == source_count
        self._published(version, matches)
        return target_count, matches

    def _published(self, version: int, matches: bool) -> None:
        current, following = self.versions()
        self._versions = (version if matches else current, max(following, version + 1))
        if matches and self.named:
            parts = [f"SELECT * FROM parquet.`{self.copy_path(v)}`" for v in self.copy_parts(version)]
            self._name_production(f"({' UNION ALL '.join(parts)})")

    # ---- housekeeping of folders the store wrote -----------------------------
    def discard_copy(self, version: int) -> None:
        """Remove a copy that this object wrote; those of earlier sessions stay for their owner to expire."""
        if version in self._copies:
            files.remove_tree(self.spark, self.copy_path(version))

    def new_backup_name(self, label: str) -> str:
        return f"{label}-{uuid.uuid4().hex[:8]}"

    def backup_path(self, name: str) -> str:
        if "/" in name or name.startswith("."):
            raise ValueError(f"not a backup name: {name!r}")
        return f"{self.root}/backups/{name}"


def _utc_now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
