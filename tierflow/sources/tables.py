"""The decision tables as single Parquet datasets in one folder.

A folder holds ``decision_feed``, ``decision_staging``, ``decision_raw``,
``decision_presentation``, ``decision_production``, ``duplicate_log`` and
``load_cycles``, each at ``<folder>/<name>.parquet``. Reads declare no
schema beyond what the files carry, and stay lazy: Catalyst prunes columns
and pushes filters into each scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FEED = "decision_feed"
STAGING = "decision_staging"
RAW = "decision_raw"
PRESENTATION = "decision_presentation"
PRODUCTION = "decision_production"
DUPLICATE_LOG = "duplicate_log"
LOAD_CYCLES = "load_cycles"

TABLES = (FEED, STAGING, RAW, PRESENTATION, PRODUCTION, DUPLICATE_LOG, LOAD_CYCLES)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A glob naming exactly one table, for ``readStream`` (which only accepts folders and globs)."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def append_by_name(df: DataFrame, path: str, schema: StructType, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table, binding columns by name.

    The rows are arranged in the table's column order first, so columns that
    arrive in another order are never swapped, even between columns of the
    same type. A missing or extra column is an error.
    """
    names = [f.name for f in schema.fields]
    missing = set(names) - set(df.columns)
    extra = set(df.columns) - set(names)
    if missing or extra:
        raise ValueError(f"columns do not match the table: missing {sorted(missing)}, extra {sorted(extra)}")
    df.select(*[df[n].cast(f.dataType).alias(n) for n, f in zip(names, schema.fields)]).write.mode("append").partitionBy(
        *partition_by
    ).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table. Every row and column, until the plan prunes them."""
    return spark.read.parquet(table_path(folder, name))


def query_tables(spark: SparkSession, folder: str, query: str) -> DataFrame:
    """The rows of a SQL query that names the tables of ``folder``.

    The names hold in a session of their own, so they hide no view or table
    of the caller's. Invalid text or an unknown table is an error at once.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    for name in TABLES:
        read_table(own, folder, name).createOrReplaceTempView(name)
    return own.sql(query)


class TableFolder:
    """The seven decision tables of one folder, read on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    @property
    def feed(self) -> DataFrame:
        return self.read(FEED)

    @property
    def staging(self) -> DataFrame:
        return self.read(STAGING)

    @property
    def raw(self) -> DataFrame:
        return self.read(RAW)

    @property
    def presentation(self) -> DataFrame:
        return self.read(PRESENTATION)

    @property
    def production(self) -> DataFrame:
        return self.read(PRODUCTION)

    @property
    def duplicate_log(self) -> DataFrame:
        return self.read(DUPLICATE_LOG)

    @property
    def load_cycles(self) -> DataFrame:
        return self.read(LOAD_CYCLES)
