"""An external SQL database as source and sink, through Spark's JDBC data source.

Connection settings (URL, user, password, driver) always come from the
caller; nothing is stored here.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, sql: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Have the database run ``sql`` and expose its result.

    Use ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` in
    ``options`` to read a large result in parallel; a single query reads
    through one connection.
    """
    # As a table expression, since Spark refuses to divide what is given as a query.
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({sql}) query_result")
    return reader.options(**dict(options or {})).load()


def increment_query(source_table: str, target_table: str, floor: str = "2001-01-01 00:00:00") -> str:
    """SQL the database runs to return the rows newer than the target's mark."""
    return (
        f"SELECT uid, address, city, zipcode, decision, create_ts FROM {source_table} "
        f"WHERE create_ts > (SELECT COALESCE(MAX(create_ts), TIMESTAMP '{floor}') FROM {target_table})"
    )


def append_table(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None) -> None:
    """Append rows to a database table. At-least-once: a retried write can repeat rows."""
    df.write.format("jdbc").option("url", url).option("dbtable", table).options(**dict(options or {})).mode("append").save()
