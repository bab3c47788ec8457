"""Row counts and reconciliations across layers.

Side-by-side counts are built from one union of tagged rows and one
partially aggregated group-by, rather than a join per table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.schema import COUNT_REPORT_COLUMNS, PRESENTATION_COLUMNS, TS


def row_count(df: DataFrame) -> Column:
    """Row count of a table as a scalar subquery."""
    return df.agg(F.count(F.lit(1))).scalar()


def side_by_side(spark: SparkSession, values: Mapping[str, Column]) -> DataFrame:
    """Independent one-value results in one row."""
    return spark.range(1).select(*[v.alias(k) for k, v in values.items()])


def layer_counts(
    spark: SparkSession,
    production: DataFrame,
    presentation: DataFrame,
    raw: DataFrame,
    staging: DataFrame,
    duplicate_log: DataFrame,
) -> DataFrame:
    """One row with the row count of every table."""
    tables = (production, presentation, raw, staging, duplicate_log)
    return side_by_side(spark, {name: row_count(t) for name, t in zip(COUNT_REPORT_COLUMNS, tables)})


def reconcile(spark: SparkSession, source: DataFrame, target: DataFrame) -> DataFrame:
    """Source and target row counts and whether they agree. Contents are not compared."""
    counts = side_by_side(spark, {"source_count": row_count(source), "target_count": row_count(target)})
    return counts.withColumn("matches", F.col("source_count") == F.col("target_count"))


def _tagged_counts(keys: list[str], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per key, the number of rows in each table (0 where absent), from one union."""
    names = list(tables)
    union = None
    for name, df in tables.items():
        part = df.select(*keys, *[F.lit(1 if n == name else 0).alias(n) for n in names])
        union = part if union is None else union.unionByName(part)
    return union.groupBy(*keys).agg(*[F.sum(n).cast("bigint").alias(n) for n in names])


def counts_per_load(raw: DataFrame, presentation: DataFrame, production: DataFrame, ts: str = TS) -> DataFrame:
    """Per load stamp, rows in raw, presentation and production side by side."""
    return _tagged_counts(
        [ts],
        {"raw_rows": raw, "presentation_rows": presentation, "production_rows": production},
    )


def uid_trail(
    staging: DataFrame, raw: DataFrame, presentation: DataFrame, production: DataFrame, duplicate_log: DataFrame
) -> DataFrame:
    """Per non-NULL uid, its rows in every table."""
    tables = {
        "staging_rows": staging,
        "raw_rows": raw,
        "presentation_rows": presentation,
        "production_rows": production,
        "log_rows": duplicate_log,
    }
    return _tagged_counts(["uid"], {k: v.where(F.col("uid").isNotNull()) for k, v in tables.items()})


def content_diff(presentation: DataFrame, production: DataFrame, cols=PRESENTATION_COLUMNS) -> DataFrame:
    """Rows one side holds more often than the other, with the surplus (NULL equals NULL)."""
    counted = _tagged_counts(list(cols), {"p": presentation, "q": production})
    return counted.where(F.col("p") != F.col("q")).select(
        *cols,
        F.when(F.col("p") > F.col("q"), F.lit("presentation_only")).otherwise(F.lit("production_only")).alias("side"),
        F.abs(F.col("p") - F.col("q")).cast("bigint").alias("copies"),
    )
