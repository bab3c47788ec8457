"""Publishing production: a checked full copy of presentation, and backups.

Production is never emptied in place. A publish writes presentation to a
new copy, counts the source and the copy independently, and only when they
agree appends an accepted row to the publish log, which is the atomic
switch readers follow. Until then readers keep seeing the previous copy; a
failed or short copy is removed and production is left exactly as it was.

Loads never change once they are in presentation. So a publish that follows
another one directly, as in a replay, may take over the rows of that copy and
write only the loads added since. The whole of both tables is still counted.
"""

from __future__ import annotations

import dataclasses
import datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tierflow.functions.time import ts_literal
from tierflow.plans import files
from tierflow.plans.store import PRESENTATION, LayerStore
from tierflow.schema import PRESENTATION_COLUMNS, PRESENTATION_SCHEMA, TS

#: A copy in so many folders is followed by one that is written whole, so that readers never list many.
MAX_PARTS = 32


@dataclasses.dataclass(frozen=True)
class Reconciliation:
    """Outcome of a publish: both counts and whether production was switched."""

    version: int
    source_count: int | None
    target_count: int | None
    matches: bool
    detail: str | None = None


class PublishError(RuntimeError):
    """A publish was refused; production still holds its previous copy."""

    def __init__(self, result: Reconciliation):
        super().__init__(f"publish of version {result.version} refused: {result.detail}")
        self.result = result


def _count_if_readable(source: DataFrame) -> int | None:
    """The source's rows for the log of a failed copy; None if the source itself is what failed."""
    try:
        return source.count()
    except PySparkException:
        return None


def _publish_copy(
    store: LayerStore, action: str, source: DataFrame, rows: DataFrame | None, continues: int | None = None
) -> Reconciliation:
    """Copy ``rows`` (``source`` itself when None) to a new version, reconcile, then switch.

    When copying the source itself, its row count is observed while it is
    read for the copy; otherwise the source is counted on its own. The copy
    is counted from its written files by the same job that appends its
    publish-log row, so the reconciliation and the switch are one step.
    With ``continues``, ``rows`` are what the copy has more than that version.
    """
    previous, version = store.versions()
    observed = Observation("source") if rows is None else None
    if observed is not None:
        rows = source.observe(observed, F.count(F.lit(1)).alias("rows"))
    try:
        if continues is None:
            store.write_copy(version, rows)
        else:
            store.extend_copy(version, rows, continues)
    except Exception as err:
        store.discard_copy(version)
        result = Reconciliation(version, _count_if_readable(source), None, False, f"copy failed: {type(err).__name__}")
        store.record_publish(version, action, result.source_count, None, False, result.detail)
        raise PublishError(result) from err

    source_count = int(observed.get["rows"]) if observed is not None else source.count()
    target_count, matches = store.record_reconciled(version, action, source_count)
    if not matches:
        store.discard_copy(version)
        raise PublishError(Reconciliation(version, source_count, target_count, False, "row counts differ"))
    if previous is not None and previous != version and continues is None:
        for part in store.copy_parts(previous):
            store.discard_copy(part)
    return Reconciliation(version, source_count, target_count, True)


def publish_production(
    store: LayerStore, copy_rows: DataFrame | None = None, since: datetime.datetime | None = None
) -> Reconciliation:
    """Replace production with a full copy of presentation, checked by row count.

    ``copy_rows`` is what gets written as the copy (presentation unless
    given, e.g. rows that went through another connector); the check always
    counts presentation itself, so a copy that lost or gained rows is refused.
    Raises ``PublishError`` when refused.

    Pass ``since`` only if production is a copy of presentation's loads up to
    that time: then just the later ones are written, beside that copy.
    """
    source, current = store.read(PRESENTATION), store.versions()[0]
    if copy_rows is None and since is not None and current is not None and len(store.copy_parts(current)) < MAX_PARTS:
        return _publish_copy(store, "publish", source, source.where(F.col(TS) > ts_literal(since)), current)
    return _publish_copy(store, "publish", source, copy_rows)


def replace_production(store: LayerStore, rows: DataFrame) -> Reconciliation:
    """Put other rows in production, such as those of an existing table, checked and switched like any copy."""
    return _publish_copy(store, "replace", rows, None)


def publish_history(store: LayerStore) -> DataFrame:
    """Every attempt to publish, oldest first: version, row counts of source and copy, and whether production was switched.

    ``copy_count`` is NULL for a copy that was never finished. The log has one row per publish, so numbering it is cheap.
    """
    published = store.publish_log().where(F.col("action") == "publish")
    return published.select(
        F.row_number().over(Window.orderBy("version")).cast("long").alias("attempt"),
        "version",
        "source_count",
        F.col("target_count").alias("copy_count"),
        F.col("matches").alias("switched"),
    )


def snapshot_production(store: LayerStore, label: str = "production") -> str:
    """Copy production to a new backup table in the store and return the backup's name.

    The backup is an ordinary Parquet table: it outlives the session and is
    untouched by later publishes.
    """
    name = store.new_backup_name(label)
    store.production().select(*PRESENTATION_COLUMNS).write.mode("errorifexists").parquet(store.backup_path(name))
    return name


def read_backup(store: LayerStore, name: str) -> DataFrame:
    return store.spark.read.schema(PRESENTATION_SCHEMA).parquet(store.backup_path(name))


def restore_production(store: LayerStore, backup: str, drop_backup: bool = False) -> Reconciliation:
    """Put production back to a backup, replacing whatever it holds.

    The backup is published like any copy, so the restore is checked and
    switched atomically. With ``drop_backup`` the backup is removed, and only
    once the restore has been accepted.
    """
    result = _publish_copy(store, "restore", read_backup(store, backup), None)
    if drop_backup:
        remove_backup(store, backup)
    return result


def truncate_production(store: LayerStore) -> Reconciliation:
    """Switch production to an empty copy with the same columns; earlier copies stay restorable from backups."""
    empty = store.spark.createDataFrame([], PRESENTATION_SCHEMA)
    return _publish_copy(store, "truncate", empty, None)


def remove_backup(store: LayerStore, backup: str) -> None:
    """Remove a backup made by ``snapshot_production``."""
    files.remove_tree(store.spark, store.backup_path(backup))
