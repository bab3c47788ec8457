"""Stored layers and the jobs that move data between them."""

from tierflow.plans.cycle import CycleFailed, backfill, reload_since, replay_cycles, run_cycle, settled_load_ts
from tierflow.plans.loads import LoadMetrics, load_presentation, load_raw, load_raw_with_missed, load_schedule
from tierflow.plans.publish import PublishError, Reconciliation, publish_production, restore_production, snapshot_production
from tierflow.plans.store import LayerStore

__all__ = [
    "CycleFailed",
    "LayerStore",
    "LoadMetrics",
    "PublishError",
    "Reconciliation",
    "backfill",
    "load_presentation",
    "load_raw",
    "load_raw_with_missed",
    "load_schedule",
    "publish_production",
    "reload_since",
    "replay_cycles",
    "restore_production",
    "run_cycle",
    "settled_load_ts",
    "snapshot_production",
]
