"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Micro-batch interval for live ingest.
LIVE_TRIGGER = {"processingTime": "6 seconds"}
# Process everything available now, in as many micro-batches as the source
# limits allow, then stop: for backfills and tests.
DRAIN_TRIGGER = {"availableNow": True}


def with_trigger(writer: DataStreamWriter, trigger: Mapping[str, object] | None) -> DataStreamWriter:
    return writer.trigger(**dict(trigger or LIVE_TRIGGER))


def wait(query: StreamingQuery) -> StreamingQuery:
    """Block until the query ends; raise the query's own error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
    return query
