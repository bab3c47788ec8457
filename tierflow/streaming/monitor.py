"""Running per-partition ingest monitor."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierflow.operators.messages import with_parse_status
from tierflow.streaming.common import with_trigger


def partition_progress(envelopes: DataFrame) -> DataFrame:
    """Per (topic, partition): messages seen, highest offset, unparseable messages.

    A streaming aggregation: partial counts per task, one small state row per
    topic partition in the state store.
    """
    return with_parse_status(envelopes).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("offset").alias("max_offset"),
        F.count_if("unparsed").alias("unparsed"),
    )


def start_partition_monitor(
    envelopes: DataFrame, output_path: str, checkpoint: str, trigger: Mapping[str, object] | None = None
) -> StreamingQuery:
    """Keep ``output_path`` holding the current per-partition progress, rewritten after each micro-batch."""

    def write(snapshot: DataFrame, batch_id: int) -> None:
        snapshot.repartition(1).write.mode("overwrite").parquet(output_path)

    writer = (
        partition_progress(envelopes)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()
