"""Streams that break off: topic publishing, lost messages and load metrics, over small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F
from tierflow.operators.messages import encode, parse
from tierflow.plans import LayerStore, files
from tierflow.schema import ENVELOPE_SCHEMA, RECORD_TABLE_SCHEMA
from tierflow.session import new_run_dir
from tierflow.streaming import layers, topic
from tierflow.streaming.common import DRAIN_TRIGGER, wait

ODD_RECORDS = [
    ("007", " Hill 1 ", "", "00501", "a", dt.datetime(2024, 1, 1, 0, 0, 0, 123456)),
    ("007", " Hill 1 ", "", "00501", "a", dt.datetime(2024, 1, 1, 0, 0, 0, 123456)),
    (None, None, None, None, None, None),
    ("8", "tab\tand \"quote\" \u0001", "Forlì", None, "B", dt.datetime(1969, 12, 31, 23, 59, 59)),
]


def _messages(spark, offsets):
    at = dt.datetime(2024, 1, 1)
    records = spark.createDataFrame([(str(o), "Hill 1", "Bari", "1", "A", at) for o in offsets], RECORD_TABLE_SCHEMA)
    columns = {"key": F.lit(None), "topic": F.lit("t"), "partition": F.lit(0), "timestamp_type": F.lit(0)}
    sent = encode(records).withColumn("offset", F.get_json_object(F.col("value").cast("string"), "$.uid")).withColumns(columns)
    return sent.select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE_SCHEMA.fields])


def test_load_metrics_hold_one_row_a_batch_also_when_it_runs_again(spark):
    run = new_run_dir(spark, "load-metrics")
    store = LayerStore(spark, f"{run}/store").create()
    new, old = dt.datetime(2024, 1, 2), dt.datetime(2000, 1, 1)  # the old one is before the mark of an empty layer
    for batch, times in enumerate([(new, new, new), (old, None)]):
        rows = [("1", "Hill 1", "Bari", "1", "A", t) for t in times]
        spark.createDataFrame(rows, RECORD_TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/source")
        for _ in range(2):
            stream = spark.readStream.schema(RECORD_TABLE_SCHEMA).parquet(f"{run}/source")
            wait(layers.stream_load_raw(stream, store, f"{run}/checkpoint", trigger=DRAIN_TRIGGER, metrics_path=f"{run}/metrics"))
            files.remove_tree(spark, f"{run}/checkpoint/commits/{batch}")
    got = layers.read_load_metrics(spark, f"{run}/metrics").orderBy("batch_id").collect()
    assert [(r["received"], r["written"], r["duplicate_groups"], r["first_message"]) for r in got] == [(3, 3, 1, new), (2, 0, 0, old)]
    assert got[0]["load_ts"] is not None and got[1]["load_ts"] is None
    assert store.read("raw").count() == 3 and store.read("duplicate_log").count() == 1
