"""Record layouts and fixed values shared by every layer."""

from __future__ import annotations

import datetime

from pyspark.sql import types as T

# The five payload fields of a decision record, in wire order.
PAYLOAD = ("uid", "address", "city", "zipcode", "decision")

# Load-stamp column carried by every layer table.
TS = "create_ts"

# High-water mark used when a target layer holds no rows yet.
FLOOR = datetime.datetime(2001, 1, 1, 0, 0, 0)

# Decision code counted as good; matched without regard to letter case.
GOOD_DECISION = "A"

# The message schema: five strings, nothing inferred. Numbers such as a
# numeric uid arrive as their literal text, so leading zeros are kept.
RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in PAYLOAD])

# Every name under which producers send each field, the usual one first.
FIELD_NAMES = {
    "uid": ("uid", "UID"),
    "address": ("address", "Address"),
    "city": ("city", "City"),
    "zipcode": ("zipcode", "postcode", "Postcode"),
    "decision": ("decision", "Decision"),
}

# staging and raw: the payload plus a stamp (message time in staging, load time in raw).
RECORD_TABLE_SCHEMA = T.StructType(
    list(RECORD_SCHEMA.fields) + [T.StructField(TS, T.TimestampNTZType(), True)]
)

# presentation and production.
PRESENTATION_COLUMNS = ("uid", "decision", "is_good_decision", TS)
PRESENTATION_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.StringType(), True),
        T.StructField("decision", T.StringType(), True),
        T.StructField("is_good_decision", T.StringType(), True),
        T.StructField(TS, T.TimestampNTZType(), True),
    ]
)

# duplicate_log: one row per duplicate group found by a raw load.
DUPLICATE_LOG_SCHEMA = T.StructType(
    [T.StructField("uid", T.StringType(), True), T.StructField(TS, T.TimestampNTZType(), True)]
)

# Topic envelopes as a Kafka source returns them.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
    ]
)

# The load schedule.
LOAD_CYCLES_SCHEMA = T.StructType(
    [T.StructField("cycle_id", T.LongType(), True), T.StructField("load_ts", T.TimestampNTZType(), True)]
)

# Count report over all five tables, in the order the report has always used.
COUNT_REPORT_COLUMNS = ("prod_count", "prese_count", "raw_count", "stage_lake_count", "duplicates_count")

# Position of a message on the topic.
POSITION = ("topic", "partition", "offset")
