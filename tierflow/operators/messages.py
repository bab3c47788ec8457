"""Envelope -> record transforms, shared by batch jobs and streams."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.codec import all_payload_null, decode_value, encode_record, is_json_object, parse_record, unparsed_reason
from tierflow.functions.time import utc_instant, utc_wall_clock
from tierflow.schema import PAYLOAD, TS


def decode(envelopes: DataFrame) -> DataFrame:
    """Keep the message text and time."""
    return envelopes.select(decode_value("value").alias("value_text"), "timestamp")


def parse(envelopes: DataFrame, keep: Sequence[str] = (), record: Callable[[Column], Column] = parse_record) -> DataFrame:
    """Envelopes -> ``keep`` columns, the five payload fields and the UTC message time.

    One row per envelope: repeated envelopes give repeated rows, and a
    message that cannot be parsed gives five NULLs. ``record`` makes the
    fields of a message's text.
    """
    return envelopes.select(
        *keep,
        record(decode_value("value")).alias("record"),
        utc_wall_clock("timestamp").alias(TS),
    ).select(*keep, *[F.col(f"record.{c}").alias(c) for c in PAYLOAD], TS)


def with_parse_status(envelopes: DataFrame) -> DataFrame:
    """Envelopes with their parsed payload and ``unparsed`` (all five fields NULL)."""
    parsed = envelopes.select("*", parse_record(decode_value("value")).alias("record"))
    return parsed.select(
        *envelopes.columns,
        *[F.col(f"record.{c}").alias(c) for c in PAYLOAD],
    ).withColumn("unparsed", all_payload_null())


def unparsed(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose parse gives five NULLs, with the reason."""
    return with_parse_status(envelopes).where("unparsed").select(
        "topic", "partition", "offset", "timestamp", "value",
        unparsed_reason("value", decode_value("value")).alias("reason"),
    )


def fields_seen(envelopes: DataFrame) -> DataFrame:
    """Every top-level field name of the messages that are JSON objects: how many carry it, since when and until when.

    ``parsed`` tells the five fields that ``parse`` keeps from those it drops.
    """
    text = decode_value("value")
    objects = envelopes.where(F.is_valid_utf8(text) & is_json_object(text))
    return (
        objects.select("timestamp", F.explode(F.array_distinct(F.json_object_keys(text))).alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
        .withColumn("parsed", F.col("field").isin(*PAYLOAD))
    )


def encode(records: DataFrame) -> DataFrame:
    """Records -> envelopes ``(value, timestamp)``: JSON bytes and the stamp as a UTC instant."""
    return records.select(encode_record().alias("value"), utc_instant(TS).alias("timestamp"))
