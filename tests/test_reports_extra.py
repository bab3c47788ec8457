"""Reports whose result is approximate or partly open, checked against exact computations."""

import datetime
import json
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, data_folder, duckdb_rows
from tierflow.jobs import feed, layers, loads
from tierflow.sources.envelopes import kafka_source_options
from tierflow.sources.jdbc import increment_query
from tierflow.sources.tables import read_table
from tierflow.streaming.topic import kafka_sink_options


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_uids_within_five_percent(spark, folder):
    path = data_folder(folder)
    got = {r["create_ts"]: (r["rows"], r["distinct_uids_estimate"]) for r in layers.approx_distinct_uids_by_load(spark, path).collect()}
    exact = duckdb_rows(path, "SELECT create_ts, count(*), count(DISTINCT uid) FROM decision_raw GROUP BY create_ts")
    assert len(got) == len(exact)
    for ts, rows, distinct in exact:
        est_rows, estimate = got[ts]
        assert est_rows == rows
        assert abs(estimate - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_keeps_bytes(spark, folder):
    path = data_folder(folder)
    rows = feed.decode_envelopes(spark, path).collect()
    feed_rows = spark.read.parquet(f"{path}/decision_feed.parquet").select("value", "timestamp").collect()
    assert len(rows) == len(feed_rows)
    valid = [(None if v is None else bytes(v).decode("utf-8"), t) for v, t in feed_rows if v is None or _utf8(v)]
    want, got = Counter(valid), Counter((r["value_text"], r["timestamp"]) for r in rows)
    assert not (want - got)  # every NULL or UTF-8 value comes back exactly
    assert sum((got - want).values()) == len(feed_rows) - len(valid)  # text of other bytes is left open


def _utf8(b):
    try:
        bytes(b).decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_hot_uids_shares_sum_below_one(spark):
    got = layers.hot_uids(spark, data_folder("sf0.01")).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert sum(r["share"] for r in got) <= 1.0
    assert got[0]["rows"] >= got[-1]["rows"]


def test_connector_options():
    src = kafka_source_options("broker:9092", "decisions")
    assert src["subscribe"] == "decisions" and src["startingOffsets"] == "latest"
    assert kafka_source_options("b", "t", starting_offsets="earliest")["startingOffsets"] == "earliest"
    assert kafka_sink_options("b", "t") == {"kafka.bootstrap.servers": "b", "topic": "t"}
    sql = increment_query("STAGING", "RAW")
    assert "create_ts > (SELECT COALESCE(MAX(create_ts), TIMESTAMP '2001-01-01 00:00:00') FROM RAW)" in sql


def test_feed_summary_counts_empty_values(spark):
    path = data_folder("odd")
    got = feed.feed_partition_summary(spark, path).agg(F.sum("null_values")).first()[0]
    want = duckdb_rows(path, "SELECT count(*) FROM decision_feed WHERE value IS NULL OR octet_length(value) = 0")[0][0]
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fields_seen_match_a_json_parser(spark, folder):
    seen = {}
    for value, ts in read_table(spark, data_folder(folder), "decision_feed").select("value", "timestamp").collect():
        try:
            message = json.loads(bytes(value or b"").decode(), parse_constant=_no_constant)
        except ValueError:
            continue
        for field in message if isinstance(message, dict) else ():
            seen.setdefault(field, []).append(ts)
    known = {"uid", "address", "city", "zipcode", "decision"}
    want = [(field, len(ts), min(ts), max(ts), field in known) for field, ts in seen.items()]
    assert_same_rows(feed.message_fields_seen(spark, data_folder(folder)).collect(), want, folder)


def _no_constant(name):
    raise ValueError(name)


def test_source_rows_by_sql(spark):
    folder = data_folder("sf0.001")
    got = loads.source_rows_by_sql(spark, folder).collect()
    want = duckdb_rows(folder, """SELECT uid, address, city, zipcode, decision FROM decision_raw
                                  WHERE create_ts > (SELECT max(create_ts) FROM decision_presentation)""")
    assert_same_rows([r[:5] for r in got], want)
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    (stamp,) = {r["create_ts"] for r in got}
    assert abs(now - stamp) < datetime.timedelta(minutes=5)
    with pytest.raises(AnalysisException):
        loads.source_rows_by_sql(spark, folder, "SELECT * FROM no_such_table")


def test_live_cycle_loads_up_to_now(spark):
    folder = data_folder("sf0.001")
    (row,) = loads.run_live_cycle(spark, folder).collect()
    # All staging rows are older than now, so the cycle takes every one after raw's mark.
    sql = loads.RUN_LOAD_CYCLE_SQL.replace(layers.LOAD_TS_SQL, "TIMESTAMP '2100-01-01'")
    assert_same_rows([row[1:]], duckdb_rows(folder, sql))
    with pytest.raises(ValueError):
        loads.run_live_cycle(spark, folder, floor="yesterday")
