"""Message codec: parse against a brute-force parser, quarantine reasons, and the encode round trip."""

import datetime

import pytest
from pyspark.sql import functions as F

from tests.brute import FIELDS, parse_message, unparsed_reason
from tests.helpers import data_folder
from tierflow.jobs import feed as feed_jobs
from tierflow.operators.messages import encode, parse, unparsed
from tierflow.schema import ENVELOPE_SCHEMA, RECORD_TABLE_SCHEMA

# Messages made up for the test: valid, odd and broken JSON.
MESSAGES = [
    ('{"uid":42,"zipcode":"00501","city":"Forl\\u00ec","decision":"a"}', ("42", None, "Forlì", "00501", "a")),
    ('{"UID":1,"decision":"A"}', (None, None, None, None, "A")),
    ('{"uid":2,"postcode":"1"}', ("2", None, None, None, None)),
    ('{"uid":{"k": 1},"decision":true}', ('{"k":1}', None, None, None, "true")),
    ('{"uid":"0021007","address":"  2 \\"Mill\\" Lane\\t","decision":null}', ("0021007", '  2 "Mill" Lane\t', None, None, None)),
    ('{\n  "uid": 3,\n  "city": "Bari"\n}', ("3", None, "Bari", None, None)),
    ('{"uid":3,"city":', (None,) * 5),
    ("nope", (None,) * 5),
    ("null", (None,) * 5),
    ('[{"uid":4}]', (None,) * 5),
    ('{"uid":007}', (None,) * 5),
    ("{}", (None,) * 5),
    ("{'uid':'1'}", (None,) * 5),
    ('{"uid":1} trailing', (None,) * 5),
    ('{"uid":1}{"uid":2}', (None,) * 5),
    ('{"uid":1},{"uid":2}', (None,) * 5),
    ('{"uid":NaN}', (None,) * 5),
    ("", (None,) * 5),
    (None, (None,) * 5),
]

REASONS = {"nope": "not_json", "null": "not_object", '[{"uid":4}]': "not_object", '{"uid":007}': "not_json",
           "{}": "no_fields", '{"x":1,"x":2}': "no_fields", "{} junk": "not_json", "{},{}": "not_json", "5": "not_object", '"{"': "not_object", "": "empty", None: "null", '{"uid":3,"city":': "not_json", '{"UID":1}': "no_fields"}


def _envelopes(spark, values):
    ts = datetime.datetime(2024, 1, 5, 12, 0, tzinfo=datetime.timezone.utc)
    rows = [(None, None if v is None else v.encode("utf-8"), "t", 0, i, ts, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_parse_fixed_messages(spark):
    got = parse(_envelopes(spark, [m for m, _ in MESSAGES]), keep=("offset",)).orderBy("offset").collect()
    assert len(got) == len(MESSAGES)
    for row, (msg, want) in zip(got, MESSAGES):
        assert tuple(row[f] for f in FIELDS) == want, msg
        assert row["create_ts"] == datetime.datetime(2024, 1, 5, 12, 0)


def test_unparsed_reasons(spark):
    got = {r["value"]: r["reason"] for r in unparsed(_envelopes(spark, list(REASONS))).collect()}
    for msg, reason in REASONS.items():
        key = None if msg is None else msg.encode("utf-8")
        assert got[key] == reason, msg
        assert unparsed_reason(key) == reason


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, folder):
    rows = feed_jobs.parse_decision_messages(spark, data_folder(folder)).collect()
    values = {
        (r["partition"], r["offset"]): r["value"]
        for r in spark.read.parquet(f"{data_folder(folder)}/decision_feed.parquet").select("partition", "offset", "value").collect()
    }
    checked = 0
    for r in rows:
        want = parse_message(values[(r["partition"], r["offset"])])
        if want is None:  # bytes that are not UTF-8: the payload is left open
            continue
        assert tuple(r[f] for f in FIELDS) == want
        checked += 1
    assert checked > 0.99 * len(rows)


def test_encode_round_trip(spark):
    # Records made up for the test, with padding, quotes, control characters and both Unicode forms.
    rows = [
        ("0021007", ' 1 "Mill" Lane\\', "Forlì", "00501", "a", datetime.datetime(2024, 1, 2, 3, 4, 5, 678000)),
        ("x", "tab\there\nnew", "Forlì", "", " A", None),
        (None, None, None, None, None, datetime.datetime(1970, 1, 1)),
    ]
    records = spark.createDataFrame(rows, RECORD_TABLE_SCHEMA)
    envelopes = encode(records).select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), "timestamp", F.lit(0).alias("timestamp_type"),
    )
    back = parse(envelopes).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
