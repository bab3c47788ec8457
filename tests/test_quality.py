"""Patterns of the data-quality reports at the ends of values."""

import datetime

from tierflow.operators.quality import invalid_records, value_profile
from tierflow.schema import RECORD_TABLE_SCHEMA


def test_line_ends_are_no_part_of_a_value(spark):
    ts = datetime.datetime(2024, 1, 2)
    rows = spark.createDataFrame([("123\n", "x \r", "c", "1", "A", ts), ("123", "x ", "c", "1", "A", ts)], RECORD_TABLE_SCHEMA)
    assert [(r["uid"], r["problems"]) for r in invalid_records(rows).collect()] == [("123\n", ["uid_format"])]
    padded = {r["column_name"]: r["padded"] for r in value_profile(rows).collect()}
    assert padded["uid"] == 1 and padded["address"] == 1


def test_an_empty_table_has_a_profile(spark):
    rows = value_profile(spark.createDataFrame([], RECORD_TABLE_SCHEMA)).collect()
    assert sorted(r["column_name"] for r in rows) == ["address", "city", "decision", "uid", "zipcode"]
    assert {tuple(r)[1:] for r in rows} == {(0, 0, 0, 0, 0, None)}
