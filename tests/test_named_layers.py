"""Layers read by name, fields with other names, and histories, over small rows made up for the tests."""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from tierflow.functions.codec import parse_record, parse_renamed
from tierflow.operators.decisions import decision_history
from tierflow.plans import run_cycle
from tierflow.plans.publish import PublishError, publish_production
from tierflow.schema import PAYLOAD, RECORD_TABLE_SCHEMA

DAY = dt.datetime(2024, 1, 1)
RECORD = ("1", "Hill 1", "Bari", "1", "A")


MESSAGES = {
    '{"UID":"1","uid":null,"Address":"x","address":""}': ("1", "", None, None, None),
    '{"Postcode":"3","postcode":"2","City":{"a": 1},"Decision":true}': (None, None, '{"a":1}', "2", "true"),
    '{"uiD":"1","POSTCODE":"2"}': (None,) * 5,
    '{"uid":"1"} x': None,
    "[1]": None,
    "": None,
}


def test_fields_are_found_under_any_of_their_names(spark):
    rows = spark.createDataFrame([(m,) for m in MESSAGES], "message string")
    got = {r[0]: r[1] and tuple(r[1]) for r in rows.select("message", parse_renamed("message")).collect()}
    assert got == MESSAGES


def test_usual_names_give_the_usual_values(spark):
    texts = ['{"uid":007}', '{"uid":1.50,"city":[1, 2]}', "{'uid':'1'}", '{"uid":NaN}', '{"uid":"\\u00e9","decision":false}', "null"]
    rows = spark.createDataFrame([(t,) for t in texts], "message string").select(parse_record("message").alias("a"), parse_renamed("message").alias("b"))
    assert rows.where(F.expr(" AND ".join(f"a.{c} <=> b.{c}" for c in PAYLOAD))).count() == len(texts)


@pytest.mark.parametrize("unit", ["day", "hour", "year"])
def test_history_crosses_the_spans_that_tasks_order(spark, unit):
    hours = [(0, "a"), (0, "A"), (1, "A"), (30, "A"), (30, "B"), (60, "b"), (90, "c"), (91, "B"), (92, "B"), (92, "B")]
    rows = [("7", None, None, None, d, DAY + dt.timedelta(hours=h)) for h, d in hours]
    rows += [(None, None, None, None, "A", DAY), ("7", None, None, None, None, DAY), ("7", None, None, None, "C", None)]
    got = decision_history(spark.createDataFrame(rows, RECORD_TABLE_SCHEMA), unit=unit).orderBy("valid_from").collect()
    at = [DAY + dt.timedelta(hours=h) for h in (0, 60, 90, 91)]
    assert [tuple(r) for r in got] == [
        ("7", "A", at[0], at[1], 4),
        ("7", "B", at[1], at[2], 1),
        ("7", "C", at[2], at[3], 1),
        ("7", "B", at[3], None, 3),
    ]


def _plain_history(rows):
    wanted = []
    for uid in sorted({r[0] for r in rows}):
        last = None
        for at in sorted({r[5] for r in rows if r[0] == uid}):
            here = [r[4].upper() for r in rows if r[0] == uid and r[5] == at]
            if last and last[1] == min(here):
                last[4] += here.count(last[1])
                continue
            if last:
                last[3] = at
            last = [uid, min(here), at, None, here.count(min(here))]
            wanted.append(last)
    return wanted


def test_history_equals_a_plain_loop_and_orders_each_row_once(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("123"), None, None, None, rnd.choice("aABbC"), DAY + dt.timedelta(hours=rnd.randint(0, 200))) for _ in range(600)]
    wanted = _plain_history(rows)
    for unit in ("day", "hour"):
        history = decision_history(spark.createDataFrame(rows, RECORD_TABLE_SCHEMA), unit=unit)
        assert [list(r) for r in history.orderBy("uid", "valid_from").collect()] == wanted
        # A sum from each row to the last one takes the square of a frequent uid's rows, and a join reads them again.
        plan = history._jdf.queryExecution().optimizedPlan().toString()
        assert "currentrow$(), unboundedfollowing$()" not in plan and "Join" not in plan


def test_history_of_uids_cut_between_tasks(spark):
    rnd = random.Random(6)
    rows = [(str(rnd.randint(10, 40)), None, None, None, rnd.choice("AAAb"), DAY + dt.timedelta(hours=rnd.randint(0, 99))) for _ in range(900)]
    kept = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions", "spark.sql.execution.arrow.maxRecordsPerBatch")}
    try:
        for tasks, batch in ((60, 3), (7, 10_000)):
            for key, value in zip(kept, ("false", str(tasks), str(batch))):
                spark.conf.set(key, value)
            history = decision_history(spark.createDataFrame(rows, RECORD_TABLE_SCHEMA), unit="hour")
            assert [list(r) for r in history.orderBy("uid", "valid_from").collect()] == _plain_history(rows)
            # All rows are sorted once, when periods are found; no second sort or aggregate takes them again.
            assert "Aggregate" not in history._jdf.queryExecution().optimizedPlan().toString()
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)
