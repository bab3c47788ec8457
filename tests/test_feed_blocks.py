"""Ordered feed analytics must not depend on how offsets are cut into blocks."""

import datetime as dt

import pytest

from tests.helpers import assert_same_rows, data_folder
from tierflow.operators import feed
from tierflow.schema import ENVELOPE_SCHEMA

UTC = dt.timezone.utc


def _brute(rows):
    """Per partition, in offset order over distinct positions: gaps, late positions, retries."""
    by_part = {}
    for r in {(r[2], r[3], r[4]): r for r in rows}.values():
        by_part.setdefault((r[2], r[3]), []).append(r)
    gaps, late, retries = [], [], []
    for (topic, part), items in by_part.items():
        items.sort(key=lambda r: r[4])
        prior_max = None
        for prev, cur in zip([None] + items[:-1], items):
            if prev is not None:
                if cur[4] - prev[4] > 1:
                    gaps.append((topic, part, prev[4] + 1, cur[4] - 1, cur[4] - prev[4] - 1))
                if cur[1] and cur[1] == prev[1]:
                    retries.append((topic, part, cur[4], prev[4], int((cur[5] - prev[5]).total_seconds() * 1000)))
            if prior_max is not None and cur[5] < prior_max:
                late.append((topic, part, cur[4], cur[5], (prior_max - cur[5]).total_seconds()))
            prior_max = cur[5] if prior_max is None else max(prior_max, cur[5])
    return gaps, late, retries


# Envelopes made up for the test: gaps, a redelivery, a retry and late rows across block edges.
def _rows():
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for part, offsets in ((0, [0, 1, 2, 3, 4, 7, 8, 9, 15, 16, 17, 30]), (1, [5, 6, 11, 12, 13])):
        for i, off in enumerate(offsets):
            ts = t0 + dt.timedelta(minutes=i) - (dt.timedelta(hours=2) if off in (8, 16, 12) else dt.timedelta())
            value = b'{"uid":1}' if off in (3, 4, 16, 17) else f'{{"uid":{off}}}'.encode()
            rows.append((None, value, "t", part, off, ts, 0))
    rows.append(rows[5])
    return rows


@pytest.mark.parametrize("block", [1, 2, 4, 5, 1 << 18])
def test_block_size_does_not_change_results(spark, block):
    rows = _rows()
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    gaps, late, retries = _brute(rows)
    assert_same_rows(feed.offset_gaps(df, block).collect(), gaps, "gaps")
    assert_same_rows(feed.late_positions(df, block).collect(), [l[:3] + (l[3].replace(tzinfo=None), l[4]) for l in late], "late")
    assert_same_rows(feed.retry_pairs(df, block).collect(), retries, "retries")


def test_small_blocks_on_real_feed(spark):
    df = spark.read.parquet(f"{data_folder('odd')}/decision_feed.parquet")
    for fn in (feed.offset_gaps, feed.late_positions, feed.retry_pairs):
        assert_same_rows(fn(df, 64).collect(), fn(df).collect(), fn.__name__)


def test_lateness_quantiles_within_rank_error(spark):
    df = spark.read.parquet(f"{data_folder('sf0.01')}/decision_feed.parquet")
    got = {r["quantile"]: r["lateness_seconds"] for r in feed.lateness_quantiles(df).collect()}
    h = feed.with_prior_max(df).collect()
    values = sorted(max(0.0, (r["prior_max"] - r["timestamp"]).total_seconds()) if r["prior_max"] else 0.0 for r in h)
    n = len(values)
    import math

    for q, v in got.items():
        rank = sum(1 for x in values if x <= v)
        assert abs(rank - math.ceil(q * n)) <= max(1, 0.001 * n) or values[math.ceil(q * n) - 1] == v
