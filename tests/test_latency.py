"""Latency percentiles from stored minute summaries against the exact ranks of all records."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import DATA_ROOT
from contractflow.plans import governance, latency
from contractflow.plans.catalog import Tables


def _rank_is_near(value, values):
    """Whether some rank of ``value`` is within half a percent, or one record, of 99%."""
    n = len(values)
    low, high = sum(v < value for v in values) + 1, sum(v <= value for v in values)
    slack = max(0.005, 1 / n) + 1e-9
    return high >= low and low / n <= 0.99 + slack and high / n >= 0.99 - slack


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_periods_agree_with_all_records(spark, tmp_path, sf):
    folder = f"{DATA_ROOT}/{sf}"
    records = governance.handled_records(Tables(spark, folder)).select("product", "processed_at", "latency_ms").collect()
    expected = defaultdict(list)
    for r in records:
        at = r.processed_at
        expected[r.product, "hour", at.replace(minute=0, second=0, microsecond=0)].append(r.latency_ms)
        expected[r.product, "day", at.replace(hour=0, minute=0, second=0, microsecond=0)].append(r.latency_ms)
    for product in {r.product for r in records}:
        mine = [r for r in records if r.product == product]
        first = min(r.processed_at for r in mine).replace(second=0, microsecond=0)
        expected[product, "all", first] = [r.latency_ms for r in mine]
    rows = latency.latency_rollup(spark, folder, str(tmp_path / "minutes")).collect()
    assert {(r.product, r.grain, r.period_start) for r in rows} == set(expected) and len(rows) == len(expected)
    for r in rows:
        values = expected[r.product, r.grain, r.period_start]
        assert (r.handled, r.max_ms) == (len(values), max(values))
        assert r.p99_ms in values and _rank_is_near(r.p99_ms, values)


def test_any_span_and_bounded_summaries(spark):
    start = dt.datetime(2026, 3, 1)
    at = F.lit(start) + F.make_dt_interval(secs=(F.col("id") % 180).cast("decimal(18,6)"))
    handled = spark.range(300_000).select(
        F.lit("orders").alias("product"), at.alias("processed_at"), F.pmod(F.xxhash64("id"), F.lit(1_000_000)).alias("latency_ms")
    )
    summaries = latency.minute_summaries(handled).persist()
    assert summaries.count() == 3
    assert summaries.agg(F.max(F.length("sketch"))).first()[0] < 8 * 4 * latency.SKETCH_SIZE
    row = latency.latency_between(summaries, "2026-03-01 00:01:00", "2026-03-01 00:03:00").first()
    values = [r.latency_ms for r in handled.where(F.col("processed_at") >= F.lit(start + dt.timedelta(minutes=1))).collect()]
    assert row.handled == len(values) and _rank_is_near(row.p99_ms, values)
    summaries.unpersist()
    assert latency.minute_summaries(handled.limit(0)).count() == 0
