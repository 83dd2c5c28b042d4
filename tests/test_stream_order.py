"""The streaming enrichment gives the bounded job's rows however its input is cut into files and micro-batches."""

import time

import pytest
from pyspark.sql import functions as F

from conftest import tables
from contractflow.plans import enrichment
from contractflow.streaming.enrichment import read_enriched_lines, start_enrichment
from helpers import record, records_df

FOLDER = tables("0.001")


@pytest.fixture(scope="module")
def shuffled(spark, tmp_path_factory):
    """Both topics as three files each, newest records first, with some records landed in two files."""
    root = tmp_path_factory.mktemp("shuffled")
    for topic in ("order_topic", "customer_topic"):
        rows = spark.read.parquet(f"{FOLDER}/{topic}.parquet").withColumn("us", F.unix_micros("timestamp"))
        low, high = rows.approxQuantile("us", [0.3, 0.7], 0.0)
        again = F.col("offset") % 5 == 0
        for part in (F.col("us") > high, (F.col("us") <= low) | again, F.col("us").between(low + 1, high) | again):
            rows.where(part).drop("us").coalesce(1).write.mode("append").parquet(str(root / topic))
            time.sleep(0.05)  # files are read in the order of their times
    return root


def _expected(spark):
    rows = enrichment.enrich_orders_batch(spark, FOLDER).select(F.col("order").cast("string"), "customerTier")
    return sorted(map(tuple, rows.collect()))


@pytest.mark.parametrize("cap", [None, 1, 2])
def test_drained_stream_equals_batch_at_any_trigger_size(spark, shuffled, tmp_path, cap):
    run = start_enrichment(spark, str(shuffled / "order_topic"), str(shuffled / "customer_topic"), str(tmp_path),
                           available_now=True, max_files_per_trigger=cap)
    run.await_termination()
    got = read_enriched_lines(spark, run.enriched_path).select(F.col("order").cast("string"), "customerTier")
    assert sorted(map(tuple, got.collect())) == _expected(spark)


def test_live_run_releases_settled_orders_and_a_drain_the_rest(spark, tmp_path):
    # Made-up records: the newer tier lands before the older one.
    order = {"orderId": "o", "customerId": "c-1", "amount": 1.0, "currency": "USD", "status": "PAID", "createdAt": "2026-03-01T00:00:00Z"}
    customer = {"customerId": "c-1", "name": "n", "email": "a@b.io", "tier": "GOLD", "createdAt": "2026-03-01T00:00:00Z"}
    feeds = {"orders": str(tmp_path / "orders"), "customers": str(tmp_path / "customers")}

    def land(feed, *rows):
        records_df(spark, list(rows)).coalesce(1).write.mode("append").parquet(feeds[feed])

    def start(**options):
        return start_enrichment(spark, feeds["orders"], feeds["customers"], str(tmp_path / "out"), interval="1 second",
                                delay="0 seconds", **options)

    def tiers():
        return {r.order.orderId: r.customerTier for r in read_enriched_lines(spark, str(tmp_path / "out/enriched")).collect()}

    land("orders", record(dict(order, orderId="o-1"), offset=1, ts="2026-03-01T00:00:02"),
         record(dict(order, orderId="o-2"), offset=2, ts="2026-03-01T00:00:09"))
    land("customers", record(customer, offset=1, ts="2026-03-01T00:00:01"),
         record(dict(customer, tier="SILVER"), offset=2, ts="2026-03-01T00:00:05"))
    live = start()
    live.enriched.query.processAllAvailable()
    live.stop()
    assert tiers() == {"o-1": "GOLD"}
    land("customers", record(dict(customer, tier="PLATINUM"), offset=3, ts="2026-03-01T00:00:08"))
    start(available_now=True).await_termination()
    assert tiers() == {"o-1": "GOLD", "o-2": "PLATINUM"}
    start(available_now=True).await_termination()
    assert read_enriched_lines(spark, str(tmp_path / "out/enriched")).count() == 2
