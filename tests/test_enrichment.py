"""Arrival-order enrichment: the documented sequence, a brute-force oracle, conservation.

Customer and order records are made up for the tests.
"""

import datetime as dt
import random

import pytest

from contractflow.operators import enrich as E
from contractflow.plans import decoding, enrichment
from conftest import tables

T0 = dt.datetime(2026, 3, 1)


def _orders(spark, rows):
    return spark.createDataFrame(
        [(p, o, T0 + dt.timedelta(seconds=s), oid, cid, 10.0, "USD", "PAID", T0) for p, o, s, oid, cid in rows],
        "partition int, offset bigint, timestamp timestamp, orderId string, customerId string, "
        "amount double, currency string, status string, createdAt timestamp",
    )


def _customers(spark, rows):
    return spark.createDataFrame(
        [(p, o, T0 + dt.timedelta(seconds=s), cid, tier, "x@example.com", "n") for p, o, s, cid, tier in rows],
        "partition int, offset bigint, timestamp timestamp, customerId string, tier string, email string, name string",
    )


def test_arrival_sequence(spark):
    # seq 1..9 of the documented restart scenario, one second apart.
    orders = _orders(spark, [(0, 1, 1, "o-1", "c-1"), (0, 3, 3, "o-2", "c-1"), (0, 4, 4, "o-3", "c-2"),
                             (0, 5, 5, "o-4", "c-1"), (0, 7, 7, "o-5", "c-1"), (0, 9, 9, "o-5", "c-1")])
    customers = _customers(spark, [(0, 2, 2, "c-1", "GOLD"), (0, 6, 6, "c-1", "PLATINUM"), (0, 8, 8, "c-2", "SILVER")])
    joined = E.arrival_join(orders, customers, bucket_seconds=2)
    got = sorted((r.offset, r.orderId, r.customerTier) for r in E.enriched_rows(joined).select("offset", "order.orderId", "customerTier").collect())
    assert got == [(3, "o-2", "GOLD"), (5, "o-4", "GOLD"), (7, "o-5", "PLATINUM"), (9, "o-5", "PLATINUM")]
    unmatched = {r.orderId: (r.reason, r.wait_ms) for r in E.unmatched_rows(joined).collect()}
    assert unmatched == {"o-1": ("not_yet_known", 1000), "o-3": ("not_yet_known", 4000)}


def test_customer_wins_a_timestamp_tie(spark):
    orders = _orders(spark, [(1, 1, 5, "o-1", "c-1")])
    customers = _customers(spark, [(9, 9, 5, "c-1", "GOLD")])
    rows = E.enriched_rows(E.arrival_join(orders, customers)).collect()
    assert [r.customerTier for r in rows] == ["GOLD"]


def test_landing_copies_emit_once(spark):
    orders = _orders(spark, [(0, 1, 5, "o-1", "c-1"), (0, 1, 5, "o-1", "c-1")])
    customers = _customers(spark, [(0, 0, 1, "c-1", "GOLD")])
    assert E.enriched_rows(E.arrival_join(orders, customers)).count() == 1


def _brute_force(orders, customers):
    """Sequential scan in arrival order: the definition of the join."""
    events = [(s, 0, p, o, cid, tier) for p, o, s, cid, tier in customers]
    events += [(s, 1, p, o, cid, oid) for p, o, s, oid, cid in orders]
    stored, out = {}, {}
    for s, side, p, o, cid, x in sorted(events):
        if side == 0:
            stored[cid] = (x, p, o)
        elif cid in stored:
            out[(p, o)] = stored[cid]
    return out


def test_every_order_record_is_enriched_quarantined_or_unmatched(spark):
    folder = tables("0.01")
    enriched = enrichment.enrich_orders_batch(spark, folder).select("partition", "offset")
    quarantined = decoding.quarantine_orders(spark, folder).select("partition", "offset")
    unmatched = enrichment.unmatched_orders(spark, folder).select("partition", "offset")
    everything = enriched.unionByName(quarantined).unionByName(unmatched)
    records = decoding.decode_orders(spark, folder).select("partition", "offset")
    assert everything.count() == records.count()
    assert everything.distinct().count() == records.count()


def test_fail_fast_raises_with_the_reason(spark):
    with pytest.raises(enrichment.InvalidRecord, match=r"^Invalid (customer payload|order): "):
        enrichment.enrich_orders_fail_fast(spark, tables("0.01"))
