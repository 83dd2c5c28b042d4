"""Payments, replays and state sizes against plain loops over the records."""

import json
import math

import pytest
from conftest import tables
from contractflow.plans import changelog, decoding, enrichment, governance, payments, replay
from contractflow.session import scratch_dir
from helpers import record, records_df
from pyspark.sql import functions as F

FOLDERS = [tables("0.01"), tables("0.01").replace("sf0.01", "odd")]


def arrivals(spark, folder, table):
    rows = spark.read.parquet(f"{folder}/{table}.parquet").select("topic", "partition", "offset", F.unix_micros("timestamp"), "value")
    return {(r[0], r[1], r[2]): (r[3], r[1], r[2], r[4]) for r in rows.collect()}


@pytest.mark.parametrize("folder", FOLDERS, ids=["clean", "odd"])
def test_payments_reconcile_like_a_plain_loop(spark, folder):
    records = arrivals(spark, folder, "other_topics")
    good = governance.decode_registered_payloads(spark, folder).where("product = 'payments' AND code IS NULL").collect()
    last = {}
    for r in sorted(good, key=lambda r: records[r.topic, r.partition, r.offset][:3]):
        payload = json.loads(bytes(records[r.topic, r.partition, r.offset][3]))
        last[payload["paymentId"]] = (payload["orderId"], float(payload["amount"]))
    orders = {r.orderId: r for r in changelog.order_status_latest(spark, folder).collect()}
    got = payments.reconcile_payments(spark, folder).collect()
    assert {r.orderId for r in got} == set(orders) | {o for o, _ in last.values()} and len(got) == len({r.orderId for r in got})
    assert sum(r.payments for r in got) == len(last)
    for r in got:
        amounts = [a for o, a in last.values() if o == r.orderId]
        order, paid = orders.get(r.orderId), math.fsum(amounts)
        outcome = (
            "no_order" if order is None else "unpaid" if not amounts else "settled" if abs(paid - order.amount) < 0.005
            else "underpaid" if paid < order.amount else "overpaid"
        )
        assert (r.payments, r.outcome) == (len(amounts), outcome) and math.isclose(r.paid, paid, abs_tol=1e-9)
        assert (r.status, r.currency, r.amount) == ((order.status, order.currency, order.amount) if order else (None,) * 3)


@pytest.mark.parametrize("folder", FOLDERS, ids=["clean", "odd"])
def test_replay_follows_the_boundary_contracts(spark, folder):
    def by_place(df):
        return {(r.partition, r.offset): r for r in df.collect()}

    times = arrivals(spark, folder, "customer_topic")
    customers, orders = by_place(decoding.check_customer_contracts(spark, folder)), by_place(decoding.check_order_contracts(spark, folder))
    old = {"customers": by_place(decoding.quarantine_customers(spark, folder)), "orders": by_place(decoding.quarantine_orders(spark, folder))}
    decoded = by_place(decoding.decode_customers(spark, folder).where("code IS NULL"))
    versions = {p: r for p, r in decoded.items()} | {p: customers[p] for p in old["customers"] if not customers[p].errors}
    stored = {}
    for place in sorted(versions, key=lambda p: times["customers.input", *p][:3]):
        stored[versions[place].customerId] = versions[place].tier
    expected = set()
    for product, checked in (("customers", customers), ("orders", orders)):
        for place, r in old[product].items():
            errors = checked[place].errors
            tier = stored.get(checked[place].customerId) if product == "orders" and not errors else None
            expected.add((product, *place, r.reason, not errors, tuple(errors), tier))
    got = [(r.product, r.partition, r.offset, r.reason, r.passes, tuple(r.errors), r.customerTier) for r in replay.quarantine_replay(spark, folder).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_a_second_replay_writes_no_order_twice(spark, tmp_path):
    # Made-up records: the order's amount is text, which the boundary contract accepts; the gold version is stale.
    order = {"orderId": "o", "customerId": "c-1", "amount": "9.5", "currency": "usd", "status": "PAID", "createdAt": "2026-03-01T00:00:00Z"}
    customer = {"customerId": "c-1", "name": "n", "email": "a@b.io", "tier": "SILVER", "createdAt": "2026-03-01T00:00:00Z"}
    stale = dict(customer, tier="GOLD", createdAt="2026-03-01T00:00:00")
    root = scratch_dir(spark, "replay-test")
    orders = enrichment.stage_orders(records_df(spark, [record(order, offset=1), record("{", offset=2)]), f"{root}/orders")
    customers = enrichment.stage_customers(
        records_df(spark, [record(stale, offset=1), record(customer, offset=2, ts="2026-03-01T00:00:05")]), f"{root}/customers"
    )
    runs = [sorted(map(str, replay.replay_quarantine(spark, orders, customers, str(tmp_path / "out")).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 3
    written = spark.read.parquet(str(tmp_path / "out/enriched")).collect()
    assert [(r.order.orderId, r.order.amount, r.order.currency, r.customerTier) for r in written] == [("o", 9.5, "USD", "SILVER")]
