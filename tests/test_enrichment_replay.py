"""The bounded enrichment job against a plain-Python sequential scan of the same tables."""

import json
import os

import pandas as pd
import pytest

from contractflow.plans import enrichment
from contractflow.products import CUSTOMER_FIELDS, ORDER_FIELDS
from conftest import DATA_ROOT
from test_decode_plain import decode

STATUSES = {"CREATED", "PAID", "SHIPPED", "DELIVERED", "CANCELLED"}


def order_passes(obj):
    amount = float(obj["amount"])
    return (
        amount == amount and abs(amount) != float("inf") and amount > 0
        and len(obj["currency"]) == 3 and obj["status"] != "" and obj["status"] in STATUSES
    )


def sequential_enrichment(folder):
    events = []
    for table, side, fields in (("customer_topic", 0, CUSTOMER_FIELDS), ("order_topic", 1, ORDER_FIELDS)):
        raw = pd.read_parquet(os.path.join(folder, f"{table}.parquet")).drop_duplicates(["partition", "offset"])
        for r in raw.itertuples():
            if decode(r.value, fields) is not None:
                continue
            obj = json.loads(bytes(r.value).decode())
            if side == 1 and not order_passes(obj):
                continue
            events.append((r.timestamp.value, side, int(r.partition), int(r.offset), obj))
    stored, out = {}, {}
    for _, side, p, o, obj in sorted(events, key=lambda e: e[:4]):
        if side == 0:
            stored[obj["customerId"]] = obj["tier"]
        elif obj["customerId"] in stored:
            out[(p, o)] = (obj["orderId"], stored[obj["customerId"]])
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_batch_job_equals_sequential_scan(spark, sf):
    folder = os.path.join(DATA_ROOT, sf)
    expected = sequential_enrichment(folder)
    rows = enrichment.enrich_orders_batch(spark, folder).select("partition", "offset", "order.orderId", "customerTier").collect()
    got = {(r.partition, r.offset): (r.orderId, r.customerTier) for r in rows}
    assert len(rows) == len(got)
    assert got == expected


def _events(folder):
    out = []
    for table, side, fields in (("customer_topic", 0, CUSTOMER_FIELDS), ("order_topic", 1, ORDER_FIELDS)):
        raw = pd.read_parquet(os.path.join(folder, f"{table}.parquet")).drop_duplicates(["partition", "offset"])
        for r in raw.itertuples():
            if decode(r.value, fields) is not None:
                continue
            obj = json.loads(bytes(r.value).decode())
            if side == 1 and not order_passes(obj):
                continue
            out.append((r.timestamp.value, side, int(r.partition), int(r.offset), obj))
    return sorted(out, key=lambda e: e[:4])


@pytest.fixture(scope="module")
def odd_events():
    return _events(os.path.join(DATA_ROOT, "odd"))


def test_unmatched_and_waiting_orders(spark, odd_events):
    folder = os.path.join(DATA_ROOT, "odd")
    first_seen, stored = {}, {}
    for ts, side, p, o, obj in odd_events:
        if side == 0:
            first_seen.setdefault(obj["customerId"], (ts, obj["tier"]))
    unmatched, waited = {}, {}
    for ts, side, p, o, obj in odd_events:
        cid = obj["customerId"]
        if side == 0:
            stored[cid] = obj["tier"]
        elif cid in stored:
            waited[(p, o)] = (stored[cid], False)
        elif cid in first_seen:
            unmatched[(p, o)] = ("not_yet_known", (first_seen[cid][0] - ts) // 1_000_000)
            waited[(p, o)] = (first_seen[cid][1], True)
        else:
            unmatched[(p, o)] = ("never_known", None)
    got = {(r.partition, r.offset): (r.reason, r.wait_ms) for r in enrichment.unmatched_orders(spark, folder).collect()}
    assert got == unmatched
    got = {(r.partition, r.offset): (r.customerTier, r.waited) for r in enrichment.enrich_when_known(spark, folder).collect()}
    assert got == waited


def test_snapshot_and_event_time(spark, odd_events):
    folder = os.path.join(DATA_ROOT, "odd")
    final = {}
    versions = {}
    for ts, side, p, o, obj in odd_events:
        if side == 0:
            final[obj["customerId"]] = obj["tier"]
            versions.setdefault(obj["customerId"], []).append((ts, p, o, obj["tier"]))
    snapshot, event_time = {}, {}
    from test_decode_plain import instant

    for ts, side, p, o, obj in odd_events:
        if side == 1 and obj["customerId"] in final:
            snapshot[(p, o)] = final[obj["customerId"]]
        if side == 1:
            created = instant(obj["createdAt"])
            created_us = int(created.timestamp() * 1_000_000) if created else None
            best = None
            for v in versions.get(obj["customerId"], []):
                if created_us is not None and v[0] // 1000 <= created_us and (best is None or v[:3] > best[:3]):
                    best = v
            if best is not None:
                event_time[(p, o)] = best[3]
    got = {(r.partition, r.offset): r.customerTier for r in enrichment.enrich_snapshot(spark, folder).collect()}
    assert got == snapshot
    got = {(r.partition, r.offset): r.customerTier for r in enrichment.enrich_event_time(spark, folder).collect()}
    assert got == event_time
