"""Queries derived from the enrichment job, against a plain-Python replay of the tables."""

import json
import os

import pandas as pd
import pytest

from contractflow.plans import changelog, enrichment, governance, reports
from contractflow.products import CUSTOMER_FIELDS, ORDER_FIELDS
from conftest import DATA_ROOT
from test_boundary_plain import CUSTOMER_CHECKS, ORDER_CHECKS, check
from test_decode_plain import decode
from test_enrichment_replay import order_passes

FOLDER = os.path.join(DATA_ROOT, "odd")


@pytest.fixture(scope="module")
def replay():
    events = []
    for table, side, fields in (("customer_topic", 0, CUSTOMER_FIELDS), ("order_topic", 1, ORDER_FIELDS)):
        raw = pd.read_parquet(os.path.join(FOLDER, f"{table}.parquet")).drop_duplicates(["partition", "offset"])
        for r in raw.itertuples():
            if decode(r.value, fields) is not None:
                continue
            obj = json.loads(bytes(r.value).decode())
            if side == 1 and not order_passes(obj):
                continue
            events.append((r.timestamp.value, side, int(r.partition), int(r.offset), obj))
    events.sort(key=lambda e: e[:4])
    stored, matched, final = {}, {}, {}
    for ts, side, p, o, obj in events:
        if side == 0:
            stored[obj["customerId"]] = (p, o, obj)
            final[obj["customerId"]] = obj["tier"]
        elif obj["customerId"] in stored:
            matched[(p, o)] = (ts, obj, stored[obj["customerId"]])
    good = {(p, o): obj for ts, side, p, o, obj in events if side == 1}
    return matched, final, good


def test_as_of_vs_snapshot(spark, replay):
    matched, final, good = replay
    expected = {}
    for coord, obj in good.items():
        as_of = matched[coord][2][2]["tier"] if coord in matched else None
        snap = final.get(obj["customerId"])
        if as_of != snap:
            expected[coord] = (as_of, snap)
    got = {(r.partition, r.offset): (r.as_of_tier, r.snapshot_tier) for r in enrichment.as_of_vs_snapshot(spark, FOLDER).collect()}
    assert got == expected


def test_enriched_with_bad_customer(spark, replay):
    matched, _, _ = replay
    expected = {}
    for coord, (_, obj, (cp, co, cust)) in matched.items():
        rule = "email_valid" if "@" not in cust["email"] else (
            "tier_known" if cust["tier"] not in {"BRONZE", "SILVER", "GOLD", "PLATINUM"} else None)
        if rule:
            expected[coord] = (rule, cp, co, cust["tier"])
    got = {(r.partition, r.offset): (r.customer_rule, r.customer_partition, r.customer_offset, r.customerTier)
           for r in enrichment.enriched_with_bad_customer(spark, FOLDER).collect()}
    assert got == expected


def test_merge_enriched_orders(spark, replay):
    matched, _, _ = replay
    per = {}
    for (p, o), (ts, obj, (_, _, cust)) in matched.items():
        per.setdefault(obj["orderId"], []).append(((ts, p, o), obj, cust["tier"]))
    expected = {oid: (max(rows, key=lambda r: r[0])[1]["status"], max(rows, key=lambda r: r[0])[2], len(rows))
                for oid, rows in per.items()}
    got = {r.orderId: (r.order.status, r.customerTier, r.enriched_rows) for r in changelog.merge_enriched_orders(spark, FOLDER).collect()}
    assert got == expected


def test_enriched_contract_is_clean(spark, replay):
    matched, _, _ = replay
    rows = reports.check_enriched_contract(spark, FOLDER).collect()
    assert {(r.partition, r.offset) for r in rows} == set(matched)
    assert all(r.errors == [] for r in rows)
    assert all(r.currency == matched[(r.partition, r.offset)][1]["currency"].upper() for r in rows)


def test_profile_disagreements(spark):
    expected = {}
    for product, table, fields, checks, rule in (
        ("orders", "order_topic", ORDER_FIELDS, ORDER_CHECKS, lambda o: None if order_passes(o) else "rule"),
        ("customers", "customer_topic", CUSTOMER_FIELDS, CUSTOMER_CHECKS,
         lambda c: None if "@" in c["email"] and c["tier"] in {"BRONZE", "SILVER", "GOLD", "PLATINUM"} else "rule"),
    ):
        raw = pd.read_parquet(os.path.join(FOLDER, f"{table}.parquet")).drop_duplicates(["partition", "offset"])
        for r in raw.itertuples():
            job = decode(r.value, fields)
            if job is None:
                job = rule(json.loads(bytes(r.value).decode()))
            errors, _ = check(r.value, checks)
            if (job is None) != (errors == []):
                expected[(product, int(r.partition), int(r.offset))] = (job is None, errors)
    got = {(r.product, r.partition, r.offset): (r.job_code is None, r.boundary_errors)
           for r in governance.profile_disagreements(spark, FOLDER).collect()}
    assert got == expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_boundary_enrichment_equals_replay(spark, sf):
    folder = os.path.join(DATA_ROOT, sf)
    events = []
    for table, side, checks in (("customer_topic", 0, CUSTOMER_CHECKS), ("order_topic", 1, ORDER_CHECKS)):
        raw = pd.read_parquet(os.path.join(folder, f"{table}.parquet")).drop_duplicates(["partition", "offset"])
        for r in raw.itertuples():
            errors, values = check(r.value, checks)
            if not errors:
                events.append((r.timestamp.value, side, int(r.partition), int(r.offset), values))
    stored, expected = {}, {}
    for _, side, p, o, v in sorted(events, key=lambda e: e[:4]):
        if side == 0:
            stored[v["customerId"]] = v["tier"]
        elif v["customerId"] in stored:
            expected[(p, o)] = (v["currency"], v["amount"], v["createdAt"], stored[v["customerId"]])
    rows = enrichment.enrich_orders_boundary(spark, folder).collect()
    got = {(r.partition, r.offset): (r.order.currency, r.order.amount, r.order.createdAt, r.customerTier) for r in rows}
    assert len(rows) == len(got)
    assert got == expected
