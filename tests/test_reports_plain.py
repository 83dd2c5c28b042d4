"""Report queries against plain-Python versions built from the plain-Python decoder."""

import datetime as dt
import json
import math
import os

import pandas as pd
import pytest

from contractflow.plans import changelog, decoding, reports, topics
from contractflow.products import ORDER_FIELDS
from conftest import DATA_ROOT
from test_decode_plain import decode, instant
from test_enrichment_replay import order_passes, sequential_enrichment

FOLDER = os.path.join(DATA_ROOT, "sf0.01")


@pytest.fixture(scope="module")
def orders():
    raw = pd.read_parquet(os.path.join(FOLDER, "order_topic.parquet")).drop_duplicates(["partition", "offset"])
    out = []
    for r in raw.itertuples():
        code = decode(r.value, ORDER_FIELDS)
        obj = json.loads(bytes(r.value).decode()) if code is None else None
        out.append({
            "partition": int(r.partition), "offset": int(r.offset), "key": r.key,
            "ts": r.timestamp.tz_convert("UTC").tz_localize(None).to_pydatetime(), "code": code, "obj": obj,
            "good": code is None and order_passes(obj),
        })
    return out


def _created(obj):
    return instant(obj["createdAt"]).astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_first_failing_rule(spark, orders):
    def rule(o):
        a = float(o["amount"])
        if not (a == a and abs(a) != math.inf and a > 0):
            return "amount_positive"
        if len(o["currency"]) != 3:
            return "currency_length"
        if o["status"] == "":
            return "status_required"
        if o["status"] not in {"CREATED", "PAID", "SHIPPED", "DELIVERED", "CANCELLED"}:
            return "status_known"
        return None
    expected = {(o["partition"], o["offset"]): rule(o["obj"]) for o in orders if o["code"] is None}
    got = {(r.partition, r.offset): r.rule for r in decoding.validate_orders(spark, FOLDER).collect()}
    assert got == expected


def test_daily_order_volume(spark, orders):
    exp = {}
    for o in orders:
        if o["good"]:
            k = (_created(o["obj"]).date(), o["obj"]["status"])
            n, ids, s = exp.get(k, (0, set(), 0.0))
            exp[k] = (n + 1, ids | {o["obj"]["orderId"]}, s + float(o["obj"]["amount"]))
    got = {(r.day, r.status): (r.records, r.orders, r.amount_sum) for r in reports.daily_order_volume(spark, FOLDER).collect()}
    assert got.keys() == exp.keys()
    for k, (n, ids, s) in exp.items():
        assert got[k][:2] == (n, len(ids)) and math.isclose(got[k][2], s, rel_tol=1e-9)


def test_tier_summary_and_top_customers(spark, orders):
    enriched = sequential_enrichment(FOLDER)
    by_coord = {(o["partition"], o["offset"]): o["obj"] for o in orders if o["good"]}
    summary, scores = {}, {}
    for coord, (_, tier) in enriched.items():
        obj = by_coord[coord]
        k = (tier, obj["currency"].upper())
        n, ids, s = summary.get(k, (0, set(), 0.0))
        summary[k] = (n + 1, ids | {obj["orderId"]}, s + float(obj["amount"]))
        scores.setdefault(tier, {}).setdefault(obj["customerId"], set()).add(obj["orderId"])
    got = {(r.customerTier, r.currency): r for r in reports.tier_order_summary(spark, FOLDER).collect()}
    assert got.keys() == summary.keys()
    for k, (n, ids, s) in summary.items():
        assert (got[k].rows, got[k].orders) == (n, len(ids)) and math.isclose(got[k].amount_sum, s, rel_tol=1e-9)
    top = {}
    for tier, per in scores.items():
        ranked = sorted(per.items(), key=lambda kv: (-len(kv[1]), kv[0].encode()))[:5]
        for i, (cid, ids) in enumerate(ranked, 1):
            top[(tier, i)] = (cid, len(ids))
    got = {(r.customerTier, r.rank): (r.customerId, r.orders) for r in reports.top_customers_by_orders(spark, FOLDER).collect()}
    assert got == top


def test_approximate_reports_meet_their_bounds(spark, orders):
    good = [o for o in orders if o["good"]]
    per_day = {}
    for o in good:
        per_day.setdefault(o["ts"].date(), set()).add(o["obj"]["customerId"])
    got = {r.day: r.customers for r in reports.distinct_customers_approx(spark, FOLDER).collect()}
    assert got.keys() == per_day.keys()
    for day, ids in per_day.items():
        assert abs(got[day] - len(ids)) <= 0.05 * len(ids)
    amounts = {}
    for o in good:
        amounts.setdefault(o["obj"]["currency"].upper(), []).append(float(o["obj"]["amount"]))
    for r in reports.amount_quantiles_approx(spark, FOLDER).collect():
        values = amounts[r.currency]
        assert r.records == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            rank = sum(1 for x in values if x <= v) / len(values)
            assert abs(rank - q) <= max(0.01, 1 / len(values)), (r.currency, q, rank)


def test_key_mismatch_and_late_records(spark, orders):
    decoded = [o for o in orders if o["code"] is None]
    mismatch = {(o["partition"], o["offset"]) for o in decoded
                if o["key"] is None or bytes(o["key"]).decode("utf-8", "replace") != o["obj"]["customerId"]}
    got = {(r.partition, r.offset) for r in topics.key_payload_mismatch(spark, FOLDER).collect()}
    assert got == mismatch
    late = {(o["partition"], o["offset"]) for o in decoded
            if (o["ts"] - _created(o["obj"])).total_seconds() * 1000 > 1000}
    got = {(r.partition, r.offset) for r in topics.late_order_records(spark, FOLDER).collect()}
    assert got == late


def test_order_timelines(spark, orders):
    per = {}
    for o in orders:
        if o["good"]:
            per.setdefault(o["obj"]["orderId"], []).append(o)
    got = {r.orderId: r for r in changelog.order_timelines(spark, FOLDER).collect()}
    assert got.keys() == per.keys()
    for oid, recs in per.items():
        recs.sort(key=lambda o: (o["ts"], o["partition"], o["offset"]))
        r = got[oid]
        assert r.statuses == [o["obj"]["status"] for o in recs]
        assert r.final_status == recs[-1]["obj"]["status"] and r.records == len(recs)
        assert r.customer_ids == len({o["obj"]["customerId"] for o in recs})


def test_order_status_latest(spark, orders):
    per = {}
    for o in orders:
        if o["good"]:
            per.setdefault(o["obj"]["orderId"], []).append(o)
    got = {r.orderId: r for r in changelog.order_status_latest(spark, FOLDER).collect()}
    assert got.keys() == per.keys()
    for oid, recs in per.items():
        recs.sort(key=lambda o: (o["ts"], o["partition"], o["offset"]))
        last, r = recs[-1]["obj"], got[oid]
        assert (r.status, r.customerId, r.currency, r.amount) == (last["status"], last["customerId"], last["currency"], float(last["amount"]))
        assert (r.records, r.first_ts, r.last_ts) == (len(recs), recs[0]["ts"], recs[-1]["ts"])
