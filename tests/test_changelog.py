"""Customer version history and current-order tables against plain-Python versions."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from contractflow.plans import changelog
from conftest import tables

RANK = {"BRONZE": 0, "SILVER": 1, "GOLD": 2, "PLATINUM": 3}


def _expected_history(rows):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    out = {}
    for cid, versions in by_key.items():
        versions.sort(key=lambda r: (r[5], r[1], r[2]))
        for i, (_, p, o, tier, email, ts) in enumerate(versions):
            nxt = versions[i + 1][5] if i + 1 < len(versions) else None
            prev = versions[i - 1][3] if i else None
            if prev is None or tier not in RANK or prev not in RANK:
                change = None
            else:
                change = "up" if RANK[tier] > RANK[prev] else "down" if RANK[tier] < RANK[prev] else "same"
            out[(cid, i + 1)] = (p, o, tier, ts, nxt, change)
    return out


@pytest.mark.parametrize("bucket", [60, 86_400])
def test_history_with_a_hot_customer(spark, bucket):
    # Made-up changelog: one customer holds most versions, spread over many buckets.
    rnd = random.Random(7)
    t0 = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(300):
        cid = "hot" if i % 3 else f"c{i % 11}"
        rows.append((cid, rnd.randrange(2), i, rnd.choice(["BRONZE", "SILVER", "GOLD", "PLATINUM", "gold"]),
                     "x@example.com", t0 + dt.timedelta(seconds=rnd.randrange(0, 3000))))
    df = spark.createDataFrame(rows, "customerId string, partition int, offset bigint, tier string, email string, timestamp timestamp")
    got = {(r.customerId, r.version): (r.partition, r.offset, r.tier, r.valid_from, r.valid_to, r.tier_change)
           for r in changelog.tier_history(df, bucket_seconds=bucket).collect()}
    assert got == _expected_history(rows)


def test_history_covers_every_decoded_version(spark):
    hist = changelog.customer_tier_history(spark, tables("0.01"))
    assert hist.count() == hist.select("customerId", "version").distinct().count()
    firsts = hist.filter("version = 1")
    assert firsts.filter("tier_change is not null").count() == 0
    assert firsts.count() == hist.select("customerId").distinct().count()


def test_tier_distribution_matches_day_by_day_replay(spark):
    from contractflow.plans.catalog import Tables, accepted_customers

    folder = tables("0.01")
    versions = accepted_customers(Tables(spark, folder)).select("customerId", "tier", "timestamp", "partition", "offset").collect()
    versions.sort(key=lambda r: (r.timestamp, r.partition, r.offset))
    days = sorted({r.timestamp.date() for r in versions})
    d, last = days[0], days[-1]
    expected, current, i = {}, {}, 0
    while d <= last:
        while i < len(versions) and versions[i].timestamp.date() <= d:
            current[versions[i].customerId] = versions[i].tier
            i += 1
        for tier in set(current.values()):
            expected[(d, tier)] = sum(1 for t in current.values() if t == tier)
        d += dt.timedelta(days=1)
    got = {(r.day, r.tier): r.customers for r in changelog.tier_distribution_daily(spark, folder).collect()}
    assert got == expected


def test_order_status_merge_is_split_invariant_and_idempotent(spark, tmp_path):
    from pyspark.sql import functions as F

    from contractflow.plans.catalog import Tables, accepted_orders

    good = accepted_orders(Tables(spark, tables("0.01")))
    cut = good.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    early = good.filter(F.unix_micros("timestamp") < cut)
    late = good.filter(F.unix_micros("timestamp") >= cut)
    whole = changelog.merge_order_status(spark, None, good, str(tmp_path / "whole"))
    step1 = changelog.merge_order_status(spark, None, early, str(tmp_path / "s1"))
    step2 = changelog.merge_order_status(spark, step1, late, str(tmp_path / "s2"))
    again = changelog.merge_order_status(spark, step2, good, str(tmp_path / "s3"))
    def rows(t):
        return sorted(tuple(r) for r in changelog.read_order_status(spark, t).collect())

    assert rows(whole) == rows(step2) == rows(again)


def test_status_transitions_match_pairwise_replay(spark):
    from contractflow.plans.catalog import Tables, accepted_orders

    folder = tables("0.01")
    rows = accepted_orders(Tables(spark, folder)).select("orderId", "status", "timestamp", "partition", "offset").collect()
    by_order = {}
    for r in rows:
        by_order.setdefault(r.orderId, []).append(r)
    expected = {}
    for recs in by_order.values():
        recs.sort(key=lambda r: (r.timestamp, r.partition, r.offset))
        for a, b in zip(recs, recs[1:]):
            key = (a.status, b.status)
            n, ids = expected.get(key, (0, set()))
            expected[key] = (n + 1, ids | {a.orderId})
    got = {(r.from_status, r.to_status): (r.records, r.orders) for r in changelog.order_status_transitions(spark, folder).collect()}
    assert got == {k: (n, len(ids)) for k, (n, ids) in expected.items()}


def test_a_first_merge_derives_its_records_once(spark, tmp_path):
    derived = spark.sparkContext.accumulator(0)

    def good(order_id):
        derived.add(1)
        return True

    rows = spark.range(20).selectExpr(
        "CAST(id % 7 AS STRING) AS orderId", "'c' AS customerId", "1.0D AS amount", "'USD' AS currency", "'PAID' AS status",
        "timestamp_seconds(id) AS createdAt", "timestamp_seconds(id) AS timestamp", "0 AS partition", "id AS offset",
    ).where(F.udf(good, "boolean")("orderId"))
    first = changelog.merge_order_status(spark, None, rows, str(tmp_path / "v1"))
    assert derived.value == 20
    second = changelog.merge_order_status(spark, first, rows, str(tmp_path / "v2"))
    assert sorted(changelog.read_order_status(spark, second).collect()) == sorted(changelog.read_order_status(spark, first).collect())


def test_merging_again_reads_only_record_coordinates(spark, tmp_path):
    # Made-up records.
    stamp = dt.datetime(2026, 3, 1)
    rows = [(f"o{i % 3}", 0, i, stamp, "c", 1.0, "USD", "PAID", stamp) for i in range(9)]
    names = ["orderId", "partition", "offset", "timestamp", "customerId", "amount", "currency", "status", "createdAt"]
    records = spark.createDataFrame(rows, names)
    first = changelog.merge_order_status(spark, None, records, str(tmp_path / "v1"))
    unread = records.withColumn("status", F.when(F.col("offset") >= 0, F.raise_error(F.lit("read")).cast("string")))
    second = changelog.merge_order_status(spark, first, unread, str(tmp_path / "v2"))
    assert sorted(changelog.read_order_status(spark, second).collect()) == sorted(changelog.read_order_status(spark, first).collect())


def test_current_orders_decode_the_topic_once(spark, monkeypatch):
    plans, merge = [], changelog.merge_order_status

    def recorded(session, previous, records, out_dir):
        plans.append(records._jdf.queryExecution().toString().lower())
        return merge(session, previous, records, out_dir)

    monkeypatch.setattr(changelog, "merge_order_status", recorded)
    changelog.order_status_latest(spark, tables("0.001"))
    assert len(plans) == 2 and not any("parse_json" in plan for plan in plans)


def test_timelines_shuffle_records_by_order_id_once(spark):
    plan = changelog.order_timelines(spark, tables("0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(orderId") == 1
