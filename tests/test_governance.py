"""Registry-driven decoding and audits agree with the product-specific decoders."""

import os

import pytest
from pyspark.sql import functions as F

from contractflow.plans import decoding, governance
from conftest import DATA_ROOT


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_registry_decoder_matches_product_decoders(spark, sf):
    folder = os.path.join(DATA_ROOT, sf)
    generic = governance.decode_registered_payloads(spark, folder)
    for product, job in (("orders", decoding.decode_orders), ("customers", decoding.decode_customers)):
        mine = {(r.partition, r.offset): r.code for r in generic.filter(F.col("product") == product).collect()}
        fixed = {(r.partition, r.offset): r.code for r in job(spark, folder).select("partition", "offset", "code").collect()}
        assert mine == fixed, product


def test_schema_audit_counts_malformed_like_the_decoder(spark):
    folder = os.path.join(DATA_ROOT, "sf0.01")
    audit = {(r.product, r.field, r.finding): r.records for r in governance.schema_audit(spark, folder).collect()}
    decoded = governance.decode_registered_payloads(spark, folder)
    for r in decoded.filter(F.col("code") == "malformed_json").groupBy("product").count().collect():
        assert audit[(r.product, None, "malformed")] == r["count"]
    assert all(k[2] in {"missing", "null", "mistyped", "undeclared", "malformed"} for k in audit)


def test_rejection_shares_sum_within_each_profile(spark):
    folder = os.path.join(DATA_ROOT, "sf0.01")
    rows = governance.rejection_summary(spark, folder).filter(F.col("profile") == "job").collect()
    for product in {r.product for r in rows}:
        assert sum(r.share for r in rows if r.product == product) < 1


def test_rejection_trend_adds_up_to_the_summary(spark):
    folder = os.path.join(DATA_ROOT, "sf0.01")
    trend = governance.rejection_trend_daily(spark, folder).groupBy("product", "code").agg(F.sum("records").alias("n"))
    summary = governance.rejection_summary(spark, folder).filter(F.col("profile") == "job")
    assert {(r.product, r.code): r.n for r in trend.collect()} == {(r.product, r.code): r.records for r in summary.collect()}


def test_heavy_hitters_meet_their_error_bounds(spark):
    from contractflow.plans import topics

    folder = os.path.join(DATA_ROOT, "sf0.01")
    recs = spark.read.parquet(f"{folder}/order_topic.parquet").select("topic", "partition", "offset", "key")
    recs = recs.unionByName(spark.read.parquet(f"{folder}/customer_topic.parquet").select("topic", "partition", "offset", "key"))
    recs = recs.unionByName(spark.read.parquet(f"{folder}/other_topics.parquet").select("topic", "partition", "offset", "key"))
    recs = recs.dropDuplicates(["topic", "partition", "offset"])
    n = {r.topic: r["count"] for r in recs.groupBy("topic").count().collect()}
    true = {(r.topic, bytes(r.key)): r["count"] for r in recs.filter("key is not null").groupBy("topic", "key").count().collect()}
    got = {(r.topic, bytes(r.key)): r.est_records for r in topics.heavy_hitter_keys_approx(spark, folder).collect()}
    for (topic, key), count in true.items():
        if count >= 0.01 * n[topic]:
            assert (topic, key) in got
        if count < 0.009 * n[topic]:
            assert (topic, key) not in got
    for (topic, key), est in got.items():
        assert abs(est - true[(topic, key)]) <= 0.001 * n[topic]
