"""Quarantined records submitted again after their contract was fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.operators import contracts as C
from contractflow.plans.catalog import RECORD, Tables
from contractflow.plans.enrichment import ENRICHED_TABLE_SCHEMA, Staged, read_or_empty, stage_customers, stage_orders
from contractflow.session import child_dirs, path_exists, scratch_dir

_FACTS = "partition int, offset long, timestamp timestamp, value binary, reason string"
_VERSION = "customerId string, tier string, timestamp timestamp, partition int, offset long"


def replay_quarantine(spark: SparkSession, orders: Staged, customers: Staged, out_dir: str) -> DataFrame:
    """Check quarantined records against the boundary contracts and re-submit those that pass.

    Customers come first. Of a customer's accepted and re-submitted versions the last by
    (timestamp, partition, offset) is stored, so a stale record overwrites nothing. Passing
    orders of known customers are written to ``enriched`` in ``out_dir``, once however often
    the replay is repeated; failing records go to ``quarantined`` and counts to ``counts``.

    Returns every quarantined record with its old ``reason``, its ``errors`` under the
    fixed contract, and the tier that a passing order got.
    """
    keep = (*RECORD, "timestamp", "value", "reason")
    checked_customers, checked_orders = (
        check(read_or_empty(spark, staged.quarantine_path, _FACTS).select(*keep), keep)
        for check, staged in ((C.check_customers, customers), (C.check_orders, orders))
    )
    passes = F.size("errors") == 0
    names = ["customerId", "tier", "timestamp", *RECORD]
    accepted = read_or_empty(spark, customers.accepted_path, _VERSION).select(names)
    versions = accepted.unionByName(checked_customers.where(passes).select(names))
    stored = versions.groupBy("customerId").agg(F.max_by("tier", F.struct("timestamp", *RECORD)).alias("customerTier"))

    facts = [*RECORD, "reason", passes.alias("passes"), "errors", "value"]
    columns = ["product", *RECORD, "reason", "passes", "errors", "customerTier"]
    order_rows = (
        checked_orders.select(*facts, C.order_struct().alias("order"))
        .withColumn("customerId", F.when(F.col("passes"), F.col("order.customerId")))
        .join(stored, "customerId", "left")
        .withColumn("product", F.lit("orders"))
    )
    customer_rows = checked_customers.select(*facts, F.lit("customers").alias("product"))
    number = sum(path_exists(spark, f"{out_dir}/runs/{n}/_SUCCESS") for n in child_dirs(spark, f"{out_dir}/runs"))
    folder = f"{out_dir}/runs/run={number}"
    order_rows.unionByName(customer_rows, allowMissingColumns=True).write.mode("overwrite").parquet(folder)
    rows = spark.read.parquet(folder)

    enriched = f"{out_dir}/enriched"
    ready = rows.where("product = 'orders' AND passes AND customerTier IS NOT NULL")
    earlier = [f"{enriched}/run={n}" for n in range(number) if path_exists(spark, f"{enriched}/run={n}/_SUCCESS")]
    if earlier:
        ready = ready.join(spark.read.schema(ENRICHED_TABLE_SCHEMA).parquet(*earlier), list(RECORD), "left_anti")
    ready.select(*RECORD, "order", "customerTier", F.current_timestamp().alias("enrichedAt")).write.mode("overwrite").parquet(
        f"{enriched}/run={number}"
    )
    rows.where("NOT passes").select("product", *RECORD, "value", "errors").write.mode("overwrite").parquet(f"{out_dir}/quarantined")
    counts = rows.groupBy("product", "reason").agg(F.count_if("passes").alias("passing"), F.count_if(~F.col("passes")).alias("failing"))
    counts.write.mode("overwrite").parquet(f"{out_dir}/counts")
    return rows.select(columns)


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All quarantined order and customer records, replayed under the boundary contracts."""
    t = Tables(spark, tables_dir)
    root = scratch_dir(spark, "quarantine-replay")
    orders = stage_orders(t.order_topic(), f"{root}/orders")
    customers = stage_customers(t.customer_topic(), f"{root}/customers")
    return replay_quarantine(spark, orders, customers, f"{root}/replay")
