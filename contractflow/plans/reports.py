"""Business reports over good orders and enriched orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contractflow.operators import contracts as C
from contractflow.plans.catalog import Tables, accepted_orders
from contractflow.plans.enrichment import enriched


def tier_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows per customer tier and upper-cased currency: rows, distinct orders, amount."""
    rows = enriched(Tables(spark, tables_dir))
    return rows.groupBy("customerTier", F.upper("order.currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order.orderId").alias("orders"),
        F.sum("order.amount").alias("amount_sum"),
    )


def top_customers_by_orders(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """Per tier, the customers with the most distinct enriched orders (ties: smaller id)."""
    rows = enriched(Tables(spark, tables_dir))
    scores = rows.groupBy("customerTier", F.col("order.customerId").alias("customerId")).agg(
        F.count_distinct("order.orderId").alias("orders")
    )
    w = Window.partitionBy("customerTier").orderBy(F.col("orders").desc(), F.col("customerId").asc())
    return (
        scores.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("customerTier", "rank", "customerId", "orders")
    )


def daily_order_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good order records, distinct orders and amount per UTC creation day and status."""
    good = accepted_orders(Tables(spark, tables_dir))
    return good.groupBy(F.to_date("createdAt").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("orderId").alias("orders"),
        F.sum("amount").alias("amount_sum"),
    )


def distinct_customers_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per UTC day of record time."""
    good = accepted_orders(Tables(spark, tables_dir))
    return good.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("customerId", rsd).alias("customers")
    )


def amount_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per upper-cased currency: exact record count and approximate p50, p90, p99 amounts."""
    good = accepted_orders(Tables(spark, tables_dir))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        good.groupBy(F.upper("currency").alias("currency"))
        .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
        .select("currency", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def check_enriched_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows checked against the boundary contract for enriched orders."""
    rows = enriched(Tables(spark, tables_dir))
    return C.check_enriched(rows).select("partition", "offset", "currency", "errors")
