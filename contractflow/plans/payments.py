"""Payments against orders, with the payments topic found through the product registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.operators.decode import decode_strict
from contractflow.plans.catalog import RECORD, Tables
from contractflow.plans.changelog import order_status_latest
from contractflow.products import Field
from contractflow.session import scratch_dir
from contractflow.sources.topics import distinct_records

#: Amounts closer than this are equal: less than half a cent.
TOLERANCE = 0.005


def registered_records(t: Tables, product: str, out_dir: str) -> DataFrame:
    """Decoded records of a registered product, with the columns its registry entry declares.

    Those that do not decode are written to ``quarantined`` in ``out_dir``, with payload and code.
    """
    entry = t.registry().where(F.col("product") == product).first()
    if entry is None:
        raise ValueError(f"no product {product!r} in the registry")
    fields = [Field(*field) for field in entry["fields"]]
    keep = (*RECORD, "timestamp", "value")
    records = t.all_topics().where(F.col("topic") == entry["topic_in"])
    decoded = distinct_records(decode_strict(records, fields, keep), RECORD)
    outcome = F.when(F.col("code").isNull(), "accepted").otherwise("quarantined")
    value = F.when(F.col("code").isNotNull(), F.col("value"))
    rows = decoded.withColumn("value", value).withColumn("outcome", outcome)
    rows.write.partitionBy("outcome").parquet(f"{out_dir}/{product}")
    return t.spark.read.schema(rows.schema).parquet(f"{out_dir}/{product}").where("outcome = 'accepted'").drop("outcome", "code", "value")


def reconciled(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order id of either side, what was paid and whether that settles the order.

    Of the records of one payment the last by (timestamp, partition, offset) counts, also
    when it names another order than the earlier ones.
    """
    arrival = F.struct("timestamp", "partition", "offset")
    current = payments.groupBy("paymentId").agg(F.max_by(F.struct("orderId", "amount"), arrival).alias("p"))
    paid = current.groupBy("p.orderId").agg(F.count(F.lit(1)).alias("payments"), F.sum("p.amount").alias("paid"))
    known = orders.select("orderId", "status", "currency", "amount", F.lit(True).alias("known"))
    gap = F.col("paid") - F.col("amount")
    outcome = (
        F.when(F.col("known").isNull(), "no_order")
        .when(F.col("payments") == 0, "unpaid")
        .when(F.abs(gap) < TOLERANCE, "settled")
        .when(gap < 0, "underpaid")
        .otherwise("overpaid")
    )
    return (
        known.join(paid, "orderId", "full")
        .fillna(0, ["payments", "paid"])
        .select("orderId", "status", "currency", "amount", "payments", "paid", outcome.alias("outcome"))
    )


def reconcile_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each order is unpaid, settled, underpaid or overpaid, and payments without an order."""
    t = Tables(spark, tables_dir)
    payments = registered_records(t, "payments", scratch_dir(spark, "payments"))
    return reconciled(payments, order_status_latest(spark, tables_dir))
