"""Joining orders to customer versions.

``arrival_join`` is the job's semantics: records are taken in arrival order
(record timestamp, customers before orders, partition, offset); a customer
record replaces the stored version of its id and emits nothing; an order
emits one row if a version of exactly its ``customerId`` is stored at that
moment.  Nothing is buffered, retried, revised or deduplicated beyond
landing copies.  The other joins here are views of the same scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractflow.functions import rules as R
from contractflow.operators.asof import DEFAULT_BUCKET_SECONDS, as_of_latest
from contractflow.operators.contracts import order_struct
from contractflow.operators.skew import lookup_join
from contractflow.products import ORDER_COLUMNS

# Customer attributes carried with each matched version.
VERSION_COLUMNS = ("tier", "email", "name")
ORDER_FACT_COLUMNS = ("partition", "offset", "timestamp", *ORDER_COLUMNS)


def clock_column(clock: datetime | str | None) -> Column:
    """The ``enrichedAt`` value: a fixed instant, or the query's start time.

    ``current_timestamp()`` is evaluated once per query, so every row of a
    run carries the same value.
    """
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, str):
        return F.lit(clock).cast("timestamp")
    return F.lit(clock)


def arrival_join(
    orders: DataFrame,
    customers: DataFrame,
    *,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    version_cols=VERSION_COLUMNS,
    stage=None,
) -> DataFrame:
    """Each distinct order record with ``version`` (stored when it arrived) and ``first_version``.

    ``orders``: partition, offset, timestamp and the order fields.
    ``customers``: partition, offset, timestamp, customerId and ``version_cols``.
    """
    return as_of_latest(
        orders,
        customers,
        key="customerId",
        fact_time="timestamp",
        version_time="timestamp",
        fact_cols=ORDER_FACT_COLUMNS,
        version_cols=version_cols,
        bucket_seconds=bucket_seconds,
        stage=stage,
    )


def enriched_rows(joined: DataFrame, clock: datetime | str | None = None) -> DataFrame:
    """Matched orders as ``partition, offset, order, customerTier, enrichedAt``."""
    return joined.filter(F.col("version").isNotNull()).select(
        "partition",
        "offset",
        order_struct().alias("order"),
        F.col("version.tier").alias("customerTier"),
        clock_column(clock).alias("enrichedAt"),
    )


def unmatched_rows(joined: DataFrame) -> DataFrame:
    """Orders the arrival join drops, with why and how long their customer took."""
    later = F.col("first_version").isNotNull()
    wait = (F.unix_micros("first_version._time") - F.unix_micros("timestamp")) / F.lit(1000)
    return joined.filter(F.col("version").isNull()).select(
        "partition",
        "offset",
        "orderId",
        "customerId",
        F.when(later, F.lit("not_yet_known")).otherwise(F.lit("never_known")).alias("reason"),
        F.when(later, F.floor(wait)).cast("bigint").alias("wait_ms"),
    )


def when_known_rows(joined: DataFrame) -> DataFrame:
    """Orders whose customer ever appears; late ones take the customer's first version."""
    return joined.filter(
        F.col("version").isNotNull() | F.col("first_version").isNotNull()
    ).select(
        "partition",
        "offset",
        order_struct().alias("order"),
        F.coalesce(F.col("version.tier"), F.col("first_version.tier")).alias("customerTier"),
        F.col("version").isNull().alias("waited"),
    )


def bad_customer_rows(joined: DataFrame) -> DataFrame:
    """Enriched orders whose matched version fails the job's customer rules."""
    rule = R.first_customer_rule(F.col("version.email"), F.col("version.tier"))
    return (
        joined.filter(F.col("version").isNotNull())
        .select(
            "partition",
            "offset",
            "orderId",
            "customerId",
            F.col("version.tier").alias("customerTier"),
            rule.alias("customer_rule"),
            F.col("version.partition").alias("customer_partition"),
            F.col("version.offset").alias("customer_offset"),
        )
        .filter(F.col("customer_rule").isNotNull())
    )


def latest_customers(customers: DataFrame) -> DataFrame:
    """One row per customerId: its last-arrived version by (timestamp, partition, offset).

    ``customers`` holds distinct decoded records.  Partial aggregation keeps a
    hot id cheap: each task reduces its share before the shuffle.
    """
    arrival = F.struct("timestamp", "partition", "offset")
    latest = F.struct("name", "email", "tier", "createdAt", "partition", "offset")
    return customers.groupBy("customerId").agg(
        F.max_by(latest, arrival).alias("_l"), F.count(F.lit(1)).alias("versions")
    ).select(
        "customerId",
        "_l.name",
        "_l.email",
        "_l.tier",
        "_l.createdAt",
        "versions",
        F.col("_l.partition").alias("last_partition"),
        F.col("_l.offset").alias("last_offset"),
    )


def snapshot_join(orders: DataFrame, latest: DataFrame, clock=None, hot: Sequence[str] = ()) -> DataFrame:
    """Orders joined to their customer's final version, whatever the arrival order.

    No broadcast hint: AQE broadcasts the current-customers side when its
    measured size is below the threshold and otherwise keeps a shuffle join,
    in which the orders of ``hot`` customers are spread over several tasks.
    """
    cur = latest.select("customerId", F.col("tier").alias("customerTier"))
    return lookup_join(orders, cur, "customerId", ("partition", "offset"), hot).select(
        "partition",
        "offset",
        order_struct().alias("order"),
        "customerTier",
        clock_column(clock).alias("enrichedAt"),
    )


def event_time_join(
    orders: DataFrame, customers: DataFrame, *, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, stage=None
) -> DataFrame:
    """Each order with the version whose record timestamp is latest at or before its createdAt."""
    joined = as_of_latest(
        orders,
        customers,
        key="customerId",
        fact_time="createdAt",
        version_time="timestamp",
        fact_cols=("partition", "offset", "orderId", "customerId", "createdAt"),
        version_cols=("tier",),
        bucket_seconds=bucket_seconds,
        stage=stage,
    )
    return joined.filter(F.col("version").isNotNull()).select(
        "partition",
        "offset",
        "orderId",
        "customerId",
        "createdAt",
        F.col("version.tier").alias("customerTier"),
    )
