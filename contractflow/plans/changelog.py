"""Changelog views: customer versions over time, current orders, order timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contractflow.functions import rules as R
from contractflow.operators.merge import merge_keyed
from contractflow.operators.sequence import sequence_within_key
from contractflow.plans.catalog import RECORD, Tables, accepted_customers, accepted_orders
from contractflow.plans.enrichment import arrival_joined
from contractflow.operators import contracts as C
from contractflow.operators.contracts import order_struct
from contractflow.operators.enrich import clock_column
from contractflow.session import scratch_dir

ARRIVAL = ("timestamp", "partition", "offset")


def tier_history(customers: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Dated versions per customerId with validity intervals and tier moves.

    Versions are numbered in (timestamp, partition, offset) order per
    customer, scanned per (customer, day) so a customer with a huge
    changelog is spread over many tasks.
    """
    seq = sequence_within_key(
        customers.select("customerId", "partition", "offset", "tier", "email", "timestamp"),
        key="customerId",
        time_col="timestamp",
        tiebreak=("partition", "offset"),
        carry_col="tier",
        bucket_seconds=bucket_seconds,
    )
    rank_now, rank_before = R.tier_rank(F.col("tier")), R.tier_rank(F.col("prev_tier"))
    change = (
        F.when(rank_now.isNull() | rank_before.isNull(), F.lit(None).cast("string"))
        .when(rank_now > rank_before, F.lit("up"))
        .when(rank_now < rank_before, F.lit("down"))
        .otherwise(F.lit("same"))
    )
    return seq.select(
        "customerId",
        F.col("seq").alias("version"),
        "partition",
        "offset",
        "tier",
        "email",
        F.col("timestamp").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        change.alias("tier_change"),
    )


def customer_tier_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The customer changelog as dated versions, written as a table."""
    t = Tables(spark, tables_dir)
    out = out_dir or scratch_dir(spark, "tier-history")
    tier_history(accepted_customers(t)).write.parquet(out)
    return spark.read.parquet(out)


def tier_distribution_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per tier at the end of each UTC day, from the changelog.

    Each customer's last version of a day opens an interval that lasts until
    its next day with a version.  Intervals become +1/-1 deltas per
    ``(tier, day)``; a running sum over the (small) day axis gives the counts,
    so no customer is expanded over the days it does not change.
    """
    t = Tables(spark, tables_dir)
    c = accepted_customers(t).withColumn("day", F.to_date("timestamp"))
    daily = c.groupBy("customerId", "day").agg(F.max_by("tier", F.struct(*ARRIVAL)).alias("tier"))
    w = Window.partitionBy("customerId").orderBy("day")
    spans = daily.withColumn("_until", F.lead("day").over(w))
    plus = spans.select("tier", "day", F.lit(1).alias("_d"))
    minus = spans.filter(F.col("_until").isNotNull()).select("tier", F.col("_until").alias("day"), F.lit(-1).alias("_d"))
    deltas = plus.unionByName(minus).groupBy("tier", "day").agg(F.sum("_d").alias("_d"))
    last_day = c.agg(F.max("day")).scalar()
    first_days = deltas.groupBy("tier").agg(F.min("day").alias("_from"))
    grid = first_days.select("tier", F.explode(F.sequence("_from", last_day)).alias("day"))
    running = (
        grid.join(deltas, ["tier", "day"], "left")
        .withColumn(
            "customers",
            F.sum(F.coalesce("_d", F.lit(0))).over(
                Window.partitionBy("tier").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(F.col("customers") > 0)
    )
    return running.select("day", "tier", F.col("customers").cast("bigint").alias("customers"))


def _order_summary(records: DataFrame) -> DataFrame:
    latest = F.struct("customerId", "amount", "currency", "status", "createdAt", *ARRIVAL)
    return records.groupBy("orderId").agg(
        F.max_by(latest, F.struct(*ARRIVAL)).alias("_last"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def _order_combine(rows: DataFrame) -> DataFrame:
    return rows.groupBy("orderId").agg(
        F.max_by("_last", F.struct("_last.timestamp", "_last.partition", "_last.offset")).alias("_last"),
        F.sum("records").alias("records"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def merge_order_status(spark: SparkSession, previous: str | None, records: DataFrame, out_dir: str) -> str:
    """Upsert order records into the current-orders table (last arrival wins)."""
    return merge_keyed(
        spark,
        previous,
        records,
        out_dir,
        key="orderId",
        record_id=("partition", "offset"),
        summarize=_order_summary,
        combine=_order_combine,
    )


def read_order_status(spark: SparkSession, table: str) -> DataFrame:
    cur = spark.read.parquet(f"{table}/current")
    return cur.select(
        "orderId",
        "_last.customerId",
        "_last.amount",
        "_last.currency",
        "_last.status",
        "_last.createdAt",
        F.col("records").cast("bigint").alias("records"),
        "first_ts",
        "last_ts",
    )


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def order_status_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good order records upserted into a current-orders table keyed by orderId.

    The input is merged twice; the second merge finds every record already
    seen and changes nothing.
    """
    t = Tables(spark, tables_dir)
    root = scratch_dir(spark, "order-status")
    # Landing copies stay in: the merge counts each record once.
    good = _stored(C.good_orders(t.order_topic(), (*RECORD, "timestamp")), f"{root}/records")
    first = merge_order_status(spark, None, good, f"{root}/v1")
    second = merge_order_status(spark, first, good, f"{root}/v2")
    return read_order_status(spark, second)


def order_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's statuses in arrival order, with first/last times and distinct customers."""
    t = Tables(spark, tables_dir)
    records = C.good_orders(t.order_topic(), (*RECORD, "timestamp")).select("orderId", *ARRIVAL, "status", "customerId")
    # Records meet once, by order id. Landing copies are equal in all columns, so the set holds each record once.
    rows = records.repartition("orderId").groupBy("orderId").agg(
        F.array_sort(F.collect_set(F.struct(*ARRIVAL, "status", "customerId"))).alias("_s")
    )
    return rows.select(
        "orderId",
        F.col("_s.status").alias("statuses"),
        F.size("_s").cast("bigint").alias("records"),
        F.element_at("_s", 1)["timestamp"].alias("first_ts"),
        F.element_at("_s", -1)["timestamp"].alias("last_ts"),
        F.element_at("_s", -1)["status"].alias("final_status"),
        F.size(F.array_distinct("_s.customerId")).cast("bigint").alias("customer_ids"),
    )


def _enriched_summary(rows: DataFrame) -> DataFrame:
    last = F.struct("order", "customerTier", "enrichedAt", *ARRIVAL)
    return rows.groupBy("orderId").agg(
        F.max_by(last, F.struct(*ARRIVAL)).alias("_last"), F.count(F.lit(1)).alias("enriched_rows")
    )


def _enriched_combine(rows: DataFrame) -> DataFrame:
    return rows.groupBy("orderId").agg(
        F.max_by("_last", F.struct("_last.timestamp", "_last.partition", "_last.offset")).alias("_last"),
        F.sum("enriched_rows").alias("enriched_rows"),
    )


def merge_enriched(spark: SparkSession, previous: str | None, rows: DataFrame, out_dir: str) -> str:
    """Merge enriched rows into a table keyed by orderId (last record arrival wins)."""
    return merge_keyed(
        spark,
        previous,
        rows,
        out_dir,
        key="orderId",
        record_id=("partition", "offset"),
        summarize=_enriched_summary,
        combine=_enriched_combine,
    )


def merge_enriched_orders(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    """One current enriched row per order, merged (twice, idempotently) into a keyed table."""
    t = Tables(spark, tables_dir)
    joined = arrival_joined(t).filter(F.col("version").isNotNull())
    rows = joined.select(
        "orderId",
        "partition",
        "offset",
        "timestamp",
        order_struct().alias("order"),
        F.col("version.tier").alias("customerTier"),
        clock_column(clock).alias("enrichedAt"),
    )
    root = scratch_dir(spark, "enriched-merge")
    rows = _stored(rows, f"{root}/rows")
    first = merge_enriched(spark, None, rows, f"{root}/v1")
    second = merge_enriched(spark, first, rows, f"{root}/v2")
    cur = spark.read.parquet(f"{second}/current")
    return cur.select(
        "orderId",
        "_last.order",
        "_last.customerTier",
        "_last.enrichedAt",
        F.col("enriched_rows").cast("bigint").alias("enriched_rows"),
    )


# Order lifecycle, in order; CANCELLED ends it.
LIFECYCLE = ("CREATED", "PAID", "SHIPPED", "DELIVERED")


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of consecutive status pairs per order record stream, flagging regressions.

    Each good order record is paired with the previous record of the same
    orderId in arrival order.  A regression moves back in CREATED, PAID,
    SHIPPED, DELIVERED, or leaves CANCELLED.
    """
    good = accepted_orders(Tables(spark, tables_dir)).select("orderId", "status", *ARRIVAL)
    seq = sequence_within_key(
        good, key="orderId", time_col="timestamp", tiebreak=("partition", "offset"), carry_col="status"
    ).filter(F.col("prev_status").isNotNull())
    rank = {s: i for i, s in enumerate(LIFECYCLE)}

    def position(c):
        expr = F.when(F.lit(False), F.lit(None).cast("int"))
        for name, i in rank.items():
            expr = expr.when(c == name, F.lit(i))
        return expr

    back = position(F.col("to_status")) < position(F.col("from_status"))
    leaves_cancelled = (F.col("from_status") == "CANCELLED") & (F.col("to_status") != "CANCELLED")
    return (
        seq.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("orderId").alias("orders"))
        .withColumn("regression", F.coalesce(back, F.lit(False)) | leaves_cancelled)
    )
