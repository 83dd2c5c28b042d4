"""The enrichment job and the queries built on its output.

``run_enrichment`` is the single entry point: ``mode="batch"`` runs the
bounded job below, ``mode="stream"`` starts the streaming job in
``contractflow.streaming.enrichment`` with the same semantics.

Bounded job, three Spark jobs:

1. classify orders: decode once, apply the profile's rules, collapse landing
   copies, and write accepted and quarantined rows in one pass, partitioned
   by ``outcome`` (bad rows keep their payload bytes, good rows drop them);
2. classify customers the same way;
3. join the accepted orders to the accepted customer versions in arrival
   order and write the enriched table.

A bad record never stops the run; it lands in the quarantine partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contractflow.operators import contracts as C
from contractflow.operators import enrich as E
from contractflow.operators.asof import DEFAULT_BUCKET_SECONDS
from contractflow.operators.skew import hot_keys, lookup_join
from contractflow.plans.catalog import RECORD, Tables, accepted_customers, accepted_orders, materialize
from contractflow.products import CUSTOMER_COLUMNS, ORDER_COLUMNS, InvalidRecord
from contractflow.session import configure_session, path_exists, scratch_dir
from contractflow.sources.topics import distinct_records, read_topic

PROFILES = ("job", "boundary")


@dataclass(frozen=True)
class Staged:
    root: str

    @property
    def accepted_path(self) -> str:
        return f"{self.root}/outcome=accepted"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/outcome=quarantined"


@dataclass(frozen=True)
class EnrichmentRun:
    orders: Staged
    customers: Staged
    enriched_path: str


def _classified_orders(records: DataFrame, profile: str) -> DataFrame:
    keep = (*RECORD, "timestamp", "value")
    if profile == "job":
        d = C.with_order_rule(C.decode_orders(records, keep))
        bad = F.col("code").isNotNull() | F.col("rule").isNotNull()
        reason = [
            F.when(F.col("code").isNotNull(), F.lit("decode")).when(bad, F.lit("rule")).alias("stage"),
            F.coalesce("code", "rule").alias("reason"),
        ]
    else:
        d = C.check_orders(records, keep)
        bad = F.size("errors") > 0
        reason = [F.when(bad, F.col("errors")).alias("errors")]
    return d.select(
        *RECORD,
        "timestamp",
        *ORDER_COLUMNS,
        F.when(bad, F.col("value")).alias("value"),
        *reason,
        F.when(bad, F.lit("quarantined")).otherwise(F.lit("accepted")).alias("outcome"),
    )


def _classified_customers(records: DataFrame, profile: str, customer_rules: bool) -> DataFrame:
    keep = (*RECORD, "timestamp", "value")
    if profile == "job":
        d = C.decode_customers(records, keep)
        why = F.col("code")
        if customer_rules:
            d = C.with_customer_rule(d)
            why = F.coalesce("code", "rule")
        bad = why.isNotNull()
        reason = [why.alias("reason")]
    else:
        d = C.check_customers(records, keep)
        bad = F.size("errors") > 0
        reason = [F.when(bad, F.col("errors")).alias("errors")]
    return d.select(
        *RECORD,
        "timestamp",
        *CUSTOMER_COLUMNS,
        F.when(bad, F.col("value")).alias("value"),
        *reason,
        F.when(bad, F.lit("quarantined")).otherwise(F.lit("accepted")).alias("outcome"),
    )


def _write_classified(df: DataFrame, path: str) -> Staged:
    distinct_records(df, RECORD).write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return Staged(path)


def stage_orders(records: DataFrame, out_dir: str, profile: str = "job") -> Staged:
    """Decode and check every order record once; write accepted and quarantined rows."""
    return _write_classified(_classified_orders(records, profile), out_dir)


def stage_customers(records: DataFrame, out_dir: str, profile: str = "job", customer_rules: bool = False) -> Staged:
    """Decode (and check, if asked to) every customer record once; write both outcomes."""
    return _write_classified(_classified_customers(records, profile, customer_rules), out_dir)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A written Parquet folder, or an empty frame when the run produced no rows there."""
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


_ACCEPTED_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        *[
            T.StructField(c, T.DoubleType() if c == "amount" else T.TimestampType() if c == "createdAt" else T.StringType())
            for c in ORDER_COLUMNS
        ],
    ]
)
QUARANTINED_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("stage", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
QUARANTINED_CUSTOMER_SCHEMA = T.StructType(
    [f for f in QUARANTINED_ORDER_SCHEMA.fields if f.name != "stage"]
)

_ACCEPTED_CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        *[T.StructField(c, T.TimestampType() if c == "createdAt" else T.StringType()) for c in CUSTOMER_COLUMNS],
    ]
)


def _fail_on_first_bad(orders: DataFrame, customers: DataFrame) -> None:
    """Raise at the first bad customer or order record; scans stop early."""
    bad_c = C.decode_customers(customers).filter(F.col("code").isNotNull()).select(*RECORD, "code").first()
    if bad_c is not None:
        raise InvalidRecord(
            f"Invalid customer payload: {bad_c['code']} (partition {bad_c['partition']}, offset {bad_c['offset']})"
        )
    bad_o = (
        C.with_order_rule(C.decode_orders(orders))
        .filter(F.col("code").isNotNull() | F.col("rule").isNotNull())
        .select(*RECORD, F.coalesce("code", "rule").alias("reason"))
        .first()
    )
    if bad_o is not None:
        raise InvalidRecord(
            f"Invalid order: {bad_o['reason']} (partition {bad_o['partition']}, offset {bad_o['offset']})"
        )


def run_enrichment(
    spark: SparkSession,
    orders_source: str,
    customers_source: str,
    output_dir: str,
    *,
    mode: str = "batch",
    profile: str = "job",
    customer_rules: bool = False,
    clock: datetime | str | None = None,
    fail_fast: bool = False,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    **stream_options,
):
    """Run the enrichment job over two broker-record sources.

    ``mode="batch"`` returns an :class:`EnrichmentRun` of written paths;
    ``mode="stream"`` starts the streaming job and returns its handle (see
    ``contractflow.streaming.enrichment.start_enrichment``).  ``profile``
    picks the job's own rules or the boundary contracts (customer rules on);
    ``customer_rules`` adds the job's customer rules to its own profile.
    ``fail_fast`` stops at a bad record: the bounded run before it writes
    anything, the stream once it has written all earlier orders.
    """
    configure_session(spark)
    if clock is None:
        # enrichedAt defaults to the start of this run, the same on every row.
        clock = datetime.now(timezone.utc)
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    if mode == "stream":
        from contractflow.streaming.enrichment import start_enrichment

        return start_enrichment(
            spark,
            orders_source,
            customers_source,
            output_dir,
            profile=profile,
            customer_rules=customer_rules,
            fail_fast=fail_fast,
            **stream_options,
        )
    if mode != "batch":
        raise ValueError(f"unknown mode {mode!r}; expected 'batch' or 'stream'")
    order_records = read_topic(spark, orders_source)
    customer_records = read_topic(spark, customers_source)
    if fail_fast:
        _fail_on_first_bad(order_records, customer_records)
    orders = stage_orders(order_records, f"{output_dir}/orders", profile)
    customers = stage_customers(customer_records, f"{output_dir}/customers", profile, customer_rules)
    good_orders = read_or_empty(spark, orders.accepted_path, _ACCEPTED_ORDER_SCHEMA)
    good_customers = read_or_empty(spark, customers.accepted_path, _ACCEPTED_CUSTOMER_SCHEMA)
    joined = E.arrival_join(good_orders, good_customers, bucket_seconds=bucket_seconds, version_cols=("tier",))
    enriched_path = f"{output_dir}/enriched"
    E.enriched_rows(joined, clock).write.mode("errorifexists").parquet(enriched_path)
    return EnrichmentRun(orders, customers, enriched_path)


ENRICHED_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField(
            "order",
            T.StructType([f for f in _ACCEPTED_ORDER_SCHEMA.fields if f.name in ORDER_COLUMNS]),
        ),
        T.StructField("customerTier", T.StringType()),
        T.StructField("enrichedAt", T.TimestampType()),
    ]
)


def _run_over_tables(spark, tables_dir, name, **kwargs) -> DataFrame:
    t = Tables(spark, tables_dir)
    run = run_enrichment(
        spark, t.path("order_topic"), t.path("customer_topic"), scratch_dir(spark, name), **kwargs
    )
    return read_or_empty(spark, run.enriched_path, ENRICHED_TABLE_SCHEMA)


def enrich_orders_batch(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    """The bounded enrichment job; returns the written enriched table."""
    return _run_over_tables(spark, tables_dir, "enrich-batch", clock=clock)


def enrich_orders_valid_customers(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    """The enrichment job with its own customer rules on: invalid customer versions are quarantined."""
    return _run_over_tables(spark, tables_dir, "enrich-valid", customer_rules=True, clock=clock)


def enrich_orders_boundary(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    """The enrichment job under the boundary contracts, customer rules on."""
    return _run_over_tables(spark, tables_dir, "enrich-boundary", profile="boundary", clock=clock)


def enrich_orders_fail_fast(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    """The strict bounded run: raises at the first bad record, writing nothing."""
    return _run_over_tables(spark, tables_dir, "enrich-fail-fast", fail_fast=True, clock=clock)


# Queries over the job's rows, built as one plan each.  The tagged rows are
# materialised once because the as-of join reads them twice.


def arrival_joined(t: Tables, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    return E.arrival_join(
        accepted_orders(t), accepted_customers(t), bucket_seconds=bucket_seconds, stage=materialize
    )


def enriched(t: Tables, clock=None) -> DataFrame:
    """The rows of the bounded job, as a plan (nothing written)."""
    return E.enriched_rows(arrival_joined(t), clock)


def unmatched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good orders the arrival-order join drops: customer not known yet, or never."""
    return E.unmatched_rows(arrival_joined(Tables(spark, tables_dir)))


def enrich_when_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment where an order waits for its customer instead of being dropped."""
    return E.when_known_rows(arrival_joined(Tables(spark, tables_dir)))


def enriched_with_bad_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched orders whose matched customer version breaks the customer rules."""
    return E.bad_customer_rows(arrival_joined(Tables(spark, tables_dir)))


def latest_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer changelog reduced to the last-arrived decoded version per id."""
    return E.latest_customers(accepted_customers(Tables(spark, tables_dir)))


def busy_customers(t: Tables) -> list[str]:
    """Customers with a large share of the order records, from a sample of the record keys.

    Keys are a narrow column, so no payload is read. A key that is no customer id does no harm.
    """
    return hot_keys(t.order_topic().select(F.col("key").cast("string").alias("customerId")), "customerId")


def enrich_snapshot(spark: SparkSession, tables_dir: str, clock=None) -> DataFrame:
    """Each good order with its customer's final tier, as a current-customers lookup."""
    t = Tables(spark, tables_dir)
    return E.snapshot_join(accepted_orders(t), E.latest_customers(accepted_customers(t)), clock, busy_customers(t))


def enrich_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each good order with the tier its customer had at the order's createdAt."""
    t = Tables(spark, tables_dir)
    return E.event_time_join(accepted_orders(t), accepted_customers(t), stage=materialize)


def as_of_vs_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose arrival-order tier and final-version tier differ."""
    t = Tables(spark, tables_dir)
    joined = arrival_joined(t)
    latest = E.latest_customers(accepted_customers(t)).select(
        "customerId", F.col("tier").alias("snapshot_tier")
    )
    tiers = joined.select("partition", "offset", "orderId", "customerId", F.col("version.tier").alias("as_of_tier"))
    both = lookup_join(tiers, latest, "customerId", ("partition", "offset"), busy_customers(t), "left")
    differ = ~F.col("as_of_tier").eqNullSafe(F.col("snapshot_tier"))
    return both.filter(differ).select(
        "partition", "offset", "orderId", "customerId", "as_of_tier", "snapshot_tier"
    )
