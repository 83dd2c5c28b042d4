"""Decoding, rule and contract jobs over the landed topic tables.

Each function takes ``(spark, tables_dir)`` and returns one row per distinct
record (landing copies share ``(partition, offset)`` and count once).
Payloads are decoded before copies are collapsed, so the deduplicating
shuffle moves narrow typed rows rather than raw payload bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.functions import instants
from contractflow.functions import json as J
from contractflow.operators import contracts as C
from contractflow.operators.decode import barrier
from contractflow.plans.catalog import (
    RECORD,
    Tables,
    decoded_customer_versions,
    decoded_orders,
)
from contractflow.products import CUSTOMER_COLUMNS, ORDER_COLUMNS
from contractflow.session import scratch_dir
from contractflow.sources.topics import distinct_records


def decode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every orders.input record as a typed order or exactly one decode code."""
    t = Tables(spark, tables_dir)
    return decoded_orders(t, keep=RECORD).select(*RECORD, *ORDER_COLUMNS, "code")


def decode_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customers.input record as a typed customer version or one decode code."""
    t = Tables(spark, tables_dir)
    return decoded_customer_versions(t, keep=RECORD).select(*RECORD, *CUSTOMER_COLUMNS, "code")


def validate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job's order rules, in order, on each decoded order: first failure or null."""
    t = Tables(spark, tables_dir)
    return C.validate_orders(decoded_orders(t, keep=RECORD)).select(*RECORD, "orderId", "rule", "valid")


def validate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job's customer rules, in order, on each decoded version: first failure or null."""
    t = Tables(spark, tables_dir)
    return C.validate_customers(decoded_customer_versions(t, keep=RECORD)).select(
        *RECORD, "customerId", "rule", "valid"
    )


def check_order_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary contract per order record: every failing field, coerced values."""
    t = Tables(spark, tables_dir)
    checked = distinct_records(C.check_orders(t.order_topic()), RECORD)
    return checked.select(*RECORD, *ORDER_COLUMNS, "errors")


def check_customer_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boundary contract per customer record: every failing field, lower-cased email domain."""
    t = Tables(spark, tables_dir)
    checked = distinct_records(C.check_customers(t.customer_topic()), RECORD)
    return checked.select(*RECORD, *CUSTOMER_COLUMNS, "errors")


def normalize_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded orders with a 3-character currency, currency upper-cased."""
    t = Tables(spark, tables_dir)
    return C.normalize_currency(decoded_orders(t, keep=RECORD)).select(*RECORD, "orderId", "currency")


def canonical_instants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ``createdAt`` text read strictly and written back in canonical UTC form."""
    t = Tables(spark, tables_dir)
    rec = J.with_parsed_object(t.order_topic(), "value", "_rec", RECORD)
    field = rec.select(*RECORD, J.get_field(F.col("_rec"), "createdAt").alias("_f"))
    raw = barrier(
        field.select(*RECORD, F.when(J.json_kind(F.col("_f")) == J.STRING, J.as_string(F.col("_f"))).alias("raw"))
    ).filter(F.col("raw").isNotNull())
    raw = distinct_records(raw, RECORD)
    ts = instants.parse_instant(F.col("raw"), zone_required=True)
    return raw.select(*RECORD, "raw", ts.alias("instant")).withColumn(
        "canonical", instants.canonical_instant(F.col("instant"))
    )


def quarantine_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-letter order records (decode or rule failures), written as their own table."""
    from contractflow.plans.enrichment import QUARANTINED_ORDER_SCHEMA, read_or_empty, stage_orders

    staged = stage_orders(Tables(spark, tables_dir).order_topic(), scratch_dir(spark, "quarantine-orders"))
    return read_or_empty(spark, staged.quarantine_path, QUARANTINED_ORDER_SCHEMA).select(
        *RECORD, "value", "stage", "reason"
    )


def quarantine_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable customer records, written as their own table; they never update state."""
    from contractflow.plans.enrichment import QUARANTINED_CUSTOMER_SCHEMA, read_or_empty, stage_customers

    staged = stage_customers(Tables(spark, tables_dir).customer_topic(), scratch_dir(spark, "quarantine-customers"))
    return read_or_empty(spark, staged.quarantine_path, QUARANTINED_CUSTOMER_SCHEMA).select(
        *RECORD, "value", "reason"
    )
