"""Order and customer contracts: decoding, the job's rules and the boundary check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractflow.functions import rules as R
from contractflow.operators.decode import check_contract, decode_strict
from contractflow.products import CUSTOMER_FIELDS, ORDER_COLUMNS, ORDER_FIELDS

KEEP = ("partition", "offset")


def decode_orders(records: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """Typed orders with ``code``: null when the payload decodes strictly."""
    return decode_strict(records, ORDER_FIELDS, keep)


def decode_customers(records: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """Typed customer versions with ``code``: null when the payload decodes strictly."""
    return decode_strict(records, CUSTOMER_FIELDS, keep)


def with_order_rule(decoded: DataFrame) -> DataFrame:
    """Adds ``rule``: the first failing job-profile order rule, or null."""
    return decoded.withColumn(
        "rule", R.first_order_rule(F.col("amount"), F.col("currency"), F.col("status"))
    )


def with_customer_rule(decoded: DataFrame) -> DataFrame:
    """Adds ``rule``: the first failing job-profile customer rule, or null."""
    return decoded.withColumn("rule", R.first_customer_rule(F.col("email"), F.col("tier")))


def validate_orders(decoded: DataFrame) -> DataFrame:
    """Decoded orders (code null) with ``rule`` and ``valid``."""
    return with_order_rule(decoded.filter(F.col("code").isNull())).withColumn(
        "valid", F.col("rule").isNull()
    )


def validate_customers(decoded: DataFrame) -> DataFrame:
    """Decoded customers (code null) with ``rule`` and ``valid``."""
    return with_customer_rule(decoded.filter(F.col("code").isNull())).withColumn(
        "valid", F.col("rule").isNull()
    )


def good_orders(records: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """Order records that decode and pass every job-profile rule (copies kept)."""
    return with_order_rule(decode_orders(records, keep)).filter(
        F.col("code").isNull() & F.col("rule").isNull()
    ).drop("code", "rule")


def decoded_customers(records: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """Customer records that decode (rules not applied; copies kept)."""
    return decode_customers(records, keep).filter(F.col("code").isNull()).drop("code")


ORDER_BOUNDARY_RULES = {
    "amount": (R.amount_fails, "amount_positive"),
    "currency": (R.currency_length_fails, "currency_length"),
    "status": (R.status_unknown, "status_known"),
}
CUSTOMER_BOUNDARY_RULES = {
    "email": (R.email_fails, "email_valid"),
    "tier": (R.tier_unknown, "tier_known"),
}


def check_orders(records: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """Boundary-profile order check: coerced fields, upper-cased currency, ``errors``."""
    return check_contract(
        records, ORDER_FIELDS, ORDER_BOUNDARY_RULES, normalize={"currency": F.upper}, keep=keep
    )


def check_customers(records: DataFrame, keep: Sequence[str] = KEEP) -> DataFrame:
    """Boundary-profile customer check: email domain lower-cased, ``errors``."""
    return check_contract(
        records,
        CUSTOMER_FIELDS,
        CUSTOMER_BOUNDARY_RULES,
        normalize={"email": R.lower_email_domain},
        keep=keep,
    )


def normalize_currency(decoded: DataFrame) -> DataFrame:
    """Decoded orders whose currency is 3 characters, with currency upper-cased.

    Idempotent: upper-casing an upper-cased 3-character code changes nothing.
    """
    return decoded.filter(F.col("code").isNull() & (F.length("currency") == 3)).withColumn(
        "currency", F.upper("currency")
    )


def check_enriched(enriched: DataFrame) -> DataFrame:
    """Boundary check of enriched rows: the nested order's rules, prefixed ``order.``.

    ``customerTier`` may be any string; ``wrong_type`` is reported for a null
    ``customerTier`` or ``enrichedAt``.
    """
    o = F.col("order")
    codes = [
        F.when(R.amount_fails(o["amount"]), F.lit("order.amount_positive")),
        F.when(R.currency_length_fails(o["currency"]), F.lit("order.currency_length")),
        F.when(R.status_unknown(o["status"]), F.lit("order.status_known")),
        F.when(F.col("customerTier").isNull(), F.lit("wrong_type")),
        F.when(F.col("enrichedAt").isNull(), F.lit("wrong_type")),
    ]
    return enriched.withColumn("currency", F.upper(o["currency"])).withColumn(
        "errors", F.array_compact(F.array(*codes))
    )


def order_struct(prefix: str = "") -> F.Column:
    """The decoded order columns packed as the nested ``order`` struct."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in ORDER_COLUMNS])
