"""The two data products the enrichment job consumes, as data.

A product contract is a list of declared payload fields plus rule sets.  The
fields use the registry's vocabulary (``string``, ``number``, ``date-time``) so
that the registry-driven decoder and the fixed decoders share one code path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    type: str  # "string", "number" or "date-time"
    required: bool = True


# Declared payload fields of the orders product, in contract order.
ORDER_FIELDS = (
    Field("orderId", "string"),
    Field("customerId", "string"),
    Field("amount", "number"),
    Field("currency", "string"),
    Field("status", "string"),
    Field("createdAt", "date-time"),
)

# Declared payload fields of the customers product, in contract order.
CUSTOMER_FIELDS = (
    Field("customerId", "string"),
    Field("name", "string"),
    Field("email", "string"),
    Field("tier", "string"),
    Field("createdAt", "date-time"),
)

# Order lifecycle statuses accepted by both rule profiles (case-sensitive).
ORDER_STATUSES = ("CREATED", "PAID", "SHIPPED", "DELIVERED", "CANCELLED")

# Customer tiers, lowest to highest (case-sensitive).
CUSTOMER_TIERS = ("BRONZE", "SILVER", "GOLD", "PLATINUM")

class InvalidRecord(RuntimeError):
    """Raised by a fail-fast run at a bad record."""


ORDER_TOPIC = "orders.input"
CUSTOMER_TOPIC = "customers.input"

ORDER_STRUCT = T.StructType(
    [
        T.StructField("orderId", T.StringType()),
        T.StructField("customerId", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("createdAt", T.TimestampType()),
    ]
)

ORDER_COLUMNS = tuple(f.name for f in ORDER_FIELDS)
CUSTOMER_COLUMNS = tuple(f.name for f in CUSTOMER_FIELDS)
