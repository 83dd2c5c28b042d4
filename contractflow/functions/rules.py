"""The two rule profiles as column expressions.

``job`` is the streaming job's own check: rules in a fixed order, the first
failure wins, nothing is normalised.  ``boundary`` is the producer/consumer
contract: every failing field is reported and values are coerced.  A null
predicate always counts as a violation, and ``NaN > 0`` being true in Spark
is why finiteness is tested explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contractflow.products import CUSTOMER_TIERS, ORDER_STATUSES

# Rule codes of the job profile, in evaluation order.
ORDER_RULES = ("amount_positive", "currency_length", "status_required", "status_known")
CUSTOMER_RULES = ("email_valid", "tier_known")

# ASCII local@domain: local part of letters, digits and . _ % + -; domain of
# dot-separated labels of letters, digits and hyphens, ending in a label of
# two or more letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}\z"


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def amount_fails(amount: Column) -> Column:
    """Not strictly positive, or not a finite number."""
    return F.coalesce(~is_finite(amount) | (amount <= 0), F.lit(True))


def currency_length_fails(currency: Column) -> Column:
    """Not exactly three characters (code points)."""
    return F.coalesce(F.length(currency) != 3, F.lit(True))


def status_unknown(status: Column) -> Column:
    return F.coalesce(~status.isin(*ORDER_STATUSES), F.lit(True))


def tier_unknown(tier: Column) -> Column:
    return F.coalesce(~tier.isin(*CUSTOMER_TIERS), F.lit(True))


def first_order_rule(amount: Column, currency: Column, status: Column) -> Column:
    """The first failing job-profile order rule, or null when all pass."""
    return (
        F.when(amount_fails(amount), F.lit("amount_positive"))
        .when(currency_length_fails(currency), F.lit("currency_length"))
        .when(F.coalesce(status == "", F.lit(True)), F.lit("status_required"))
        .when(status_unknown(status), F.lit("status_known"))
    )


def first_customer_rule(email: Column, tier: Column) -> Column:
    """The first failing job-profile customer rule, or null when both pass."""
    return (
        F.when(F.coalesce(~email.contains("@"), F.lit(True)), F.lit("email_valid"))
        .when(tier_unknown(tier), F.lit("tier_known"))
    )


def email_fails(email: Column) -> Column:
    """Boundary email syntax check (surrounding spaces and ``a@`` fail)."""
    return F.coalesce(~email.rlike(EMAIL_PATTERN), F.lit(True))


def lower_email_domain(email: Column) -> Column:
    """``local@Domain.COM`` -> ``local@domain.com``; the local part is unchanged."""
    return F.concat(
        F.substring_index(email, "@", 1), F.lit("@"), F.lower(F.substring_index(email, "@", -1))
    )


def tier_rank(tier: Column) -> Column:
    """Position of a known tier (0 = BRONZE); null for anything else."""
    expr = F.when(F.lit(False), F.lit(None).cast("int"))
    for i, name in enumerate(CUSTOMER_TIERS):
        expr = expr.when(tier == name, F.lit(i))
    return expr
