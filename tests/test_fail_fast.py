"""Fail-fast runs on made-up records: where they stop, what they wrote, and clean input."""

import pandas as pd
import pytest

from contractflow.plans.enrichment import run_enrichment
from contractflow.products import InvalidRecord
from contractflow.streaming.enrichment import read_enriched_lines
from contractflow.streaming.keyed import BAD_ORDER, ORDER as GOOD_ORDER, TierLookup
from helpers import record, records_df

ORDER = {"orderId": "o", "customerId": "c-1", "amount": 1.0, "currency": "USD", "status": "PAID", "createdAt": "2026-03-01T00:00:00Z"}
CUSTOMER = {"customerId": "c-1", "name": "n", "email": "a@b.io", "tier": "GOLD", "createdAt": "2026-03-01T00:00:00Z"}


def at(second, value, offset, **changes):
    value = dict(value, **changes) if isinstance(value, dict) else value
    return record(value, offset=offset, ts=f"2026-03-01T00:00:{second:02d}")


@pytest.fixture
def feeds(spark, tmp_path):
    """Two orders before the first bad record and one after it; the newer records land first."""

    def land(*parts):
        for orders, customers in parts:
            for feed, rows in (("orders", orders), ("customers", customers)):
                records_df(spark, rows).coalesce(1).write.mode("append").parquet(str(tmp_path / feed))
        return str(tmp_path / "orders"), str(tmp_path / "customers")

    return land


def test_bounded_run_writes_nothing_before_a_failure(spark, feeds, tmp_path):
    sources = feeds(([at(2, ORDER, 1), at(3, ORDER, 2, amount=0)], [at(1, CUSTOMER, 1)]))
    with pytest.raises(InvalidRecord, match="^Invalid order: amount_positive"):
        run_enrichment(spark, *sources, str(tmp_path / "out"), fail_fast=True)
    assert not (tmp_path / "out").exists()


def test_customer_rules_keep_the_last_valid_version(spark, feeds, tmp_path):
    sources = feeds((
        [at(2, ORDER, 1, orderId="a"), at(4, ORDER, 2, orderId="b"), at(4, ORDER, 3, orderId="c", customerId="c-2")],
        [at(1, CUSTOMER, 1), at(3, CUSTOMER, 2, tier="DIAMOND"), at(3, CUSTOMER, 3, customerId="c-2", email="none")],
    ))
    run = run_enrichment(spark, *sources, str(tmp_path / "batch"), customer_rules=True)
    rows = spark.read.parquet(run.enriched_path).collect()
    stream = run_enrichment(spark, *sources, str(tmp_path / "stream"), mode="stream", customer_rules=True, available_now=True)
    stream.await_termination()
    for found in (rows, read_enriched_lines(spark, stream.enriched_path).collect()):
        assert sorted((r.order.orderId, r.customerTier) for r in found) == [("a", "GOLD"), ("b", "GOLD")]
    for folder in (run.customers.quarantine_path, stream.quarantine_path):
        assert sorted((r.offset, r.reason) for r in spark.read.parquet(folder).collect()) == [(2, "tier_known"), (3, "email_valid")]


def test_nothing_after_a_bad_record_is_joined():
    lookup = TierLookup()
    rows = pd.DataFrame({"side": [GOOD_ORDER, GOOD_ORDER, BAD_ORDER, GOOD_ORDER], "us": [9, 5, 5, 1]})
    kept, stop = lookup._up_to_bad(rows, None)
    assert (kept["us"].tolist(), stop) == ([5, 5, 1], 5)
    kept, stop = lookup._up_to_bad(rows[:2], stop)
    assert (kept["us"].tolist(), stop) == ([5], 5)
    assert lookup._up_to_bad(rows[:2], None)[0]["us"].tolist() == [9, 5]
