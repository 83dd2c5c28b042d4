"""Single-record cases for decoding, the job's rules and the boundary contracts.

Payloads are made up for the tests, modelled on the demo order o-1 and
customer c-1.
"""

import datetime as dt

import pytest

from contractflow.operators import contracts as C
from helpers import record, records_df

ORDER = {
    "orderId": "o-1",
    "customerId": "c-1",
    "amount": 99.9,
    "currency": "USD",
    "status": "CREATED",
    "createdAt": "2024-01-01T00:00:00Z",
}
CUSTOMER = {
    "customerId": "c-1",
    "name": "Alice",
    "email": "alice@example.com",
    "tier": "GOLD",
    "createdAt": "2023-01-01T00:00:00Z",
}


def order(**changes):
    o = dict(ORDER)
    for k, v in changes.items():
        if v is _DROP:
            o.pop(k)
        else:
            o[k] = v
    return o


def customer(**changes):
    c = dict(CUSTOMER)
    c.update(changes)
    return c


_DROP = object()


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def job_order(spark, value):
    d = C.with_order_rule(C.decode_orders(records_df(spark, [record(value)])))
    return _one(d)


def boundary_order(spark, value):
    return _one(C.check_orders(records_df(spark, [record(value)])))


def job_customer(spark, value):
    return _one(C.with_customer_rule(C.decode_customers(records_df(spark, [record(value, topic="customers.input")]))))


def boundary_customer(spark, value):
    return _one(C.check_customers(records_df(spark, [record(value, topic="customers.input")])))


def test_decodes_demo_order(spark):
    r = job_order(spark, ORDER)
    assert r.code is None and r.rule is None
    assert r.amount == 99.9 and r.createdAt == dt.datetime(2024, 1, 1)


@pytest.mark.parametrize(
    "value,code",
    [
        ("not-json", "malformed_json"),
        ("", "malformed_json"),
        ('{"orderId":"o-1"} trailing', "malformed_json"),
        ("{'orderId':'o-1'}", "malformed_json"),
        ('{"orderId":"o-1","orderId":"o-2"}', "malformed_json"),
        ("[1,2]", "malformed_json"),
        (None, "malformed_json"),
        (b'{"orderId":"\xff"}', "malformed_json"),
        (order(amount=_DROP), "missing_field"),
        (order(amount="99.9"), "wrong_type"),
        (order(amount=None), "wrong_type"),
        (order(orderId=1), "wrong_type"),
        (order(createdAt=1704067200), "wrong_type"),
        (order(createdAt="2024-01-01T00:00:00"), "bad_timestamp"),
        (order(createdAt="2024-02-30T00:00:00Z"), "bad_timestamp"),
        (order(createdAt="2024-01-01T24:00:00Z"), "bad_timestamp"),
        (order(createdAt="not-a-date"), "bad_timestamp"),
    ],
)
def test_decode_codes(spark, value, code):
    assert job_order(spark, value).code == code


@pytest.mark.parametrize(
    "changes,rule",
    [
        ({}, None),
        ({"amount": 0}, "amount_positive"),
        ({"amount": -1}, "amount_positive"),
        ({"amount": -1, "currency": "US"}, "amount_positive"),
        ({"currency": "US"}, "currency_length"),
        ({"status": ""}, "status_required"),
        ({"status": "FOO"}, "status_known"),
        ({"status": "paid"}, "status_known"),
        ({"currency": "usd"}, None),
        ({"currency": "123"}, None),
        ({"extra": "field"}, None),
    ],
)
def test_job_order_rules(spark, changes, rule):
    r = job_order(spark, order(**changes))
    assert r.code is None and r.rule == rule


def test_overflowing_amount_fails_positivity(spark):
    r = job_order(spark, '{"orderId":"o","customerId":"c","amount":1e400,"currency":"USD","status":"PAID","createdAt":"2024-01-01T00:00:00Z"}')
    assert r.code is None and r.amount == float("inf") and r.rule == "amount_positive"


def test_fraction_digits_are_truncated_to_micros(spark):
    r = job_order(spark, order(createdAt="2024-01-01T00:00:00.123456789+02:00"))
    assert r.createdAt == dt.datetime(2023, 12, 31, 22, 0, 0, 123456)


@pytest.mark.parametrize(
    "changes,errors,currency",
    [
        ({}, [], "USD"),
        ({"amount": 1.0, "currency": "usd"}, [], "USD"),
        ({"amount": 0}, ["amount_positive"], "USD"),
        ({"amount": 1.0, "status": "UNKNOWN"}, ["status_known"], "USD"),
        ({"amount": 1.0, "currency": "US"}, ["currency_length"], None),
        ({"amount": -1, "currency": "US"}, ["amount_positive", "currency_length"], None),
        ({"status": ""}, ["status_known"], "USD"),
        ({"amount": "99.9"}, [], "USD"),
        ({"createdAt": "2024-01-01T00:00:00"}, [], "USD"),
        ({"createdAt": 1704067200}, [], "USD"),
        ({"createdAt": "2024-02-30T00:00:00Z"}, ["bad_timestamp"], "USD"),
        ({"amount": None}, ["wrong_type"], "USD"),
    ],
)
def test_boundary_order_contract(spark, changes, errors, currency):
    r = boundary_order(spark, order(**changes))
    assert r.errors == errors
    assert r.currency == currency
    if not errors:
        assert r.createdAt == dt.datetime(2024, 1, 1) and r.amount in (99.9, 1.0)


def test_boundary_malformed(spark):
    r = boundary_order(spark, "not-json")
    assert r.errors == ["malformed_json"] and r.orderId is None


@pytest.mark.parametrize(
    "changes,rule",
    [({}, None), ({"email": "no-at-sign"}, "email_valid"), ({"tier": "DIAMOND"}, "tier_known"), ({"email": "a@"}, None)],
)
def test_job_customer_rules(spark, changes, rule):
    r = job_customer(spark, customer(**changes))
    assert r.code is None and r.rule == rule


@pytest.mark.parametrize(
    "changes,errors,email",
    [
        ({}, [], "alice@example.com"),
        ({"email": "Alice@Example.COM"}, [], "Alice@example.com"),
        ({"email": "not-an-email"}, ["email_valid"], None),
        ({"email": "a@"}, ["email_valid"], None),
        ({"email": " alice@example.com "}, ["email_valid"], None),
        ({"tier": "DIAMOND"}, ["tier_known"], "alice@example.com"),
    ],
)
def test_boundary_customer_contract(spark, changes, errors, email):
    r = boundary_customer(spark, customer(**changes))
    assert r.errors == errors and r.email == email


def test_enriched_contract_accepts_nested_order(spark):
    from pyspark.sql import functions as F

    rows = C.with_order_rule(C.decode_orders(records_df(spark, [record(ORDER)])))
    enriched = rows.select(C.order_struct().alias("order"), F.lit("GOLD").alias("customerTier"), F.current_timestamp().alias("enrichedAt"))
    r = _one(C.check_enriched(enriched))
    assert r.errors == [] and r.customerTier == "GOLD"


def test_normalize_currency_is_idempotent(spark):
    rows = records_df(spark, [record(order(currency="usd"), offset=1), record(order(currency="US"), offset=2)])
    once = C.normalize_currency(C.decode_orders(rows))
    twice = C.normalize_currency(once)
    assert [r.currency for r in once.collect()] == ["USD"]
    assert sorted(once.collect()) == sorted(twice.collect())


def test_payload_is_parsed_once(spark):
    df = C.validate_orders(C.decode_orders(records_df(spark, [record(ORDER)]))).filter("valid")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    nodes = [line for line in plan.splitlines() if "parseJson" in line]
    # One projection parses the payload (its two uses are one common subexpression);
    # no filter re-parses it.
    assert len(nodes) == 1 and "Filter" not in nodes[0], plan


def test_boundary_rejects_trailing_newlines(spark):
    assert boundary_order(spark, order(amount="99.9")).errors == []
    assert boundary_order(spark, order(amount="99.9\n")).errors != []
    assert boundary_customer(spark, customer(email="a@b.com")).errors == []
    assert boundary_customer(spark, customer(email="a@b.com\n")).errors != []
