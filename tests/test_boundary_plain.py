"""Boundary contracts against a plain-Python checker, record by record."""

import datetime as dt
import json
import math
import os
import re

import pandas as pd
import pytest

from contractflow.plans import decoding
from conftest import DATA_ROOT
from test_decode_plain import _no_duplicates, _reject_constant

SHAPE = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?$")
NUMERIC = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
EMAIL = re.compile(r"^[A-Za-z0-9._%+-]+@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}$")
STATUSES = {"CREATED", "PAID", "SHIPPED", "DELIVERED", "CANCELLED"}
TIERS = {"BRONZE", "SILVER", "GOLD", "PLATINUM"}


def instant(v):
    if isinstance(v, bool):
        return "wrong_type", None
    if isinstance(v, (int, float)):
        if not -62135596800 <= v <= 253402300799:
            return "bad_timestamp", None
        micros = math.floor(v * 1_000_000)
        return None, dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    if not isinstance(v, str):
        return "wrong_type", None
    m = SHAPE.match(v)
    if not m:
        return "bad_timestamp", None
    base, frac, zone = m.groups()
    zone = "+00:00" if zone in (None, "Z") else zone
    try:
        t = dt.datetime.fromisoformat(f"{base}.{(frac or '')[:6].ljust(6, '0')}{zone}")
    except ValueError:
        return "bad_timestamp", None
    return None, t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def check(value, fields):
    try:
        obj = json.loads(bytes(value).decode("utf-8"), object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except (ValueError, UnicodeDecodeError, TypeError):
        return ["malformed_json"], {}
    if not isinstance(obj, dict):
        return ["malformed_json"], {}
    errors, out = [], {}
    for name, kind, rule in fields:
        if name not in obj:
            errors.append("missing_field")
            continue
        v = obj[name]
        if v is None:
            errors.append("wrong_type")
            continue
        if kind == "number":
            if isinstance(v, bool) or not (isinstance(v, (int, float)) or (isinstance(v, str) and NUMERIC.match(v))):
                errors.append("wrong_type")
                continue
            v = float(v)
        elif kind == "date-time":
            code, v = instant(v)
            if code:
                errors.append(code)
                continue
        elif not isinstance(v, str):
            errors.append("wrong_type")
            continue
        failed, normalized = rule(v) if rule else (None, v)
        if failed:
            errors.append(failed)
        else:
            out[name] = normalized
    return errors, out


def amount_rule(a):
    return ("amount_positive", None) if not (a == a and abs(a) != math.inf and a > 0) else (None, a)


def currency_rule(c):
    return ("currency_length", None) if len(c) != 3 else (None, c.upper())


def status_rule(s):
    return ("status_known", None) if s not in STATUSES else (None, s)


def email_rule(e):
    if not EMAIL.match(e):
        return "email_valid", None
    local, domain = e.split("@", 1)
    return None, f"{local}@{domain.lower()}"


def tier_rule(t):
    return ("tier_known", None) if t not in TIERS else (None, t)


ORDER_CHECKS = [("orderId", "string", None), ("customerId", "string", None), ("amount", "number", amount_rule),
                ("currency", "string", currency_rule), ("status", "string", status_rule), ("createdAt", "date-time", None)]
CUSTOMER_CHECKS = [("customerId", "string", None), ("name", "string", None), ("email", "string", email_rule),
                   ("tier", "string", tier_rule), ("createdAt", "date-time", None)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,checks,job", [
    ("order_topic", ORDER_CHECKS, decoding.check_order_contracts),
    ("customer_topic", CUSTOMER_CHECKS, decoding.check_customer_contracts),
], ids=["orders", "customers"])
def test_boundary_contract_matches_python_checker(spark, sf, table, checks, job):
    folder = os.path.join(DATA_ROOT, sf)
    raw = pd.read_parquet(os.path.join(folder, f"{table}.parquet")).drop_duplicates(["partition", "offset"])
    expected = {(int(r.partition), int(r.offset)): check(r.value, checks) for r in raw.itertuples()}
    names = [c[0] for c in checks]
    got = {(r.partition, r.offset): r for r in job(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for k, (errors, values) in expected.items():
        row = got[k]
        assert row.errors == errors, (k, row.errors, errors)
        for n in names:
            want = values.get(n)
            have = getattr(row, n)
            if isinstance(want, float):
                assert have == want or (math.isnan(want) and math.isnan(have)), (k, n, have, want)
            else:
                assert have == want, (k, n, have, want)
