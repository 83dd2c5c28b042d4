"""The Spark decoders against a plain-Python strict decoder, record by record."""

import datetime as dt
import json
import math
import os
import re

import pandas as pd
import pytest

from contractflow.operators import contracts
from contractflow.plans import decoding
from contractflow.products import CUSTOMER_FIELDS, ORDER_FIELDS
from conftest import DATA_ROOT

SHAPE = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})$")


class Reject(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Reject("repeated field")
    return dict(pairs)


def _reject_constant(name):
    raise Reject(name)


def instant(text):
    m = SHAPE.match(text)
    if not m:
        return None
    base, frac, zone = m.groups()
    frac = (frac or "")[:6].ljust(6, "0")
    zone = "+00:00" if zone == "Z" else zone
    try:
        return dt.datetime.fromisoformat(f"{base}.{frac}{zone}")
    except ValueError:
        return None


def decode(value, fields):
    if value is None:
        return "malformed_json"
    try:
        obj = json.loads(bytes(value).decode("utf-8"), object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except (ValueError, UnicodeDecodeError):
        return "malformed_json"
    if not isinstance(obj, dict):
        return "malformed_json"
    if any(f.name not in obj for f in fields):
        return "missing_field"
    for f in fields:
        v = obj[f.name]
        if v is None:
            return "wrong_type"
        if f.type == "number" and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return "wrong_type"
        if f.type != "number" and not isinstance(v, str):
            return "wrong_type"
    for f in fields:
        if f.type == "date-time" and instant(obj[f.name]) is None:
            return "bad_timestamp"
    return None


def _folders():
    return [os.path.join(DATA_ROOT, "sf0.01"), os.path.join(DATA_ROOT, "odd")]


@pytest.mark.parametrize("folder", _folders(), ids=["sf0.01", "odd"])
@pytest.mark.parametrize("table,fields,job", [
    ("order_topic", ORDER_FIELDS, decoding.decode_orders),
    ("customer_topic", CUSTOMER_FIELDS, decoding.decode_customers),
], ids=["orders", "customers"])
def test_codes_match_plain_decoder(spark, folder, table, fields, job):
    raw = pd.read_parquet(os.path.join(folder, f"{table}.parquet")).drop_duplicates(["partition", "offset"])
    expected = {(int(r.partition), int(r.offset)): decode(r.value, fields) for r in raw.itertuples()}
    got = {(r.partition, r.offset): r.code for r in job(spark, folder).select("partition", "offset", "code").collect()}
    assert got.keys() == expected.keys()
    diff = {k: (got[k], expected[k]) for k in got if got[k] != expected[k]}
    assert not diff, list(diff.items())[:10]


def test_decoded_amounts_and_instants_match(spark):
    folder = os.path.join(DATA_ROOT, "sf0.01")
    raw = pd.read_parquet(os.path.join(folder, "order_topic.parquet")).drop_duplicates(["partition", "offset"])
    got = {(r.partition, r.offset): r for r in decoding.decode_orders(spark, folder).filter("code is null").collect()}
    checked = 0
    for r in raw.itertuples():
        k = (int(r.partition), int(r.offset))
        if k not in got:
            continue
        obj = json.loads(bytes(r.value).decode())
        row = got[k]
        assert row.amount == float(obj["amount"]) or (math.isinf(row.amount) and math.isinf(float(obj["amount"])))
        want = instant(obj["createdAt"]).astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert row.createdAt == want, (k, obj["createdAt"], row.createdAt)
        assert row.orderId == obj["orderId"] and row.currency == obj["currency"]
        checked += 1
    assert checked > 1000


def test_generated_code_is_small_enough_to_be_compiled(spark, capsys):
    """The JVM interprets methods of more than 8000 bytes for ever, which makes decoding slow."""
    records = spark.read.parquet(os.path.join(DATA_ROOT, "sf0.001", "order_topic.parquet"))
    for decoded in (contracts.decode_orders(records), contracts.decode_customers(records)):
        decoded.explain("codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < 8000
