"""Physical-plan properties: the batch jobs stay in the JVM and parse each payload once."""

from contractflow.operators import contracts as C
from contractflow.operators import enrich as E
from contractflow.plans import decoding
from conftest import tables
from helpers import record, records_df

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_enrichment_plan_has_no_python(spark):
    orders = C.good_orders(records_df(spark, [record({"orderId": "o", "customerId": "c", "amount": 1.0, "currency": "USD",
                                                      "status": "PAID", "createdAt": "2026-03-01T00:00:00Z"})]),
                           keep=("partition", "offset", "timestamp"))
    customers = C.decoded_customers(records_df(spark, [record({"customerId": "c", "name": "n", "email": "e@x.io", "tier": "GOLD",
                                                               "createdAt": "2026-03-01T00:00:00Z"}, topic="customers.input")]),
                                    keep=("partition", "offset", "timestamp"))
    plan = _physical(E.enriched_rows(E.arrival_join(orders, customers)))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_decode_job_parses_each_payload_once(spark):
    plan = _physical(decoding.validate_orders(spark, tables("0.01")).filter("valid"))
    assert plan.count("parseJson") <= 2 and "Filter" not in [ln for ln in plan.splitlines() if "parseJson" in ln][0]
    assert not any(node in plan for node in PYTHON_NODES)
