"""Jobs that need no payload decoding, against DuckDB formulations of the same result."""

import pytest

from contractflow.plans import audits, governance, topics
from helpers import assert_same, duck
from conftest import tables

CASES = [
    ("dedupe", topics.dedupe_topic_records, topics.DEDUPED_RECORDS_SQL, ["topic", "partition", "offset"]),
    ("hot_keys", topics.hot_keys, topics.HOT_KEYS_SQL, ["topic", "rank"]),
    ("sizes", topics.payload_size_report, topics.PAYLOAD_SIZES_SQL, ["topic"]),
    ("partitions", topics.topic_partition_stats, topics.PARTITION_STATS_SQL, ["topic", "partition"]),
    ("repeats", topics.repeated_payloads, topics.REPEATED_PAYLOADS_SQL, ["topic", "first_partition", "first_offset"]),
    ("routing", governance.route_products, governance.ROUTED_RECORDS_SQL, ["topic", "partition", "offset"]),
    ("sla", governance.sla_report, governance.SLA_REPORT_SQL, ["product"]),
    ("breaches", governance.sla_breach_minutes, governance.SLA_BREACH_MINUTES_SQL, ["product", "minute"]),
    ("restarts", audits.restart_audit, audits.RESTART_AUDIT_SQL, ["group_id", "run_id"]),
    ("progress", governance.consumer_progress, governance.CONSUMER_PROGRESS_SQL, ["group_id", "partition"]),
]


@pytest.mark.parametrize("sf", ["0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, sf, name, job, sql, keys):
    folder = tables(sf) if sf != "odd" else tables("0.01").replace("sf0.01", "odd")
    actual = job(spark, folder).toPandas()
    expected = duck(folder).execute(sql).df()
    for c in expected.columns:
        if expected[c].dtype == "int64" and actual[c].dtype == "int32":
            actual[c] = actual[c].astype("int64")
    assert_same(actual, expected.astype({c: actual[c].dtype for c in expected.columns if str(actual[c].dtype).startswith("int")}), keys)
