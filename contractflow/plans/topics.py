"""Landing-level reports over the three topic tables: copies, keys, sizes, partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contractflow.functions import instants
from contractflow.operators import contracts as C
from contractflow.operators.quantiles import nearest_rank
from contractflow.operators.sketches import misra_gries
from contractflow.plans.catalog import RECORD, Tables
from contractflow.session import scratch_dir
from contractflow.sources.registry import sla_target_ms
from contractflow.sources.topics import RECORD_ID, distinct_records, records_with_copies

# Offsets per bucket when scanning a partition in offset order.
OFFSET_BUCKET = 1 << 20


def dedupe_topic_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per broker record with its number of landed copies, written by topic."""
    t = Tables(spark, tables_dir)
    out = out_dir or scratch_dir(spark, "deduped-records")
    records_with_copies(t.all_topics()).drop("timestampType").write.partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select("topic", "partition", "offset", "key", "value", "timestamp", "copies")


def _record_keys(t: Tables) -> DataFrame:
    return distinct_records(t.all_topics().select(*RECORD_ID, "key"), RECORD_ID)


def hot_keys(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` most frequent non-null keys per topic, with their share of its records.

    The rank filter is planned as a window group limit, so each task keeps
    only its local top keys per topic before the final ranking.
    """
    recs = _record_keys(Tables(spark, tables_dir))
    totals = recs.groupBy("topic").agg(F.count(F.lit(1)).alias("_n"))
    per_key = recs.filter(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc())
    ranked = per_key.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.join(totals, "topic").select(
        "topic", "rank", "key", "records", (F.col("records") / F.col("_n")).alias("share")
    )


def heavy_hitter_keys_approx(
    spark: SparkSession, tables_dir: str, share: float = 0.01, counters: int = 10_000
) -> DataFrame:
    """Keys holding at least ``share`` of their topic's records, from Misra-Gries summaries.

    The sketch counts 64-bit key hashes, so task-side work is numeric and
    vectorised; the few surviving hashes are mapped back to their key bytes
    by a join with the (small) candidate set.  With ``counters`` k the
    estimate is below the true count by at most N/(k+1); keys are reported
    when the estimate reaches ``share*N - N/(k+1)`` so none above ``share``
    is missed.
    """
    recs = _record_keys(Tables(spark, tables_dir)).withColumn(
        "_h", F.when(F.col("key").isNotNull(), F.xxhash64("key"))
    )
    totals = recs.groupBy("topic").agg(F.count(F.lit(1)).alias("_n"))
    est = misra_gries(recs, "topic", "_h", counters)
    slack = F.col("_n") / F.lit(counters + 1)
    hitters = est.join(totals, "topic").filter(F.col("est") >= F.lit(share) * F.col("_n") - slack)
    keys = recs.filter(F.col("_h").isNotNull()).join(hitters.select("topic", "_h"), ["topic", "_h"], "left_semi")
    keys = keys.select("topic", "_h", "key").dropDuplicates(["topic", "_h", "key"])
    return hitters.join(keys, ["topic", "_h"]).select("topic", "key", F.col("est").alias("est_records"))


def payload_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: records, null payloads, nearest-rank p50/p99 and max size, values over 10 KB."""
    t = Tables(spark, tables_dir)
    recs = distinct_records(t.all_topics().select(*RECORD_ID, F.octet_length("value").alias("size")), RECORD_ID)
    base = recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("size").isNull()).alias("null_values"),
        F.max("size").cast("bigint").alias("max_bytes"),
        F.count_if(F.col("size") > 10240).alias("over_10kb"),
    )
    p50 = nearest_rank(recs, ["topic"], "size", 0.5, "p50_bytes", bin_width=1024)
    p99 = nearest_rank(recs, ["topic"], "size", 0.99, "p99_bytes", bin_width=1024)
    return (
        base.join(p50, "topic", "left")
        .join(p99, "topic", "left")
        .select(
            "topic",
            "records",
            "null_values",
            F.col("p50_bytes").cast("bigint").alias("p50_bytes"),
            F.col("p99_bytes").cast("bigint").alias("p99_bytes"),
            "max_bytes",
            "over_10kb",
        )
    )


def topic_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, landing repeats, offset range and gaps, time range,
    out-of-order producer timestamps, null keys and values.

    "Out of order" compares each record with the one at the next lower offset.
    The scan runs per ``(topic, partition, offset bucket)``; the record before
    a bucket's first one comes from a per-bucket summary, so a hot partition
    is spread over many tasks.
    """
    t = Tables(spark, tables_dir)
    # Only null flags cross the shuffle, not key and payload bytes.
    flags = t.all_topics().select(
        *RECORD_ID, "timestamp", F.col("key").isNull().alias("_null_key"), F.col("value").isNull().alias("_null_value")
    )
    copies = flags.groupBy(*RECORD_ID).agg(
        F.any_value("timestamp").alias("timestamp"),
        F.any_value("_null_key").alias("_null_key"),
        F.any_value("_null_value").alias("_null_value"),
        F.count(F.lit(1)).alias("copies"),
    )
    recs = copies.withColumn("_ob", F.floor(F.col("offset") / F.lit(OFFSET_BUCKET)))
    tp = ["topic", "partition"]
    summary = recs.groupBy(*tp, "_ob").agg(F.max_by("timestamp", "offset").alias("_last_ts"))
    summary = summary.withColumn(
        "_carry_ts", F.lag("_last_ts").over(Window.partitionBy(*tp).orderBy("_ob"))
    ).select(*tp, "_ob", "_carry_ts")
    w = Window.partitionBy(*tp, "_ob").orderBy("offset")
    scanned = recs.withColumn("_prev_ts", F.lag("timestamp").over(w)).join(summary, [*tp, "_ob"], "left")
    prev_ts = F.coalesce(F.col("_prev_ts"), F.col("_carry_ts"))
    return scanned.groupBy(*tp).agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).alias("landing_repeats"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("gaps"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("timestamp") < prev_ts).alias("out_of_order"),
        F.count_if("_null_key").alias("null_keys"),
        F.count_if("_null_value").alias("null_values"),
    )


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads sent in two or more records of a topic (producer retries).

    A first pass groups 64-bit payload hashes, so only candidate payloads
    move their bytes through the exact grouping on the value itself.
    """
    t = Tables(spark, tables_dir)
    recs = t.all_topics().filter(F.col("value").isNotNull()).withColumn("_h", F.xxhash64("value"))
    coords = distinct_records(recs.select(*RECORD_ID, "_h"), RECORD_ID)
    candidates = coords.groupBy("topic", "_h").agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") >= 2)
    cand_recs = recs.join(candidates.select("topic", "_h"), ["topic", "_h"], "left_semi")
    exact = distinct_records(cand_recs.select(*RECORD_ID, "value", "timestamp"), RECORD_ID)
    first = F.struct("timestamp", "partition", "offset")
    return (
        exact.groupBy("topic", "value")
        .agg(F.count(F.lit(1)).alias("records"), F.min_by(F.struct("partition", "offset"), first).alias("_f"))
        .filter(F.col("records") >= 2)
        .select(
            "topic",
            "value",
            "records",
            F.col("_f.partition").alias("first_partition"),
            F.col("_f.offset").alias("first_offset"),
        )
    )


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded order records whose key is null or is not the payload's customerId."""
    t = Tables(spark, tables_dir)
    decoded = C.decode_orders(t.order_topic(), keep=(*RECORD, "key")).filter(F.col("code").isNull())
    recs = distinct_records(decoded.select(*RECORD, "key", "customerId"), RECORD)
    key_text = F.col("key").cast("string")
    return recs.filter(F.col("key").isNull() | (key_text != F.col("customerId"))).select(
        *RECORD, key_text.alias("key_text"), "customerId"
    )


def late_order_records(spark: SparkSession, tables_dir: str, threshold_ms: float | None = None) -> DataFrame:
    """Decoded order records that reached the topic more than the freshness target after creation."""
    t = Tables(spark, tables_dir)
    if threshold_ms is None:
        threshold = (
            t.registry().filter(F.col("product") == "orders").select(sla_target_ms(F.col("sla"), "freshness")).scalar()
        )
    else:
        threshold = F.lit(float(threshold_ms))
    decoded = C.decode_orders(t.order_topic(), keep=(*RECORD, "timestamp")).filter(F.col("code").isNull())
    recs = distinct_records(decoded.select(*RECORD, "orderId", "createdAt", "timestamp"), RECORD)
    late = instants.millis_between(F.col("timestamp"), F.col("createdAt"))
    return recs.withColumn("lateness_ms", late).filter(F.col("lateness_ms") > threshold)


# DuckDB SQL (tables registered as views under their names) that
# states what each report returns; tests compare the Spark jobs with it.

_ALL_TOPICS_SQL = """
    SELECT * FROM order_topic UNION ALL SELECT * FROM customer_topic UNION ALL SELECT * FROM other_topics
"""

DEDUPED_RECORDS_SQL = f"""
WITH u AS ({_ALL_TOPICS_SQL})
SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
       any_value("timestamp") AS "timestamp", count(*) AS copies
FROM u GROUP BY topic, "partition", "offset"
"""

HOT_KEYS_SQL = f"""
WITH u AS ({_ALL_TOPICS_SQL}),
r AS (SELECT DISTINCT topic, "partition", "offset", key FROM u),
n AS (SELECT topic, count(*) AS n FROM r GROUP BY topic),
k AS (SELECT topic, key, count(*) AS records FROM r WHERE key IS NOT NULL GROUP BY topic, key),
ranked AS (SELECT topic, key, records,
                  row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM k)
SELECT ranked.topic, CAST(rank AS INTEGER) AS rank, key, records, records / n.n AS share
FROM ranked JOIN n USING (topic) WHERE rank <= 10
"""

PAYLOAD_SIZES_SQL = f"""
WITH u AS ({_ALL_TOPICS_SQL}),
r AS (SELECT DISTINCT topic, "partition", "offset", octet_length(value) AS size FROM u),
ranked AS (SELECT topic, size, row_number() OVER (PARTITION BY topic ORDER BY size) AS rn,
                  count(*) OVER (PARTITION BY topic) AS n FROM r WHERE size IS NOT NULL),
p AS (SELECT topic, min(CASE WHEN rn >= ceil(0.5 * n) THEN size END) AS p50_bytes,
             min(CASE WHEN rn >= ceil(0.99 * n) THEN size END) AS p99_bytes FROM ranked GROUP BY topic)
SELECT topic, count(*) AS records, count(*) FILTER (WHERE size IS NULL) AS null_values,
       any_value(p.p50_bytes) AS p50_bytes, any_value(p.p99_bytes) AS p99_bytes, max(size) AS max_bytes,
       count(*) FILTER (WHERE size > 10240) AS over_10kb
FROM r LEFT JOIN p USING (topic) GROUP BY topic
"""

PARTITION_STATS_SQL = f"""
WITH u AS ({_ALL_TOPICS_SQL}),
c AS (SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
             any_value("timestamp") AS ts, count(*) AS copies FROM u GROUP BY ALL),
l AS (SELECT *, lag(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_ts FROM c)
SELECT topic, "partition", count(*) AS records, sum(copies) - count(*) AS landing_repeats,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE ts < prev_ts) AS out_of_order,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM l GROUP BY topic, "partition"
"""

REPEATED_PAYLOADS_SQL = f"""
WITH u AS ({_ALL_TOPICS_SQL}),
r AS (SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM u WHERE value IS NOT NULL)
SELECT topic, value, count(*) AS records,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset
FROM r GROUP BY topic, value HAVING count(*) >= 2
"""
