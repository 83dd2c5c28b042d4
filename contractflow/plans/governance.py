"""Product governance: routing, registry-driven decoding, schema audit, service levels.

The registry is data.  Declared fields travel with each record as an array
column after the (broadcast-sized) registry join, and payloads are checked
against them with higher-order functions, so a new product needs a registry
row and no code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.functions import instants
from contractflow.functions import json as J
from contractflow.operators import contracts as C
from contractflow.operators.decode import BAD_TIMESTAMP, MALFORMED, MISSING, WRONG_TYPE, barrier
from contractflow.operators.quantiles import nearest_rank
from contractflow.plans.catalog import RECORD, Tables
from contractflow.session import scratch_dir
from contractflow.sources.registry import tag_products, with_sla_targets
from contractflow.sources.topics import RECORD_ID, distinct_records


def routed_records(t: Tables) -> DataFrame:
    recs = distinct_records(t.all_topics().select(*RECORD_ID), RECORD_ID)
    return tag_products(recs, t.registry()).select(
        *RECORD_ID, "product", "owner", "topic_out", F.col("product").isNotNull().alias("registered")
    )


def route_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every record tagged with its registered product; written partitioned by product.

    Records of unregistered topics (no exact, case-sensitive match) carry
    null product fields and land in their own partition.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or scratch_dir(spark, "routed")
    routed_records(t).write.partitionBy("product").parquet(out)
    return spark.read.parquet(out).select(
        *RECORD_ID, "product", "owner", "topic_out", "registered"
    )


def _declared_records(t: Tables) -> DataFrame:
    """Registered records with their payload map and declared fields (copies kept).

    Callers reduce each record to a narrow result before collapsing landing
    copies, so payload maps never cross a shuffle.
    """
    raw = t.all_topics().select(*RECORD_ID, "value")
    tagged = raw.join(
        t.registry().select(F.col("topic_in").alias("topic"), "product", "fields"), "topic", "inner"
    )
    parsed = J.with_parsed_object(tagged, "value", "_rec", (*RECORD_ID, "product", "fields"))
    return barrier(
        parsed.select(
            *RECORD_ID, "product", "fields", J.object_keys_and_values(F.col("_rec")).alias("_m")
        ),
        (*RECORD_ID, "product", "fields"),
    )


def _field_kinds(m: Column, fields: Column) -> Column:
    return F.transform(
        fields,
        lambda f: F.struct(
            f["name"].alias("name"),
            f["type"].alias("type"),
            f["required"].alias("required"),
            J.json_kind(F.element_at(m, f["name"])).alias("kind"),
            F.element_at(m, f["name"]).alias("v"),
        ),
    )


def _type_mismatch(k: Column) -> Column:
    wants_string = k["type"].isin("string", "date-time")
    return (k["kind"] != J.ABSENT) & (k["kind"] != J.NULL) & (
        (wants_string & (k["kind"] != J.STRING)) | ((k["type"] == "number") & (k["kind"] != J.NUMBER))
    )


def decode_registered_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode code of every registered record against its product's declared fields."""
    t = Tables(spark, tables_dir)
    recs = _declared_records(t).withColumn("_k", _field_kinds(F.col("_m"), F.col("fields")))
    missing = F.exists("_k", lambda k: (k["kind"] == J.ABSENT) & k["required"])
    wrong = F.exists("_k", lambda k: (k["kind"] == J.NULL) | _type_mismatch(k))
    bad_ts = F.exists(
        "_k",
        lambda k: (k["type"] == "date-time")
        & (k["kind"] == J.STRING)
        & instants.parse_instant(J.as_string(k["v"]), zone_required=True).isNull(),
    )
    code = (
        F.when(F.col("_m").isNull(), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING))
        .when(wrong, F.lit(WRONG_TYPE))
        .when(bad_ts, F.lit(BAD_TIMESTAMP))
    )
    return distinct_records(recs.select("product", *RECORD_ID, code.alias("code")), RECORD_ID)


def schema_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and field: payloads where a declared field is missing, null or mistyped,
    and top-level fields that are undeclared; malformed payloads once per product."""
    t = Tables(spark, tables_dir)
    recs = _declared_records(t).withColumn("_k", _field_kinds(F.col("_m"), F.col("fields")))
    declared = F.transform(
        "_k",
        lambda k: F.struct(
            k["name"].alias("field"),
            F.when((k["kind"] == J.ABSENT) & k["required"], F.lit("missing"))
            .when(k["kind"] == J.NULL, F.lit("null"))
            .when(_type_mismatch(k), F.lit("mistyped"))
            .alias("finding"),
        ),
    )
    names = F.transform("fields", lambda f: f["name"])
    undeclared = F.transform(
        F.array_except(F.map_keys("_m"), names),
        lambda n: F.struct(n.alias("field"), F.lit("undeclared").alias("finding")),
    )
    findings = F.when(
        F.col("_m").isNull(),
        F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("malformed").alias("finding"))),
    ).otherwise(F.filter(F.concat(declared, undeclared), lambda x: x["finding"].isNotNull()))
    per_record = distinct_records(recs.select(*RECORD_ID, "product", findings.alias("_findings")), RECORD_ID)
    exploded = per_record.select("product", F.explode("_findings").alias("_f"))
    return exploded.groupBy("product", F.col("_f.field").alias("field"), F.col("_f.finding").alias("finding")).agg(
        F.count(F.lit(1)).alias("records")
    )


def handled_records(t: Tables) -> DataFrame:
    """Records of registered topics seen by the consumer, with their first handling time.

    ``latency_ms`` is the earliest ``processed_at`` minus the record timestamp.
    """
    log = t.consumer_log().groupBy(*RECORD_ID).agg(F.min("processed_at").alias("processed_at"))
    recs = distinct_records(t.all_topics().select(*RECORD_ID, "timestamp"), RECORD_ID)
    reg = t.registry().select(F.col("topic_in").alias("topic"), "product")
    return (
        recs.join(log, list(RECORD_ID), "inner")
        .join(reg, "topic", "inner")
        .withColumn("latency_ms", instants.millis_between(F.col("processed_at"), F.col("timestamp")))
    )


def _sla_frame(t: Tables, p99: DataFrame, as_of) -> DataFrame:
    handled = handled_records(t)
    stats = handled.groupBy("product").agg(
        F.count(F.lit(1)).alias("handled"), F.max("timestamp").alias("_last_ts")
    )
    if as_of is None:
        as_of_col = t.consumer_log().agg(F.max("processed_at")).scalar()
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    reg = with_sla_targets(t.registry()).select("product", "p99_target_ms", "freshness_target_ms")
    out = (
        reg.join(stats, "product", "left")
        .join(p99, "product", "left")
        .withColumn("handled", F.coalesce(F.col("handled"), F.lit(0)).cast("bigint"))
        .withColumn("freshness_ms", instants.millis_between(as_of_col, F.col("_last_ts")))
    )
    return out.select(
        "product",
        "handled",
        F.col("p99_ms").cast("double").alias("p99_ms"),
        "p99_target_ms",
        "freshness_ms",
        "freshness_target_ms",
        (F.col("p99_ms") < F.col("p99_target_ms")).alias("meets_p99"),
        (F.col("freshness_ms") < F.col("freshness_target_ms")).alias("meets_freshness"),
    )


def sla_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each product's exact nearest-rank p99 latency and freshness against its declared targets."""
    t = Tables(spark, tables_dir)
    p99 = nearest_rank(handled_records(t), ["product"], "latency_ms", 0.99, "p99_ms")
    return _sla_frame(t, p99, as_of)


def sla_report_approx(spark: SparkSession, tables_dir: str, as_of=None, accuracy: int = 10_000) -> DataFrame:
    """The service-level report with p99 from ``percentile_approx`` (rank error 1/accuracy)."""
    t = Tables(spark, tables_dir)
    p99 = handled_records(t).groupBy("product").agg(
        F.percentile_approx("latency_ms", 0.99, accuracy).alias("p99_ms")
    )
    return _sla_frame(t, p99, as_of)


def sla_breach_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes (of first handling) in which a product's p99 latency reached its target."""
    t = Tables(spark, tables_dir)
    handled = handled_records(t).withColumn("minute", F.date_trunc("minute", "processed_at"))
    stats = handled.groupBy("product", "minute").agg(
        F.count(F.lit(1)).alias("handled"), F.max("latency_ms").alias("max_ms")
    )
    p99 = nearest_rank(handled, ["product", "minute"], "latency_ms", 0.99, "p99_ms")
    targets = with_sla_targets(t.registry()).select("product", "p99_target_ms")
    return (
        stats.join(p99, ["product", "minute"])
        .join(targets, "product")
        .select(
            "product",
            "minute",
            "handled",
            "p99_ms",
            "max_ms",
            (F.col("p99_ms") >= F.col("p99_target_ms")).alias("breach"),
        )
    )


def consumer_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and order-topic partition: handled, replayed, unhandled and
    unknown records, runs, last handled offset and the lag behind the topic."""
    t = Tables(spark, tables_dir)
    recs = distinct_records(t.order_topic().select(*RECORD, "timestamp"), RECORD)
    log = t.consumer_log().filter(F.col("topic") == "orders.input")
    per_coord = log.groupBy("group_id", *RECORD).agg(F.count(F.lit(1)).alias("_n"))
    matched = per_coord.join(recs, list(RECORD), "left")
    by_group = matched.groupBy("group_id", "partition").agg(
        F.count_if(F.col("timestamp").isNotNull()).alias("handled"),
        F.count_if(F.col("timestamp").isNotNull() & (F.col("_n") >= 2)).alias("replayed"),
        F.count_if(F.col("timestamp").isNull()).alias("unknown"),
        F.max(F.when(F.col("timestamp").isNotNull(), F.col("offset"))).alias("last_offset"),
    )
    runs = log.groupBy("group_id", "partition").agg(F.count_distinct("run_id").alias("runs"))
    parts = recs.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"), F.max("timestamp").alias("_max_ts")
    )
    # Every consumer group is reported for every partition of the topic; the
    # partition list is a scalar subquery sized by the topic's partition count.
    partition_ids = parts.agg(F.array_sort(F.collect_set("partition"))).scalar()
    grid = (
        log.select("group_id")
        .distinct()
        .select("group_id", F.explode(partition_ids).alias("partition"))
        .join(parts, "partition")
    )
    out = grid.join(by_group, ["group_id", "partition"], "left").join(runs, ["group_id", "partition"], "left")
    last_ts = recs.select("partition", F.col("offset").alias("last_offset"), F.col("timestamp").alias("_last_ts"))
    out = out.join(last_ts, ["partition", "last_offset"], "left")
    above = (
        recs.join(out.select("group_id", "partition", "last_offset"), "partition")
        .filter(F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset")))
        .groupBy("group_id", "partition")
        .agg(F.count(F.lit(1)).alias("lag_records"))
    )
    out = out.join(above, ["group_id", "partition"], "left")
    lag_ms = F.floor(instants.millis_between(F.col("_max_ts"), F.col("_last_ts"))).cast("bigint")
    return out.select(
        "group_id",
        "partition",
        "records",
        F.coalesce("handled", F.lit(0)).cast("bigint").alias("handled"),
        F.coalesce("replayed", F.lit(0)).cast("bigint").alias("replayed"),
        (F.col("records") - F.coalesce("handled", F.lit(0))).cast("bigint").alias("unhandled"),
        F.coalesce("unknown", F.lit(0)).cast("bigint").alias("unknown"),
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        "last_offset",
        F.coalesce("lag_records", F.lit(0)).cast("bigint").alias("lag_records"),
        lag_ms.alias("lag_ms"),
    )


def _profile_verdicts(t: Tables) -> DataFrame:
    """Per distinct order and customer record: the job-profile code and the boundary errors."""
    orders = t.order_topic()
    o_job = C.with_order_rule(C.decode_orders(orders)).select(
        *RECORD, F.coalesce("code", "rule").alias("job_code")
    )
    o_bnd = C.check_orders(orders).select(*RECORD, F.col("errors").alias("boundary_errors"))
    customers = t.customer_topic()
    c_job = C.with_customer_rule(C.decode_customers(customers)).select(
        *RECORD, F.coalesce("code", "rule").alias("job_code")
    )
    c_bnd = C.check_customers(customers).select(*RECORD, F.col("errors").alias("boundary_errors"))
    o = distinct_records(o_job, RECORD).join(distinct_records(o_bnd, RECORD), list(RECORD))
    c = distinct_records(c_job, RECORD).join(distinct_records(c_bnd, RECORD), list(RECORD))
    return o.withColumn("product", F.lit("orders")).unionByName(c.withColumn("product", F.lit("customers")))


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per product, rule profile and code, with their share of the product."""
    v = _profile_verdicts(Tables(spark, tables_dir))
    totals = v.groupBy("product").agg(F.count(F.lit(1)).alias("_n"))
    job = v.filter(F.col("job_code").isNotNull()).select(
        "product", F.lit("job").alias("profile"), F.col("job_code").alias("code")
    )
    boundary = v.select(
        "product", F.lit("boundary").alias("profile"), F.explode(F.array_distinct("boundary_errors")).alias("code")
    )
    counts = job.unionByName(boundary).groupBy("product", "profile", "code").agg(
        F.count(F.lit(1)).alias("records")
    )
    return counts.join(totals, "product").select(
        "product", "profile", "code", "records", (F.col("records") / F.col("_n")).alias("share")
    )


def profile_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that exactly one of the two rule profiles accepts, with both verdicts."""
    v = _profile_verdicts(Tables(spark, tables_dir))
    job_ok = F.col("job_code").isNull()
    bnd_ok = F.size("boundary_errors") == 0
    return v.filter(job_ok != bnd_ok).select("product", *RECORD, "job_code", "boundary_errors")


# DuckDB SQL (tables registered as views under their names) stating what each job returns.

ROUTED_RECORDS_SQL = """
WITH u AS (SELECT topic, "partition", "offset" FROM order_topic UNION
           SELECT topic, "partition", "offset" FROM customer_topic UNION
           SELECT topic, "partition", "offset" FROM other_topics)
SELECT u.topic, u."partition", u."offset", r.product, r.owner, r.topic_out, r.product IS NOT NULL AS registered
FROM u LEFT JOIN product_registry r ON u.topic = r.topic_in
"""

_HANDLED_SQL = """
u AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM
      (SELECT * FROM order_topic UNION ALL SELECT * FROM customer_topic UNION ALL SELECT * FROM other_topics)),
lg AS (SELECT topic, "partition", "offset", min(processed_at) AS processed_at FROM consumer_log GROUP BY ALL),
h AS (SELECT r.product, u.*, lg.processed_at,
             (epoch_us(lg.processed_at) - epoch_us(u."timestamp")) / 1000.0 AS latency_ms
      FROM u JOIN lg USING (topic, "partition", "offset") JOIN product_registry r ON u.topic = r.topic_in)
"""

SLA_REPORT_SQL = f"""
WITH {_HANDLED_SQL},
ranked AS (SELECT product, latency_ms, row_number() OVER (PARTITION BY product ORDER BY latency_ms) AS rn,
                  count(*) OVER (PARTITION BY product) AS n FROM h),
p AS (SELECT product, min(latency_ms) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99_ms FROM ranked GROUP BY product),
s AS (SELECT product, count(*) AS handled, max("timestamp") AS last_ts FROM h GROUP BY product),
clock AS (SELECT max(processed_at) AS as_of FROM consumer_log),
t AS (SELECT product,
        CAST(regexp_extract(sla, 'p99\\s*<\\s*([0-9.]+)\\s*(ms|s)', 1) AS DOUBLE)
          * CASE regexp_extract(sla, 'p99\\s*<\\s*([0-9.]+)\\s*(ms|s)', 2) WHEN 's' THEN 1000 ELSE 1 END AS p99_target_ms,
        CAST(regexp_extract(sla, 'freshness\\s*<\\s*([0-9.]+)\\s*(ms|s)', 1) AS DOUBLE)
          * CASE regexp_extract(sla, 'freshness\\s*<\\s*([0-9.]+)\\s*(ms|s)', 2) WHEN 's' THEN 1000 ELSE 1 END
          AS freshness_target_ms
      FROM product_registry)
SELECT t.product, coalesce(s.handled, 0) AS handled, p.p99_ms, t.p99_target_ms,
       (epoch_us(clock.as_of) - epoch_us(s.last_ts)) / 1000.0 AS freshness_ms, t.freshness_target_ms,
       p.p99_ms < t.p99_target_ms AS meets_p99,
       (epoch_us(clock.as_of) - epoch_us(s.last_ts)) / 1000.0 < t.freshness_target_ms AS meets_freshness
FROM t LEFT JOIN s USING (product) LEFT JOIN p USING (product), clock
"""

SLA_BREACH_MINUTES_SQL = f"""
WITH {_HANDLED_SQL},
m AS (SELECT product, date_trunc('minute', processed_at) AS minute, latency_ms FROM h),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product, minute ORDER BY latency_ms) AS rn,
                  count(*) OVER (PARTITION BY product, minute) AS n FROM m),
t AS (SELECT product,
        CAST(regexp_extract(sla, 'p99\\s*<\\s*([0-9.]+)\\s*(ms|s)', 1) AS DOUBLE)
          * CASE regexp_extract(sla, 'p99\\s*<\\s*([0-9.]+)\\s*(ms|s)', 2) WHEN 's' THEN 1000 ELSE 1 END AS target
      FROM product_registry)
SELECT product, minute, count(*) AS handled,
       min(latency_ms) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99_ms, max(latency_ms) AS max_ms,
       min(latency_ms) FILTER (WHERE rn >= ceil(0.99 * n)) >= any_value(t.target) AS breach
FROM ranked JOIN t USING (product) GROUP BY product, minute
"""

CONSUMER_PROGRESS_SQL = """
WITH rec AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM order_topic),
lg AS (SELECT group_id, "partition", "offset", count(*) AS n FROM consumer_log
       WHERE topic = 'orders.input' GROUP BY ALL),
parts AS (SELECT "partition", count(*) AS records, max("timestamp") AS max_ts FROM rec GROUP BY ALL),
grid AS (SELECT g.group_id, p.* FROM (SELECT DISTINCT group_id FROM consumer_log) g CROSS JOIN parts p),
hd AS (SELECT lg.group_id, lg."partition", count(rec."offset") AS handled,
              count(rec."offset") FILTER (WHERE lg.n >= 2) AS replayed,
              count(*) FILTER (WHERE rec."offset" IS NULL) AS unknown,
              max(rec."offset") AS last_offset
       FROM lg LEFT JOIN rec USING ("partition", "offset") GROUP BY ALL),
runs AS (SELECT group_id, "partition", count(DISTINCT run_id) AS runs FROM consumer_log
         WHERE topic = 'orders.input' GROUP BY ALL)
SELECT grid.group_id, grid."partition", grid.records, coalesce(hd.handled, 0) AS handled,
       coalesce(hd.replayed, 0) AS replayed, grid.records - coalesce(hd.handled, 0) AS unhandled,
       coalesce(hd.unknown, 0) AS unknown, coalesce(runs.runs, 0) AS runs, hd.last_offset,
       (SELECT count(*) FROM rec WHERE rec."partition" = grid."partition"
          AND (hd.last_offset IS NULL OR rec."offset" > hd.last_offset)) AS lag_records,
       CAST(floor((epoch_us(grid.max_ts) - epoch_us(lr."timestamp")) / 1000.0) AS BIGINT) AS lag_ms
FROM grid LEFT JOIN hd USING (group_id, "partition") LEFT JOIN runs USING (group_id, "partition")
LEFT JOIN rec lr ON lr."partition" = grid."partition" AND lr."offset" = hd.last_offset
"""


def rejection_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job-profile rejections per product, UTC day of record time and code, with the day's share.

    A producer release that starts breaking the contract shows as a jump in
    one code's daily share.
    """
    t = Tables(spark, tables_dir)
    keep = (*RECORD, "timestamp")
    orders = C.with_order_rule(C.decode_orders(t.order_topic(), keep)).select(
        *keep, F.coalesce("code", "rule").alias("code")
    )
    customers = C.with_customer_rule(C.decode_customers(t.customer_topic(), keep)).select(
        *keep, F.coalesce("code", "rule").alias("code")
    )
    v = distinct_records(orders, RECORD).withColumn("product", F.lit("orders")).unionByName(
        distinct_records(customers, RECORD).withColumn("product", F.lit("customers"))
    )
    daily = v.withColumn("day", F.to_date("timestamp"))
    totals = daily.groupBy("product", "day").agg(F.count(F.lit(1)).alias("_n"))
    counts = daily.filter(F.col("code").isNotNull()).groupBy("product", "day", "code").agg(
        F.count(F.lit(1)).alias("records")
    )
    return counts.join(totals, ["product", "day"]).select(
        "product", "day", "code", "records", (F.col("records") / F.col("_n")).alias("share")
    )
