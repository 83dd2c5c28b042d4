"""Audits of the enrichment job itself: its restarts and the size of its state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contractflow.functions.instants import millis_between
from contractflow.operators.sequence import with_running
from contractflow.plans.catalog import RECORD, Tables
from contractflow.sources.topics import RECORD_ID

#: The job writes a checkpoint this often; a restart replays no more than that.
CHECKPOINT_SECONDS = 5
_MINUTE_US = 60_000_000


def consumer_runs(log: DataFrame) -> DataFrame:
    """Each run of a consumer group but the first: when it started, and when all earlier ones had stopped."""
    runs = log.groupBy("group_id", "run_id").agg(F.min("processed_at").alias("started_at"), F.max("processed_at").alias("_last"))
    order = Window.partitionBy("group_id").orderBy("started_at", "run_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    return runs.select("group_id", "run_id", F.row_number().over(order).alias("run"), F.max("_last").over(earlier).alias("stopped_at"), "started_at")


def waiting_records(runs: DataFrame, records: DataFrame) -> DataFrame:
    """``(group_id, run_id, waiting)``: records with a time between the stop and the start of a run.

    Whole minutes are answered from counts per minute. Only records in the first and last
    minute of a pause are compared with its ends.
    """
    minute = F.floor(F.unix_micros("timestamp") / _MINUTE_US)
    records = records.select(*RECORD, "timestamp").dropDuplicates(list(RECORD)).withColumn("minute", minute)
    first, last = (F.floor(F.unix_micros(c) / _MINUTE_US) for c in ("stopped_at", "started_at"))
    pauses = runs.where("started_at > stopped_at").select(
        "*", first.alias("first"), last.alias("last"), F.explode(F.sequence(first, last)).alias("minute")
    )
    whole = (F.col("minute") > F.col("first")) & (F.col("minute") < F.col("last"))
    counts = records.groupBy("minute").agg(F.count(F.lit(1)).alias("n"))
    inside = pauses.where(whole).join(counts, "minute").select("group_id", "run_id", "n")
    edges = (
        pauses.where(~whole)
        .join(records, "minute")
        .where((F.col("timestamp") > F.col("stopped_at")) & (F.col("timestamp") < F.col("started_at")))
        .select("group_id", "run_id", F.lit(1).cast("long").alias("n"))
    )
    return inside.unionByName(edges).groupBy("group_id", "run_id").agg(F.sum("n").alias("waiting"))


def replayed_records(runs: DataFrame, log: DataFrame) -> DataFrame:
    """``(group_id, run_id, replayed, replayed_from)``: records that an earlier run had handled too."""
    handled = (
        log.groupBy("group_id", *RECORD_ID, "run_id")
        .agg(F.max("processed_at").alias("at"))
        .join(runs.select("group_id", "run_id", "run"), ["group_id", "run_id"])
    )
    earlier = Window.partitionBy("group_id", *RECORD_ID).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = handled.select("group_id", "run_id", F.max("at").over(earlier).alias("before")).where("before IS NOT NULL")
    return before.groupBy("group_id", "run_id").agg(F.count(F.lit(1)).alias("replayed"), F.min("before").alias("replayed_from"))


def restart_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every restart of the consumer: downtime, records left waiting, and how far back it replayed."""
    t = Tables(spark, tables_dir)
    log = t.consumer_log()
    runs = consumer_runs(log)
    restarts = runs.where("run > 1")
    key = ["group_id", "run_id"]
    joined = restarts.join(waiting_records(restarts, t.order_topic()), key, "left").join(replayed_records(runs, log), key, "left")
    back = millis_between(F.col("stopped_at"), F.col("replayed_from"))
    return joined.select(
        *key,
        "stopped_at",
        "started_at",
        millis_between(F.col("started_at"), F.col("stopped_at")).alias("down_ms"),
        F.coalesce("waiting", F.lit(0)).alias("waiting"),
        F.coalesce("replayed", F.lit(0)).alias("replayed"),
        back.alias("replay_ms"),
        F.coalesce(back <= CHECKPOINT_SECONDS * 1000, F.lit(True)).alias("within_checkpoint"),
    )


#: ``restart_audit``, formulated with range joins.
RESTART_AUDIT_SQL = """
WITH runs AS (SELECT group_id, run_id, min(processed_at) AS started_at, max(processed_at) AS last_at FROM consumer_log GROUP BY ALL),
ordered AS (SELECT group_id, run_id, started_at, row_number() OVER w AS run,
                   max(last_at) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stopped_at
            FROM runs WINDOW w AS (PARTITION BY group_id ORDER BY started_at, run_id)),
rec AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM order_topic),
handled AS (SELECT l.group_id, l.topic, l."partition", l."offset", l.run_id, o.run, max(l.processed_at) AS at
            FROM consumer_log l JOIN ordered o USING (group_id, run_id) GROUP BY ALL),
again AS (SELECT a.group_id, a.run_id, a.topic, a."partition", a."offset", max(b.at) AS before
          FROM handled a JOIN handled b USING (group_id, topic, "partition", "offset") WHERE b.run < a.run GROUP BY ALL),
replays AS (SELECT group_id, run_id, count(*) AS replayed, min(before) AS since FROM again GROUP BY ALL)
SELECT o.group_id, o.run_id, o.stopped_at, o.started_at,
       (epoch_us(o.started_at) - epoch_us(o.stopped_at)) / 1000.0 AS down_ms,
       (SELECT count(*) FROM rec WHERE rec."timestamp" > o.stopped_at AND rec."timestamp" < o.started_at) AS waiting,
       coalesce(r.replayed, 0) AS replayed,
       (epoch_us(o.stopped_at) - epoch_us(r.since)) / 1000.0 AS replay_ms,
       coalesce((epoch_us(o.stopped_at) - epoch_us(r.since)) / 1000.0 <= 5000, true) AS within_checkpoint
FROM ordered o LEFT JOIN replays r USING (group_id, run_id) WHERE o.run > 1
"""


def state_sizes(versions: DataFrame, seconds: int = CHECKPOINT_SECONDS) -> DataFrame:
    """Customer keys that the enrichment state holds after each micro-batch of ``seconds``.

    ``versions`` holds ``customerId, partition, offset, timestamp`` of the decoded customer
    records; landing copies count once. The running total is taken per day and carried on.
    """
    start = F.timestamp_seconds(F.floor(F.unix_micros("timestamp") / (seconds * 1_000_000)) * seconds)
    versions = versions.dropDuplicates(["partition", "offset"]).withColumn("batch_start", start)
    updates = versions.groupBy("batch_start").agg(F.count(F.lit(1)).alias("updates"))
    first = versions.groupBy("customerId").agg(F.min("batch_start").alias("batch_start"))
    fresh = first.groupBy("batch_start").agg(F.count(F.lit(1)).alias("new_keys"))
    sizes = updates.join(fresh, "batch_start", "left").fillna(0, ["new_keys"])
    return with_running(
        sizes, how="sum", value="new_keys", name="keys", order="batch_start", bucket=F.to_date("batch_start")
    )
