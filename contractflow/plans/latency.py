"""Latency summaries: one small sketch per product and minute, and percentiles of any span from them.

A summary holds the exact count and maximum of a minute's latencies and a KLL quantile
sketch, whose size has a fixed limit. Sketches merge, so the p99 of an hour, a day or any
other span of whole minutes needs the summaries alone and never the records again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.plans.catalog import Tables
from contractflow.plans.governance import handled_records
from contractflow.session import scratch_dir
from contractflow.sources.registry import with_sla_targets

#: Size parameter of the sketches. The rank error of a quantile is about 0.2% at this size,
#: and a sketch holds a few times this many numbers at most.
SKETCH_SIZE = 2048


def minute_summaries(handled: DataFrame) -> DataFrame:
    """``(product, minute, handled, max_ms, sketch)`` of records with ``processed_at`` and ``latency_ms``."""
    latency = F.col("latency_ms").cast("double")
    return handled.groupBy("product", F.date_trunc("minute", "processed_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("handled"),
        F.max(latency).alias("max_ms"),
        F.kll_sketch_agg_double(latency, F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def merged_summaries(summaries: DataFrame, *by: str | Column) -> DataFrame:
    """Summaries combined per ``by``: ``first_minute, handled, max_ms, p99_ms``."""
    return (
        summaries.groupBy(*by)
        .agg(
            F.min("minute").alias("first_minute"),
            F.sum("handled").alias("handled"),
            F.max("max_ms").alias("max_ms"),
            F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("_sketch"),
        )
        .withColumn("p99_ms", F.kll_sketch_get_quantile_double("_sketch", F.lit(0.99)))
        .drop("_sketch")
    )


def latency_between(summaries: DataFrame, start: str, end: str) -> DataFrame:
    """Per product, the latencies of the whole minutes from ``start`` up to, not including, ``end``."""
    span = (F.col("minute") >= F.lit(start).cast("timestamp")) & (F.col("minute") < F.lit(end).cast("timestamp"))
    return merged_summaries(summaries.where(span), "product")


def latency_rollup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the minute summaries, then report each product's latency per hour, day and whole period from them.

    Sketches are merged before and after the shuffle, so a task sends one per period.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or scratch_dir(spark, "latency-minutes")
    minute_summaries(handled_records(t)).write.parquet(out)
    stored = spark.read.parquet(out)
    starts = [F.struct(F.lit(grain).alias("grain"), F.date_trunc(grain, "minute").alias("_start")) for grain in ("hour", "day")]
    whole = F.struct(F.lit("all").alias("grain"), F.lit(None).cast("timestamp").alias("_start"))
    periods = stored.select("*", F.inline(F.array(*starts, whole)))
    targets = with_sla_targets(t.registry()).select("product", "p99_target_ms")
    return (
        merged_summaries(periods, "product", "grain", "_start")
        .join(targets, "product", "left")
        .select(
            "product",
            "grain",
            F.coalesce("_start", "first_minute").alias("period_start"),
            "handled",
            "p99_ms",
            "max_ms",
            (F.col("p99_ms") < F.col("p99_target_ms")).alias("meets_p99"),
        )
    )
