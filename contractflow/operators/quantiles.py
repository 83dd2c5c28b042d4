"""Exact nearest-rank percentiles without holding a whole group in one task.

The nearest-rank ``q`` percentile of ``n`` values is the smallest value with
at least ``ceil(q * n)`` values at or below it.  Sorting each group in one
task (a window, or ``percentile_disc`` with its per-value map) is unbounded
when a group is large.  Instead:

1. count values per ``(group, bin)`` with fixed-width bins (partial
   aggregation; the bin table is bounded by value range / width);
2. a running count over bins finds the bin holding the target rank;
3. only the values in that bin are counted exactly, and a running count over
   those distinct values gives the answer.

Steps 2 and 3 sort bounded tables: bins per group, and distinct values in
one bin (values here have microsecond resolution, so a 1000 ms bin holds at
most a million distinct values).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    q: float,
    out_col: str = "p",
    bin_width: float = 1000.0,
) -> DataFrame:
    """One row per group: ``group_cols`` and the nearest-rank ``q`` percentile.

    Null values are ignored; groups with only nulls are absent.
    """
    g = list(group_cols)
    vals = df.select(*g, F.col(value_col).alias("_v")).filter(F.col("_v").isNotNull())
    vals = vals.withColumn("_bin", F.floor(F.col("_v") / F.lit(bin_width)))
    bins = vals.groupBy(*g, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    totals = bins.groupBy(*g).agg(F.sum("_c").alias("_n"))
    ranked_bins = (
        bins.join(totals, g)
        .withColumn("_target", F.ceil(F.lit(q) * F.col("_n")).cast("long"))
        .withColumn(
            "_cum",
            F.sum("_c").over(Window.partitionBy(*g).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter((F.col("_cum") >= F.col("_target")) & (F.col("_cum") - F.col("_c") < F.col("_target")))
        .select(*g, "_bin", (F.col("_target") - (F.col("_cum") - F.col("_c"))).alias("_rank_in_bin"))
    )
    in_bin = vals.join(ranked_bins, [*g, "_bin"], "inner")
    counted = in_bin.groupBy(*g, "_v", "_rank_in_bin").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*g).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    return (
        counted.withColumn("_cum", F.sum("_c").over(w))
        .filter((F.col("_cum") >= F.col("_rank_in_bin")) & (F.col("_cum") - F.col("_c") < F.col("_rank_in_bin")))
        .select(*g, F.col("_v").alias(out_col))
    )
