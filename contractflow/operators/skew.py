"""Joining many rows to a lookup table when a few keys hold most of the rows.

A shuffle join sends every row of a key to one task. Here a frequent ("hot") key is
split into lanes: each of its rows goes to one lane, chosen by a hash of the row's own
coordinates, and its lookup row is copied to all lanes. Other keys keep one lane, so only
the few hot lookup rows are copied. Which keys are hot changes the plan's balance and
never its result, so a sample is enough to find them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with at least this share of the sampled rows are hot; at most 1 / HOT_SHARE keys can be.
HOT_SHARE = 0.005
#: Share of the rows that is sampled to find hot keys.
SAMPLED = 0.05
#: Lanes that share a hot key's rows.
LANES = 64


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE, sampled: float = SAMPLED) -> list:
    """Keys that hold at least ``share`` of a sample of ``df``, null left out.

    Counts are combined before the shuffle. The list has at most ``1 / share`` entries,
    whatever the size of ``df``.
    """
    counts = df.select(F.col(key).alias("item")).sample(sampled, seed=7).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return [row["item"] for row in counts.where(F.col("item").isNotNull() & (F.col("n") >= total * share)).collect()]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    hot: Sequence = (),
    how: str = "inner",
    lanes: int = LANES,
) -> DataFrame:
    """``rows`` joined to ``lookup`` (one row per ``key``), the rows of ``hot`` keys in several lanes.

    ``spread_by`` names columns that differ between the rows of a key. ``how`` is ``inner``
    or ``left``. Null keys match nothing.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup join is inner or left, not {how!r}")
    if not hot:
        return rows.join(lookup, key, how)
    is_hot = F.coalesce(F.col(key).isin(list(hot)), F.lit(False))
    own = F.when(is_hot, F.pmod(F.xxhash64(*spread_by), F.lit(lanes)).cast("int")).otherwise(0)
    every = F.sequence(F.lit(0), F.when(is_hot, lanes - 1).otherwise(0))
    return (
        rows.withColumn("_lane", own).join(lookup.withColumn("_lane", F.explode(every)), [key, "_lane"], how).drop("_lane")
    )
