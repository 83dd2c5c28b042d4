"""Heavy hitters in bounded memory: mergeable Misra-Gries summaries.

Each task reduces its rows to at most ``k`` counters per group (exact counts
within the partition, then the Misra-Gries cut: subtract the (k+1)-th
largest count and keep what stays positive).  Summaries are merged by adding
counters per key and cutting again, which keeps the guarantee
``true - N/(k+1) <= estimate <= true`` for a group of ``N`` items
(Agarwal et al., *Mergeable Summaries*, 2012).  Only ``k`` counters per group
per task cross the shuffle, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def misra_gries(df: DataFrame, group_col: str, item_col: str, k: int) -> DataFrame:
    """Estimated counts ``(group, item, est)`` for at most ``k`` items per group.

    Null items are ignored.  The estimate undercounts by at most N/(k+1).
    """
    item_type = df.schema[item_col].dataType
    group_type = df.schema[group_col].dataType
    is_binary = isinstance(item_type, T.BinaryType)
    schema = T.StructType(
        [
            T.StructField(group_col, group_type),
            T.StructField(item_col, item_type),
            T.StructField("est", T.LongType()),
        ]
    )

    # Runs on Python workers: it refers only to pandas and its own closure.
    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def cut(counts: pd.Series) -> pd.Series:
            if len(counts) <= k:
                return counts
            threshold = counts.nlargest(k + 1).iloc[-1]
            kept = counts - threshold
            return kept[kept > 0]

        binary = is_binary
        acc: dict = {}
        for pdf in batches:
            pdf = pdf[pdf[item_col].notna()]
            if pdf.empty:
                continue
            items = pdf[item_col].map(bytes) if binary else pdf[item_col]
            for g, part in items.groupby(pdf[group_col]):
                counts = part.value_counts()
                prev = acc.get(g)
                merged = counts if prev is None else prev.add(counts, fill_value=0)
                acc[g] = cut(merged.astype("int64"))
        for g, counts in acc.items():
            yield pd.DataFrame({group_col: g, item_col: list(counts.index), "est": counts.values.astype("int64")})

    # Nulls are dropped in the JVM so integer items reach pandas as exact int64.
    items = df.select(group_col, item_col).filter(F.col(item_col).isNotNull())
    partial = items.mapInPandas(local, schema)
    merged = partial.groupBy(group_col, item_col).agg(F.sum("est").alias("est"))
    # Global cut: subtract each group's (k+1)-th largest merged counter.
    ranked = merged.withColumn(
        "_r", F.row_number().over(Window.partitionBy(group_col).orderBy(F.col("est").desc()))
    )
    kth = ranked.filter(F.col("_r") == k + 1).select(group_col, F.col("est").alias("_cut"))
    return (
        ranked.join(kth, group_col, "left")
        .withColumn("est", (F.col("est") - F.coalesce(F.col("_cut"), F.lit(0))).cast("long"))
        .filter(F.col("est") > 0)
        .select(group_col, item_col, "est")
    )
