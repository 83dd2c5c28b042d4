"""Idempotent keyed merges into Parquet tables.

A current-state table keyed by ``key`` is merged from batches of records.  To
make re-merging the same records a no-op, the table keeps the coordinates of
every record it has absorbed (``seen``); a batch is first reduced to records
not seen yet.  Only keys touched by those records are recombined; other rows
are carried over unchanged.  Each merge writes a new table folder, so a
failed merge leaves the previous one intact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.session import path_exists, remove_folder

#: Parts of a table kept by ``upsert_latest``. Fixed for the life of a table.
PARTS = 256


def merge_keyed(
    spark: SparkSession,
    previous: str | None,
    batch: DataFrame,
    out_dir: str,
    *,
    key: str,
    record_id: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> str:
    """Merge ``batch`` into the table at ``previous`` (or an empty one); returns ``out_dir``.

    ``summarize(records)`` reduces records to one row per key.
    ``combine(rows)`` reduces the union of old rows and new summaries (same
    columns) to one row per key; it must be associative. ``batch`` is read more than once, so
    rows that are costly to derive should be stored first.
    """
    rid = list(record_id)
    if previous is None:
        # Dealt by key, the records are both deduplicated and summarized where they lie.
        fresh = batch.repartition(key).dropDuplicates([key, *rid]).persist()
        seen, current = fresh.select(*rid), summarize(fresh)
    else:
        ids = batch.select(*rid).distinct()
        old_current = spark.read.parquet(f"{previous}/current")
        old_seen = spark.read.parquet(f"{previous}/seen")
        # Whole records are moved only if some are new.
        ids.join(old_seen, rid, "left_anti").write.parquet(f"{out_dir}/fresh")
        ids = spark.read.schema(ids.schema).parquet(f"{out_dir}/fresh")
        seen, current = old_seen.unionByName(ids), old_current
        if not ids.isEmpty():
            new_rows = summarize(batch.join(ids, rid, "left_semi").dropDuplicates(rid))
            touched = new_rows.select(key)
            kept = old_current.join(touched, key, "left_anti")
            current = kept.unionByName(combine(old_current.join(touched, key, "left_semi").unionByName(new_rows)))
    current.write.parquet(f"{out_dir}/current")
    seen.write.parquet(f"{out_dir}/seen")
    if previous is None:
        fresh.unpersist()
    else:
        remove_folder(spark, f"{out_dir}/fresh")
    return out_dir


def upsert_latest(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    batch_id: int,
    *,
    key: str,
    order: Sequence[str],
    parts: int = PARTS,
) -> None:
    """Keep the latest row per ``key``, by ``order``, of all batches in the Parquet table at ``table``.

    The table is partitioned by a hash of the key (``part``), and only parts with a key of
    the batch are read and replaced. Their new rows are first written beside the table, to
    ``<table>-merged/<batch_id>``. A run that stops while parts are being replaced is mended
    by repeating the batch, which then starts from those rows. Repeating a finished batch
    changes nothing, since a row is replaced only by a later one.
    """
    merged = f"{table}-merged/{batch_id}"
    kept = path_exists(spark, f"{merged}/_SUCCESS")
    if not kept:
        columns = [c for c in batch.columns if c != key]

        def latest(rows: DataFrame) -> DataFrame:
            return rows.groupBy("part", key).agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_row")).select(
                "part", key, "_row.*"
            )

        fresh = latest(batch.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))).persist()
        touched = [row["part"] for row in fresh.select("part").distinct().collect()]
        rows = fresh
        if path_exists(spark, table):
            stored = spark.read.schema(fresh.schema).parquet(table)
            rows = fresh.unionByName(stored.where(F.col("part").isin(touched)))
        latest(rows.repartition("part")).write.mode("overwrite").parquet(merged)
        fresh.unpersist()
    rows = spark.read.parquet(merged).repartition("part")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table)
    if not kept:
        remove_folder(spark, merged)
