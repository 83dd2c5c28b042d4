"""Near-duplicate documents by 64-bit SimHash and exact tiled comparison.

Distinct fingerprints are dealt into tiles by their number of set bits. Fingerprints
within the radius differ by at most that many set bits, so a tile meets only tiles of
its own and the next band of bit counts. Inside a pair of tiles, numpy compares small
blocks by exclusive-or and bit counts, and skips blocks whose bit counts in the four
quarters of the fingerprint already differ by more than the radius. No link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.llm.blocks import text_blocks
from contractflow.llm.components import connected_components, forest
from contractflow.session import scratch_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Most fingerprints in a tile. Two tiles take 4 MB; larger tiles mean fewer copies of each in the shuffle.
TILE_ROWS = 131_072
_BLOCK = 128
_SEED = 42


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: ASCII letters lowered, shingles of ``words`` words with repeats."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    n = max(1, len(tokens) - words + 1)
    starts = [0, *(gaps[: n - 1] + 1).tolist()]
    ends = [*gaps[words - 1 :].tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in zip(starts, ends, strict=True)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.uint32) * 2 > n
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; null and empty texts have fingerprint zero."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            prints = [fingerprint(data[a:b].tobytes(), words) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        convert, "doc_id long, fingerprint long"
    )


def _sorted_blocks(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order by quarter bit counts, and the least and greatest counts of each block of that order."""
    quarters = np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int16)
    order = np.lexsort(quarters.T)
    quarters = quarters[order]
    cuts = np.arange(0, len(prints), _BLOCK)
    return order, cuts, np.minimum.reduceat(quarters, cuts), np.maximum.reduceat(quarters, cuts)


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints (unsigned 64-bit) that differ in at most ``radius`` bits, block by block."""
    if not len(left) or not len(right):
        return
    order_a, cuts_a, low_a, high_a = _sorted_blocks(left)
    order_b, cuts_b, low_b, high_b = _sorted_blocks(right)
    a, b = left[order_a], right[order_b]
    for k, cut in enumerate(cuts_a):
        gap = np.maximum(0, np.maximum(low_b - high_a[k], low_a[k] - high_b)).sum(axis=1)
        near = np.flatnonzero(gap <= radius)
        for part in range(0, len(near), 32):
            places = (cuts_b[near[part : part + 32], None] + np.arange(_BLOCK)).ravel()
            places = places[places < len(b)]
            i, j = np.nonzero(np.bitwise_count(a[cut : cut + _BLOCK, None] ^ b[places]) <= radius)
            if len(i):
                yield order_a[cut + i], order_b[places[j]]


def _tile_links(tiles: pa.Table, radius: int) -> pa.Table:
    """A forest over the documents of two tiles (or one) that keeps every link's component."""
    docs = tiles["doc"].to_numpy()
    prints = tiles["fingerprint"].to_numpy().view(np.uint64)
    second = tiles["second"].to_numpy(zero_copy_only=False)
    a, b = (np.flatnonzero(~second), np.flatnonzero(second))
    held = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    fresh: list[tuple[np.ndarray, np.ndarray]] = []
    count = 0
    for i, j in close_pairs(prints[a], prints[b if len(b) else a], radius):
        i, j = docs[a[i]], docs[(b if len(b) else a)[j]]
        fresh.append((i[i != j], j[i != j]))
        count += len(i)
        if count > 1_000_000:
            held, fresh, count = forest(*map(np.concatenate, zip(held, *fresh, strict=True))), [], 0
    node, root = forest(*map(np.concatenate, zip(held, *fresh, strict=True)))
    return pa.table({"node": node, "root": root})


def fingerprint_links(prints: DataFrame, radius: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``(node, root)`` that join all documents whose fingerprints lie within ``radius`` bits.

    ``prints`` has one row per distinct fingerprint: ``(fingerprint, doc)``. The links of
    a pair of tiles are thinned to a forest, so a large group of near copies gives as many
    rows as it has fingerprints rather than pairs.
    """
    banded = prints.withColumn("band", F.floor(F.bit_count("fingerprint") / (radius + 1)).cast("int"))
    sizes = {row["band"]: row["count"] for row in banded.groupBy("band").count().collect()}
    tiles = {band: -(-size // tile_rows) for band, size in sizes.items()}
    if not tiles:
        return prints.sparkSession.createDataFrame([], "node long, root long")
    count = F.create_map(*[F.lit(x) for item in tiles.items() for x in item])
    tile = F.pmod(F.xxhash64("fingerprint"), F.element_at(count, F.col("band"))).cast("int")
    # Pairs are (band, tile, other band, other tile) in ascending order; a fingerprint joins each pair of its tile.
    pairs = F.expr(
        """concat(
             transform(sequence(0, own - 1), u ->
               struct(band AS b1, least(tile, u) AS t1, band AS b2, greatest(tile, u) AS t2, tile > u AS second)),
             CASE WHEN above > 0 THEN transform(sequence(0, above - 1), u ->
               struct(band AS b1, tile AS t1, band + 1 AS b2, u AS t2, false AS second)) ELSE array() END,
             CASE WHEN below > 0 THEN transform(sequence(0, below - 1), u ->
               struct(band - 1 AS b1, u AS t1, band AS b2, tile AS t2, true AS second)) ELSE array() END)"""
    )
    def neighbour(step: int) -> Column:
        return F.coalesce(F.try_element_at(count, F.col("band") + step), F.lit(0))
    dealt = (
        banded.withColumn("tile", tile)
        .withColumn("own", F.element_at(count, F.col("band")))
        .withColumn("above", neighbour(1))
        .withColumn("below", neighbour(-1))
        .select("fingerprint", "doc", F.inline(pairs))
    )
    return dealt.groupBy("b1", "t1", "b2", "t2").applyInArrow(
        lambda table: _tile_links(table, radius), "node long, root long"
    )


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the document's own included.
    Null and empty texts share fingerprint zero and are linked like any other. Rows with a
    null id are fingerprinted and take part in no group. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "near-duplicates")
    fingerprints(docs, words).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    known = prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc"))
    known.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    roots = connected_components(fingerprint_links(distinct, radius))
    distinct.join(roots, distinct["doc"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "doc").alias("component_id")
    ).write.parquet(f"{folder}/groups")
    return prints.join(spark.read.parquet(f"{folder}/groups"), "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document left of each group: that with the smallest id."""
    dropped = near_duplicate_groups(docs, words, radius).where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
