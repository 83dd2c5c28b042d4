"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 60


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest node of its component, for links held in memory."""
    nodes, ends = np.unique(np.concatenate((left, right)), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            break
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _reduce_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a task by a forest with the same components, block by block."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        held.append((batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False)))
        size += batch.num_rows
        if size > 2_000_000:
            held = [forest(*map(np.concatenate, zip(*held, strict=True)))]
            if len(held[0][0]) > 1_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], ["node", "root"])
                held = []
            size = sum(len(x) for x, _ in held)
    if held:
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in forest(*map(np.concatenate, zip(*held, strict=True)))], ["node", "root"]
        )


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every node that is not the smallest of its component.

    ``links`` has two columns of non-null integers, in either order and with repeats.
    In each round a node's roots are linked to the smallest of them and the node moves up
    by two links, which halves the depth of chains; rounds end when the links are stars. Tasks first thin their own links to a forest, so a hot node reaches the
    shuffle at most once per neighbour, and rounds are cut by checkpoints in the shared folder.
    """
    schema = "node long, root long"
    spark = links.sparkSession
    current = links.toDF("node", "root").mapInArrow(_reduce_links, schema).checkpoint()
    for _ in range(MAX_ROUNDS):
        # Every node learns its smallest neighbour; roots are smaller than their nodes throughout.
        lowest = current.groupBy("node").agg(F.min("root").alias("low"), F.count(F.lit(1)).alias("n")).checkpoint()
        unsettled = lowest.where("n > 1").limit(1).count() or (
            current.select("root").join(lowest.select(F.col("node").alias("root")), "root", "left_semi").limit(1).count()
        )
        if not unsettled:
            return current
        # A node's other roots link to its lowest one, and the node moves on to that one's own lowest.
        merged = current.join(lowest.where("n > 1").select("node", "low"), "node").select(
            F.greatest("root", "low").alias("node"), F.least("root", "low").alias("root")
        )
        shortcut = (
            lowest.select("node", "low")
            .join(lowest.select(F.col("node").alias("low"), F.col("low").alias("next")), "low", "left")
            .select("node", F.coalesce("next", "low").alias("root"))
        )
        current = merged.union(shortcut).where("node <> root").distinct().mapInArrow(_reduce_links, schema).checkpoint()
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
