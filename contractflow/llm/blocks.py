"""Texts of Arrow batches as flat byte arrays, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SPACES = bytes([*range(0x09, 0x0E), 0x20])
_MULTIPLIER = 0x9E3779B97F4A7C15


class TextBlock(NamedTuple):
    """Consecutive texts: text i is ``data[offsets[i]:offsets[i + 1]]`` in UTF-8."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[TextBlock]:
    """Cut batches into runs of whole texts of about ``max_bytes``; null texts are empty.

    A text longer than that forms a block of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "").cast(pa.large_string())
        _, places, content = texts.buffers()
        offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
            start, end = offsets[first], offsets[last]
            yield TextBlock(batch.slice(first, last - first), data[start:end], offsets[first : last + 1] - start)
            first = last


def member_table(members: bytes) -> np.ndarray:
    """A lookup table of 256 flags: which byte values are in ``members``."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the maximal runs of true flags that do not cross texts."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    edges = offsets[1:-1]
    before[edges[edges < len(inside)]] = False
    after[edges[edges > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


class SpanHasher:
    """64-bit hashes of many byte spans at once, equal for equal bytes wherever they stand."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self._powers):
            size = 1 << int(size - 1).bit_length()
            inverse = pow(_MULTIPLIER, -1, 1 << 64)
            self._powers, self._inverses = (
                np.concatenate((np.ones(1, np.uint64), np.full(size - 1, base, np.uint64))).cumprod(dtype=np.uint64)
                for base in (_MULTIPLIER, inverse)
            )

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._powers[: len(data)], out=sums[1:])
        mixed = (sums[ends] - sums[starts]) * self._inverses[starts]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))


class HashIndex:
    """Positions of 64-bit keys in a fixed list, looked up for whole arrays."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = np.append(keys.astype(np.uint64), np.uint64(0))
        self._levels: list[tuple[np.uint64, np.uint64, np.ndarray]] = []
        left, seed = np.arange(len(keys)), _MULTIPLIER
        while len(left):
            bits = int(16 * len(left)).bit_length()
            factor, shift = np.uint64(seed), np.uint64(64 - bits)
            slots = (self._keys[left] * factor) >> shift
            _, first = np.unique(slots, return_index=True)
            table = np.full(1 << bits, len(keys), np.int32)
            table[slots[first]] = left[first]
            self._levels.append((factor, shift, table))
            rest = np.ones(len(left), bool)
            rest[first] = False
            left, seed = left[rest], (seed * 0xD6E8FEB86659FD93 + 2) % (1 << 64) | 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key, or -1. Keys of the list are distinct."""
        found = np.full(len(keys), -1, np.int32)
        absent = len(self._keys) - 1
        for factor, shift, table in self._levels:
            at = table[(keys * factor) >> shift]
            hit = (at != absent) & (self._keys[at] == keys)
            found[hit] = at[hit]
        return found


def summed_blocks(parts: DataFrame) -> dict[int, np.ndarray]:
    """Element-wise sums of float64 arrays ``(block int, content binary)`` per block.

    Each task adds up the arrays as they stream in and holds one sum per block. Callers
    choose the number and length of blocks, which bounds what reaches the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = np.frombuffer(content.as_buffer(), np.float64)
                sums[block] = sums[block] + values if block in sums else values.copy()
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()])],
                ["block", "content"],
            )

    spread = parts.repartition("block").mapInArrow(add, "block int, content binary")
    return {row["block"]: np.frombuffer(bytes(row["content"]), np.float64) for row in spread.toLocalIterator()}


def array_blocks(values: np.ndarray, size: int = 1 << 16) -> pa.RecordBatch:
    """A float64 array as rows for ``summed_blocks``."""
    flat = np.ascontiguousarray(values, np.float64).ravel()
    cuts = range(0, len(flat), size)
    return pa.RecordBatch.from_arrays(
        [pa.array(range(len(cuts)), pa.int32()), pa.array([flat[c : c + size].tobytes() for c in cuts], pa.binary())],
        ["block", "content"],
    )


def summed_array(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum of arrays that tasks returned through ``array_blocks``; zeros if there were none."""
    blocks = summed_blocks(parts)
    return np.concatenate([blocks[k] for k in sorted(blocks)]).reshape(shape) if blocks else np.zeros(shape)
