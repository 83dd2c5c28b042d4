"""Remove long passages that an earlier document already holds, to the byte.

Every window of ``WIDTH`` bytes has an anchor: the short string in it with the smallest
hash. Consecutive windows with the same anchor form a stretch, and stretches are dealt to
shards by their anchor, so equal windows of any two documents meet in one shard. There,
whole copies of a stretch are settled first. Of what differs, the windows whose hash several
documents have go through a suffix sort that brings equal ones together. A window is removed if a document with a smaller id has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.llm.blocks import SpanHasher, text_blocks
from contractflow.llm.suffixes import suffix_order, words_at

WIDTH = 50
#: Bytes of an anchor. Shorter ones give longer stretches and less to shuffle, but are shared by more documents.
_ANCHOR = 12
#: Compression of what is shuffled; the next levels save under 1% more.
_LEVEL = 6
#: Text bytes for one shard; its stretches take about three and a half times as much.
SHARD_BYTES = 2 << 20
#: Where the eight-byte words start that together cover a window.
_WORDS = (0, 8, 16, 24, 32, 40, WIDTH - 8)
_PLACE = np.uint64((1 << 28) - 1)
_STRETCH = np.dtype([("doc", "<i8"), ("start", "<i8"), ("anchor", "<u1"), ("size", "<u1")])
_REMOVED = np.dtype([("doc", "<i8"), ("start", "<i8"), ("end", "<i8")])
#: Shared by all shards of a worker, since its tables take long to fill.
_HASHER = SpanHasher()


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end (in ``data``) of every stretch, its anchor's hash and where in it the anchor stands.

    Together the stretches hold all windows.
    """
    none = np.zeros(0, np.int64)
    count = len(data) - WIDTH + 1
    if count <= 0:
        return none, none, none, none.astype(np.uint64), none
    padded = np.concatenate((data, np.zeros(_ANCHOR, np.uint8)))
    size = len(data) - _ANCHOR + 1
    keys = words_at(padded, 0, size).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> np.uint64(29)
    keys += words_at(padded, _ANCHOR - 8, size).astype(np.uint64)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0x9E3779B97F4A7C15)
    # Of equal hashes the leftmost counts, which depends on the window's bytes alone.
    keys = keys & ~_PLACE | np.arange(size, dtype=np.uint64) & _PLACE
    span = WIDTH - _ANCHOR + 1
    step = 1
    while 2 * step <= span:
        keys = np.minimum(keys[:-step], keys[step:])
        step *= 2
    least = np.minimum(keys[:count], keys[span - step : span - step + count])
    inside = np.ones(count, bool)
    for edge in offsets[1:-1]:
        inside[max(0, edge - WIDTH + 1) : edge] = False
    begins = inside & np.concatenate(([True], (least[1:] != least[:-1]) | ~inside[:-1]))
    ends = inside & np.concatenate(((least[1:] != least[:-1]) | ~inside[1:], [True]))
    starts = np.flatnonzero(begins)
    least = least[starts]
    inner = (least - starts.astype(np.uint64)) & _PLACE
    return np.searchsorted(offsets, starts, "right") - 1, starts, np.flatnonzero(ends) + WIDTH, least >> np.uint64(28), inner


def settle_copies(docs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which stretches another document with a smaller id has as a whole."""
    _, which = np.unique(hashes, return_inverse=True)
    first = np.full(int(which.max(initial=-1)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, which, docs)
    return docs > first[which]


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, gap: int = 0) -> np.ndarray:
    """The given spans one after the other, each followed by ``gap`` zero bytes."""
    result = np.zeros(int(sizes.sum()) + gap * len(sizes), np.uint8)
    before = np.cumsum(sizes) - sizes
    inner = np.arange(int(sizes.sum()))
    result[inner + np.repeat(np.arange(len(sizes)) * gap, sizes)] = data[inner + np.repeat(starts - before, sizes)]
    return result


def _word_hashes(text: np.ndarray, starts: np.ndarray, shifts: tuple[int, ...]) -> np.ndarray:
    """Hashes of the bytes that the eight-byte words at these shifts from each start cover."""
    result = np.zeros(len(starts), np.uint64)
    for shift in shifts if len(starts) else ():
        result ^= words_at(text, shift, len(text) - shift - 7)[starts]
        result *= np.uint64(0x9E3779B97F4A7C15)
        result ^= result >> np.uint64(32)
    return result


def shared_spans(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and document of spans that hold every window which several documents may have.

    Windows are told apart by a hash, so a span can also hold windows of one document only.
    """
    counts = sizes - WIDTH + 1
    windows = np.arange(int(counts.sum())) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    owner = np.repeat(np.arange(len(starts)), counts)
    hashes = _word_hashes(text, windows, _WORDS)
    order = np.argsort(hashes)
    hashes, ids = hashes[order], docs[owner[order]]
    heads = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    several = np.minimum.reduceat(ids, heads) < np.maximum.reduceat(ids, heads)
    shared = np.sort(order[np.repeat(several, np.diff(np.append(heads, len(order))))])
    windows, owner = windows[shared], owner[shared]
    # Windows of one stretch that follow each other make one span.
    breaks = np.flatnonzero((np.diff(windows) != 1) | (np.diff(owner) != 0)) + 1
    firsts = np.concatenate(([0], breaks))[: len(windows)]
    lasts = np.append(breaks, len(windows))[: len(firsts)] - 1
    return windows[firsts], windows[lasts] - windows[firsts] + WIDTH, docs[owner[firsts]]


def repeated_windows(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (in ``text``) of runs of windows that a document with a smaller id has too."""
    # Zero separates stretches. UTF-8 never uses byte 255, so the text's own bytes can move up by one.
    joined = _gather(text + np.uint8(1), starts, sizes, gap=1)
    places = np.cumsum(sizes + 1) - sizes - 1
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    inner = np.arange(len(joined)) - places[owner]
    order = suffix_order(joined)
    order = order[inner[order] + WIDTH <= sizes[owner[order]]]
    padded = np.concatenate((joined, np.zeros(WIDTH, np.uint8)))
    same = np.ones(max(0, len(order) - 1), bool)
    for shift in _WORDS:
        words = words_at(padded, shift, len(joined))[order]
        same &= words[1:] == words[:-1]
    heads = np.flatnonzero(np.concatenate(([True], ~same)))[: len(order)]
    ids = docs[owner[order]]
    least = np.repeat(np.minimum.reduceat(ids, heads), np.diff(np.append(heads, len(order)))) if len(order) else ids
    removed = np.zeros(len(joined) + 1, bool)
    removed[order[ids > least]] = True
    first = np.flatnonzero(removed[:-1] & ~np.concatenate(([False], removed[:-2])))
    last = np.flatnonzero(removed[:-1] & ~removed[1:])
    shift = (starts - places)[owner[first]]
    return first + shift, last + shift + WIDTH


def _dealt(docs: DataFrame, shards: int) -> DataFrame:
    """Stretches of all documents as ``(shard, content)``: one compressed row per shard and block of texts."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, packer = SpanHasher(), zstandard.ZstdCompressor(_LEVEL)
        for rows, data, offsets in text_blocks(batches, "text"):
            ids = rows.column(0).to_numpy()
            text, starts, ends, anchors, inner = stretches(data, offsets)
            owners = ids[text]
            copied = settle_copies(owners, hasher(data, starts, ends))
            shard = (anchors % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            names, contents = [], []
            for k in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[k] : cuts[k + 1]]
                settled, own = own[copied[own]], own[~copied[own]]
                removed = np.zeros(len(settled), _REMOVED)
                removed["doc"], removed["start"] = owners[settled], starts[settled] - offsets[text[settled]]
                removed["end"] = removed["start"] + ends[settled] - starts[settled]
                open_ = np.zeros(len(own), _STRETCH)
                open_["doc"], open_["start"] = owners[own], starts[own] - offsets[text[own]]
                open_["anchor"] = inner[own]
                open_["size"] = ends[own] - starts[own]
                head = np.array([len(removed), len(own)], np.int64)
                bytes_ = _gather(data, starts[own], ends[own] - starts[own])
                names.append(k)
                contents.append(packer.compress(b"".join((head.tobytes(), removed.tobytes(), *_planes(open_), bytes_.tobytes()))))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(contents, pa.binary())], ["shard", "content"])

    return docs.mapInArrow(deal, "shard int, content binary")


def _planes(table: np.ndarray) -> list[bytes]:
    """The table by column and byte, which compresses better; ids as differences."""
    columns = {name: np.ascontiguousarray(table[name]) for name in table.dtype.names}
    columns["doc"] = np.diff(columns["doc"], prepend=0)
    return [c.view(np.uint8).reshape(len(table), -1).T.tobytes() if len(table) else b"" for c in columns.values()]


def _from_planes(raw: np.ndarray, rows: int) -> np.ndarray:
    table, at = np.zeros(rows, _STRETCH), 0
    for name in _STRETCH.names if rows else ():
        width = _STRETCH[name].itemsize
        plane = np.ascontiguousarray(raw[at : at + rows * width].reshape(width, rows).T)
        table[name] = plane.view(_STRETCH[name]).ravel()
        at += rows * width
    table["doc"] = np.cumsum(table["doc"])
    return table


def _hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of many spans, a megabyte at a time."""
    result = np.zeros(len(starts), np.uint64)
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(0, int(sizes.sum()) + (1 << 20), 1 << 20), "right")
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        ends = np.cumsum(sizes[a:b])
        result[a:b] = _HASHER(_gather(data, starts[a:b], sizes[a:b]), ends - sizes[a:b], ends)
    return result


def _compared(shard: pa.Table) -> pa.Table:
    """Removed spans ``(doc, start, end)`` of one shard."""
    removed, parts, texts = [], [], []
    for content in shard["content"]:
        raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(content.as_py()), np.uint8)
        settled, own = raw[:16].view(np.int64).tolist()
        at = 16 + settled * _REMOVED.itemsize
        removed.append(raw[16:at].view(_REMOVED))
        parts.append(_from_planes(raw[at:], own))
        texts.append(raw[at + own * _STRETCH.itemsize :])
    docs, places, inner, sizes = (np.concatenate([part[name] for part in parts]) for name in _STRETCH.names)
    sizes = sizes.astype(np.int64)
    data = np.concatenate(texts)
    starts = np.cumsum(sizes) - sizes
    # Only the anchors' places travel; their bytes are in the stretches.
    anchors = _word_hashes(data, starts + inner, (0, _ANCHOR - 8))

    def several(some: np.ndarray) -> np.ndarray:
        """Those of ``some`` stretches whose anchor more than one document has."""
        _, which = np.unique(anchors[some], return_inverse=True)
        low = np.full(int(which.max(initial=-1)) + 1, np.iinfo(np.int64).max)
        high = np.full(len(low), np.iinfo(np.int64).min)
        np.minimum.at(low, which, docs[some])
        np.maximum.at(high, which, docs[some])
        return some[(low < high)[which]]

    own = several(np.arange(len(docs)))
    copied = settle_copies(docs[own], _hashes(data, starts[own], sizes[own]))
    whole = np.zeros(int(copied.sum()), _REMOVED)
    settled = own[copied]
    whole["doc"], whole["start"], whole["end"] = docs[settled], places[settled], places[settled] + sizes[settled]
    own = several(own[~copied])
    result = [*removed, whole]
    spans = shared_spans(data, starts[own], sizes[own], docs[own]) if len(own) else (own,)
    if len(spans[0]):
        first, last = repeated_windows(data, *spans)
        stretch = own[np.searchsorted(starts[own], first, "right") - 1]
        partly = np.zeros(len(first), _REMOVED)
        partly["doc"], partly["start"] = docs[stretch], places[stretch] + first - starts[stretch]
        partly["end"] = partly["start"] + last - first
        result.append(partly)
    spans = np.concatenate(result)
    return pa.table({name: np.ascontiguousarray(spans[name]) for name in _REMOVED.names})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row; ``kept`` holds the bytes that stay.

    A null text is empty. Of documents with equal passages the one with the smallest id
    keeps them. Rows with a null id stay whole and count for no other row. Repeated rows
    are one document. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = max(16, total // SHARD_BYTES)
    spans = _dealt(docs.where("doc_id IS NOT NULL"), shards).groupBy("shard").applyInArrow(
        _compared, "doc long, start long, end long"
    )
    # A document has at most as many spans as windows; as numbers they are smaller than its text.
    listed = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(_LEVEL)
        for rows, data, offsets in text_blocks(batches, "text"):
            packed = [packer.compress(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(packed, pa.binary())], ["doc_id", "packed"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor()
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = batch.slice(part, 500)
                results = []
                for packed, listed in zip(rows.column(1), rows.column(2), strict=True):
                    text = np.frombuffer(reader.decompress(packed.as_py()), np.uint8)
                    gone = np.zeros(len(text) + 2, np.int32)
                    if listed.is_valid:
                        flat = listed.values.flatten()
                        np.add.at(gone, flat[0].to_numpy() + 1, 1)
                        np.add.at(gone, flat[1].to_numpy() + 1, -1)
                    gone = np.cumsum(gone) > 0
                    n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                    kept = text[~gone[1:-1]]
                    results.append((len(text), len(text) - len(kept), n_spans, kept.tobytes()))
                sizes, removed, counts, kept = zip(*results, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, counts)), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    packed = docs.mapInArrow(pack, "doc_id long, packed binary")
    return (
        packed.join(listed, packed["doc_id"] == listed["doc"], "left")
        .select("doc_id", "packed", "spans")
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a checksum of the rest."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
