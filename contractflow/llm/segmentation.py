"""SentencePiece encoding with the N best segmentations of every text, and decoding.

The piece lattice of a text falls apart wherever no piece crosses, so it is searched in
small chunks. A forward Viterbi pass, vectorised over all new chunks of a block, gives
the best segmentation of each and how much its second best one costs. Where one of the
N best segmentations of a text departs from the best, a backward A* search lists the
chunk's own N best; the forward scores tell it exactly what is still to come. Combining
these lists gives the exact N best of the whole text.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.llm.blocks import HashIndex, SpanHasher, text_blocks

SPACE = "▁"
N_BEST = 3
#: A character without a piece costs this much more than the worst piece.
UNKNOWN_PENALTY = 10 * 1_000_000
#: Distinct chunks a task remembers before it starts afresh.
MEMORY = 400_000
#: Scores are whole numbers of this many parts of a natural log unit, so equal sums are equal.
UNIT = 1_000_000
#: The score of what cannot be; sums of a few stay within 64 bits.
NEVER = np.int64(-(1 << 60))

#: Classes of characters; a run of one class, with the spaces before it, is a chunk.
_LETTER, _MARK, _GAP = 1, 2, 3
_CLASS = np.full(256, _LETTER, np.uint8)
_CLASS[[c for c in range(0x80) if not chr(c).isalpha()]] = _MARK
_CLASS[0xC2], _CLASS[0x20] = _MARK, _GAP  # U+0080 to U+00BF are signs
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class PieceModel:
    """Pieces of a SentencePiece model with additive scores; ids are positions in ``pieces``."""

    pieces: list[str]
    scores: np.ndarray
    byte_ids: list[int]
    usable: np.ndarray
    prefix: bool = True
    ids: dict[str, int] = field(init=False)

    def __post_init__(self) -> None:
        self.ids = {self.pieces[k]: int(k) for k in np.flatnonzero(self.usable)}
        self.unknown = int(self.scores[self.usable].min()) - UNKNOWN_PENALTY
        self.longest = max(map(len, self.ids))
        encoded = [piece.encode() for piece in self.ids]
        places = np.cumsum([0, *map(len, encoded)])
        # Cut between letters and signs only if no piece holds both, and before spaces only if none goes on with one.
        self.cuts = next(
            cuts
            for cuts in ((_LETTER, _MARK, _GAP), (_GAP,), ())
            if len(chunk_starts(np.frombuffer(b"".join(encoded), np.uint8), places, cuts)) == len(encoded)
        )
        starts = sorted({piece[:k] for piece in self.ids for k in range(1, len(piece) + 1)})
        self.index = HashIndex(np.array([_hash_of(s) for s in starts], np.uint64))
        self.start_ids = np.array([self.ids.get(s, -1) for s in starts] + [-1], np.int32)
        names = dict(enumerate(self.pieces))
        raw = {k: bytes([b]) for b, k in enumerate(self.byte_ids)}
        self.contents = [raw.get(k) or (names[k].encode() if self.usable[k] else b"") for k in range(len(names))]

    def encode_unknown(self, character: str) -> tuple[int, ...]:
        """Ids of a character without a piece: its bytes, or the unknown piece 0 if the model has none."""
        return tuple(self.byte_ids[b] for b in character.encode()) if self.byte_ids else (0,)


def chunk_starts(data: np.ndarray, offsets: np.ndarray, cuts: tuple[int, ...]) -> np.ndarray:
    """Places where texts or chunks begin. ``cuts`` lists the classes that may begin a chunk after another one."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kinds = _CLASS[data[at]]
    wide = np.flatnonzero(data[at] == 0xE2)
    second = data[np.minimum(at[wide] + 1, len(data) - 1)]
    kinds[wide[(second == 0x80) | (second == 0x81)]] = _MARK  # general punctuation
    space = wide[(second == 0x96)]
    kinds[space[data[np.minimum(at[space] + 2, len(data) - 1)] == 0x81]] = _GAP  # the space marker itself
    begins = np.zeros(len(data) + 1, bool)
    if len(at):
        changes = np.flatnonzero((kinds[1:] != kinds[:-1]) & (kinds[:-1] != _GAP) & np.isin(kinds[1:], cuts)) + 1
        begins[at[changes]] = True
    begins[offsets[:-1]] = True
    return np.flatnonzero(begins[:-1])


def _hash_of(text: str) -> int:
    value = 0
    for character in text:
        value = (value * int(_FACTOR) + ord(character) + 1) % (1 << 64)
    return value


def load_model(path: str) -> PieceModel:
    """Read a model file of the unigram or the BPE type.

    Unigram files hold log probabilities. BPE files hold merge ranks, which do not add
    up to anything; there a piece gets the log probability that Zipf's law gives its rank.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    size = processor.get_piece_size()
    special = [
        processor.is_control(k) or processor.is_unknown(k) or processor.is_byte(k) or processor.is_unused(k)
        for k in range(size)
    ]
    usable = ~np.array(special)
    scores = np.array([processor.get_score(k) for k in range(size)], np.float64)
    ranks = scores[usable]
    if len(ranks) and (ranks == np.round(ranks)).all() and ranks.max() <= 0:
        share = 1 / (3.0 - scores)
        scores = np.log(share / share[usable].sum())
    byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if any(map(processor.is_byte, range(size))) else []
    starts = processor.encode("a", out_type=str)[:1]
    return PieceModel(
        [processor.id_to_piece(k) for k in range(size)], np.round(scores * UNIT).astype(np.int64), byte_ids, usable, bool(starts and starts[0][0] == SPACE)
    )


def best_segmentations(model: PieceModel, chunks: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """For many chunks at once: the best ids (as int32 bytes), their score, and the loss of the second best."""
    sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
    order = np.argsort(sizes, kind="stable")
    tokens: list[bytes] = [b""] * len(chunks)
    scores, losses = np.zeros(len(chunks), np.int64), np.zeros(len(chunks), np.int64)
    first = 0
    while first < len(order):
        # Chunks of similar length share arrays of about half a million cells.
        last = first + 1
        while last < len(order) and (last + 1 - first) * sizes[order[last]] * model.longest < 500_000:
            last += 1
        group = order[first:last]
        found, scores[group], losses[group] = _segment_group(model, [chunks[k] for k in group], sizes[group])
        for k, own in zip(group.tolist(), found, strict=True):
            tokens[k] = own
        first = last
    return tokens, scores, losses


def _segment_group(model: PieceModel, chunks: list[str], sizes: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Viterbi over arrays indexed by character position (rows) and chunk (columns)."""
    depth, count = int(sizes.max()), len(chunks)
    columns = np.arange(count)
    inside = np.arange(depth)[:, None] < sizes
    codes = np.zeros((count, depth), np.uint64)
    codes[inside.T] = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
    codes = np.ascontiguousarray(codes.T).ravel()
    weights: dict[int, np.ndarray] = {}
    pieces: dict[int, np.ndarray] = {}
    at = np.flatnonzero(inside)
    values = np.zeros(len(at), np.uint64)
    for length in range(1, model.longest + 1):
        fits = at // count + length <= sizes[at % count]
        at, values = at[fits], values[fits]
        if not len(at):
            break
        values = values * _FACTOR + codes[at + (length - 1) * count] + np.uint64(1)
        found = model.index.find(values)
        piece = np.where(found >= 0, model.start_ids[found], -1)
        keep = (piece >= 0) | (length == 1)
        if keep.any():
            weights[length] = np.full(depth * count, NEVER)
            weights[length][at[keep]] = np.where(piece >= 0, model.scores[piece], model.unknown)[keep]
            weights[length] = weights[length].reshape(depth, count)
            pieces[length] = np.full(depth * count, -1, np.int32)
            pieces[length][at[keep]] = piece[keep]
        at, values = at[found >= 0], values[found >= 0]

    forward = np.full((depth + 1, count), NEVER)
    forward[0] = 0
    taken = np.zeros((depth + 1, count), np.int64)
    backward = np.full((depth + 1, count), NEVER)
    backward[sizes, columns] = 0
    for end in range(1, depth + 1):
        for length, weight in weights.items():
            if length <= end:
                score = forward[end - length] + weight[end - length]
                better = score > forward[end]
                np.copyto(forward[end], score, where=better)
                np.copyto(taken[end], length, where=better)
    for start in range(depth - 1, -1, -1):
        for length, weight in weights.items():
            if start + length <= depth:
                np.maximum(backward[start], backward[start + length] + weight[start], out=backward[start])

    best = forward[sizes, columns]
    steps = []
    active, place = columns, sizes
    while len(active):
        length = taken[place, active]
        place = place - length
        steps.append((active, place, length))
        active, place = active[place > 0], place[place > 0]
    owner, start, length = (np.concatenate(x[::-1]) for x in zip(*steps, strict=True))
    ids = np.zeros(len(owner), np.int32)
    detour = np.full(count, NEVER)
    for size, weight in weights.items():
        own = length == size
        ids[own] = pieces[size][start[own] * count + owner[own]]
        total = forward[: depth + 1 - size] + weight[: depth + 1 - size] + backward[size:]
        total[start[own], owner[own]] = NEVER
        np.maximum(detour, total.max(axis=0), out=detour)
    order = np.lexsort((start, owner))
    ids, start = ids[order], start[order]
    cuts = np.searchsorted(owner[order], np.arange(count + 1))
    tokens = [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    for k in np.unique(owner[order][ids < 0]).tolist():
        parts = [
            (int(i),) if i >= 0 else model.encode_unknown(chunks[k][int(at)])
            for i, at in zip(ids[cuts[k] : cuts[k + 1]], start[cuts[k] : cuts[k + 1]], strict=True)
        ]
        tokens[k] = np.array([x for part in parts for x in part], np.int32).tobytes()
    return tokens, best, np.where(detour > NEVER // 2, best - detour, -NEVER)


def n_best(model: PieceModel, chunk: str, n: int) -> list[tuple[int, tuple[int, ...]]]:
    """The ``n`` best segmentations of one chunk as (score, ids), best first.

    The search runs from the end of the chunk to its start. What remains of a partial
    path is worth its node's forward score, so paths leave the queue in final order.
    """
    forward = [0] + [int(NEVER)] * len(chunk)
    arriving: list[list[tuple[int, int, tuple[int, ...]]]] = [[] for _ in range(len(chunk) + 1)]
    for end in range(1, len(chunk) + 1):
        for start in range(max(0, end - model.longest), end):
            piece = model.ids.get(chunk[start:end])
            if piece is not None:
                arriving[end].append((start, int(model.scores[piece]), (piece,)))
        if not arriving[end] or arriving[end][-1][0] != end - 1:
            arriving[end].append((end - 1, model.unknown, model.encode_unknown(chunk[end - 1])))
        forward[end] = max(forward[start] + weight for start, weight, _ in arriving[end])
    results: list[tuple[int, tuple[int, ...]]] = []
    # Among equals the path that is nearest to the start goes first, or ties would multiply.
    queue = [(-forward[-1], len(chunk), 0, 0, None)]
    count = 0
    while queue and len(results) < n:
        _, place, _, done, path = heapq.heappop(queue)
        if not place:
            ids: list[int] = []
            while path:
                ids += path[0]
                path = path[1]
            results.append((done, tuple(ids)))
            continue
        for start, weight, own in arriving[place]:
            count += 1
            heapq.heappush(queue, (-(forward[start] + weight + done), start, count, weight + done, (own, path)))
    return results


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of many ranges, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class Encoded(NamedTuple):
    """Best segmentations of a block of texts; those of text i are ``ids[cuts[i]:cuts[i + 1]]``."""

    ids: np.ndarray
    cuts: np.ndarray
    scores: np.ndarray
    others: list[list]
    restored: np.ndarray


class Encoder:
    """Encodes blocks of whole texts and remembers the chunks it has met.

    Texts come with the leading space that the model puts before them.
    """

    def __init__(self, model: PieceModel, n: int = N_BEST) -> None:
        self.model, self.n = model, n
        self._hasher = SpanHasher()
        self._known: dict[int, tuple[bytes, int, int]] = {}
        self._lists: dict[bytes, list] = {}
        contents = [c.replace(SPACE.encode(), b" ") for c in model.contents]
        self._content = np.frombuffer(b"".join(contents), np.uint8)
        self._content_size = np.array([*map(len, contents)])
        self._content_start = np.cumsum(self._content_size) - self._content_size

    def _learned(self, hashes: list[int], data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list:
        """Tokens, score and loss of each distinct chunk."""
        if len(self._known) > MEMORY:
            self._known.clear()
            self._lists.clear()
        fresh = [k for k, h in enumerate(hashes) if h not in self._known]
        for first in range(0, len(fresh), 20_000):
            part = fresh[first : first + 20_000]
            texts = [_chunk_text(data[starts[k] : ends[k]]) for k in part]
            tokens, scores, losses = best_segmentations(self.model, texts)
            self._known.update(
                zip([hashes[k] for k in part], zip(tokens, scores.tolist(), losses.tolist(), strict=True), strict=True)
            )
        return [self._known[h] for h in hashes]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Encoded:
        """Best ids and score of each text, and the next best segmentations.

        Each of those is ``(score, edits)`` with edits ``(at, removed, inserted ids)``
        in terms of the best ids. An empty text has no ids, score zero and no alternative.
        """
        n = len(offsets) - 1
        if not len(data):
            return Encoded(np.zeros(0, np.int32), np.zeros(n + 1, np.int64), np.zeros(n), [[]] * n, np.ones(n, bool))
        starts = chunk_starts(data, offsets, self.model.cuts)
        ends = np.append(starts[1:], len(data))
        hashes, first, which = np.unique(self._hasher(data, starts, ends), return_index=True, return_inverse=True)
        tokens, scores, losses = zip(
            *self._learned(hashes.tolist(), data, starts[first], ends[first]), strict=True
        )
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
        chunk_sizes = sizes[which]
        ids = np.frombuffer(b"".join(tokens), np.int32)[_ragged((np.cumsum(sizes) - sizes)[which], chunk_sizes)]
        token_at = np.concatenate(([0], np.cumsum(chunk_sizes)))
        chunk_at = np.searchsorted(starts, offsets)
        cuts = token_at[chunk_at]
        sums = np.concatenate(([0], np.cumsum(np.array(scores)[which])))
        totals = sums[chunk_at[1:]] - sums[chunk_at[:-1]]
        loss = np.array(losses)[which]
        others = []
        for text in range(n):
            low, high = chunk_at[text], chunk_at[text + 1]
            few = min(self.n - 1, high - low)
            nearest = low + np.sort(np.argpartition(loss[low:high], few - 1)[:few]) if few > 0 else []
            places = [k for k in nearest if loss[k] < -NEVER]
            options = [
                (int(token_at[k] - cuts[text]), ids[token_at[k] : token_at[k + 1]], self._options(data[starts[k] : ends[k]]))
                for k in places
            ]
            others.append(self._combined(int(totals[text]), options))
        return Encoded(ids, cuts, totals / UNIT, others, self._restored(ids, cuts, data, offsets))

    def _options(self, chunk: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
        content = chunk.tobytes()
        if content not in self._lists:
            self._lists[content] = n_best(self.model, _chunk_text(chunk), self.n)
        return self._lists[content]

    def _combined(self, score: int, places: list[tuple[int, np.ndarray, list]]) -> list:
        """The next best texts from the n best of each chunk where they may differ."""
        ways: list[tuple[int, tuple]] = [(0, ())]
        for at, best, options in places:
            # With ties the search may order the best ones differently than the forward pass.
            own = tuple(best.tolist())
            others = [(options[0][0] - s, ids) for s, ids in options if ids != own][: self.n - 1]
            longer = [(a + b, (*edits, (at, len(own), ids))) for a, edits in ways for b, ids in others]
            ways = sorted(ways + longer, key=lambda way: way[0])[: self.n]
        return [((score - loss) / UNIT, edits) for loss, edits in ways if edits]

    def _restored(self, ids: np.ndarray, cuts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which texts decoding gives back."""
        sizes = self._content_size[ids]
        decoded = self._content[_ragged(self._content_start[ids], sizes)]
        places = np.concatenate(([0], np.cumsum(sizes)))[cuts]
        if np.array_equal(places, offsets) and np.array_equal(decoded, data):
            return np.ones(len(cuts) - 1, bool)
        return np.array(
            [
                np.array_equal(decoded[a:b], data[c:d])
                for a, b, c, d in zip(places[:-1], places[1:], offsets[:-1], offsets[1:], strict=True)
            ]
        )


def _chunk_text(chunk: np.ndarray) -> str:
    return chunk.tobytes().decode(errors="replace").replace(" ", SPACE)


def apply_edits(ids: list[int], edits: list) -> list[int]:
    """Full ids of an alternative segmentation."""
    result, done = [], 0
    for at, removed, inserted in edits:
        result += [*ids[done:at], *inserted]
        done = at + removed
    return result + ids[done:]


def decode_ids(model: PieceModel, ids: list[int]) -> str:
    """Text of a list of ids; bytes that form no valid UTF-8 become replacement characters."""
    text = b"".join(map(model.contents.__getitem__, ids)).decode(errors="replace").replace(SPACE, " ")
    return text[1:] if model.prefix and text.startswith(" ") else text


_ALTERNATIVES = pa.list_(
    pa.struct(
        [
            ("score", pa.float64()),
            ("edits", pa.list_(pa.struct([("at", pa.int32()), ("removed", pa.int32()), ("ids", pa.list_(pa.int32()))]))),
        ]
    )
)


def encoded_batches(batches: Iterator[pa.RecordBatch], encoder: Encoder) -> Iterator[pa.RecordBatch]:
    """Encode batches of ``doc_id, text``. A block's arrays take many times its size, so blocks are small."""
    for rows, data, offsets in text_blocks(batches, "text", max_bytes=1 << 20):
        ids, cuts, scores, others, restored = encoder.encode(data, offsets)
        listed = [
            [{"score": s, "edits": [{"at": a, "removed": r, "ids": i} for a, r, i in edits]} for s, edits in other]
            for other in others
        ]
        yield pa.RecordBatch.from_arrays(
            [
                rows.column(0),
                pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids)),
                pa.array(scores),
                pa.array(listed, _ALTERNATIVES),
                pa.array(restored),
            ],
            ["doc_id", "ids", "score", "alternatives", "restored"],
        )


def encode_documents(docs: DataFrame, model: PieceModel, n: int = N_BEST) -> DataFrame:
    """``(doc_id, ids, score, alternatives, restored)`` for every row.

    ``restored`` tells whether decoding the ids gives the text back. It is false only for
    texts that hold the space marker U+2581 itself or, with a model that has no byte
    pieces, unknown characters. Null texts are encoded like empty ones, repeated rows
    repeatedly; columns other than ``doc_id`` and ``text`` are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded_batches(batches, Encoder(model, n))

    text = F.col("text").cast("string")
    if model.prefix:
        text = F.when(F.length(text) > 0, F.concat(F.lit(" "), text))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        encode,
        "doc_id long, ids array<int>, score double,"
        " alternatives array<struct<score: double, edits: array<struct<at: int, removed: int, ids: array<int>>>>>,"
        " restored boolean",
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``(doc_id, text)`` from ``(doc_id, ids)``; null ids give a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids is None else decode_ids(model, ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def default_model(folder: str | None = None) -> PieceModel:
    """The 32,000-piece model in ``folder``, by default that of environment variable TOKENIZER_DIR."""
    return load_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document with its next best segmentations."""
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_model())
