"""Find benchmark items that leaked into documents, reworded ones included.

Retrieval is latent-semantic. Passages of all documents are TF-IDF vectors over the
words of the benchmark; one distributed pass sketches their covariance, from which a
randomised singular value decomposition gives the latent space. Passages whose cosine
to an item is high in that space are then compared with it word by word: the longest
common subsequence decides clear cases, and the item's answer the reworded ones. An item
longer than a passage is retrieved by its parts and compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.llm.blocks import SPACES, HashIndex, SpanHasher, array_blocks, member_table, runs, summed_array, text_blocks

#: Words in a cell; a passage is WINDOW consecutive cells and starts at every cell.
CELL = 16
WINDOW = 3
#: Dimensions of the latent space.
RANK = 128
#: Words in more than this share of all cells say little about an item, and count only if it has no rarer ones.
COMMON = 0.01
#: So many of the rarest words of an item, or of each part of a long one, count whatever their share: a leak makes its own words common.
RAREST = 12
MIN_COSINE = 0.35
#: Least length of a passage's projection on an item, as a share of the item's own length: two shared words are no copy.
MIN_PROJECTION = 0.35
#: Share of an item's words that a passage has in the same order: a copy, or a rewording that needs the answer too.
COPY_SHARE = 0.7
REWORDED_SHARE = 0.5
#: Rare words that stand for an answer which is neither given nor to be read off the last sentence.
ANSWER_WORDS = 5
#: Benchmark items handled at a time, which bounds what is sent to every task; a long one counts once per PART_CHARACTERS.
ITEMS_PER_PASS = 20_000
PART_CHARACTERS = 300
#: Texts searched at once. Their arrays take many times this size.
BLOCK_BYTES = 1 << 20

_PUNCTUATION = bytes(c for c in range(0x21, 0x7F) if not chr(c).isalnum())
_WORD = ~member_table(SPACES + _PUNCTUATION + bytes(range(9)) + bytes(range(0x0E, 0x20)) + b"\x7f")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class _Items:
    """Benchmark items as arrays of word hashes, and their vocabulary."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    answer_given: list[bool]
    vocabulary: np.ndarray

    def parts(self) -> Iterator[tuple[int, np.ndarray]]:
        """Each item's number with the places in the vocabulary of its words, in even parts no longer than a passage."""
        for k, words in enumerate(self.words):
            for part in np.array_split(np.searchsorted(self.vocabulary, words), -(-len(words) // (CELL * WINDOW))):
                yield k, part


def _words(data: np.ndarray, offsets: np.ndarray, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and where each text's words begin in them."""
    lowered = _LOWER[data]
    starts, ends = runs(_WORD[lowered], offsets)
    return hasher(lowered, starts, ends), np.searchsorted(starts, offsets)


def _load_items(rows: list) -> _Items:
    hasher = SpanHasher()

    def hashed(text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode(), np.uint8)
        return _words(data, np.array([0, len(data)]), hasher)[0]

    def answer(text: str | None) -> str:
        parts = [p for p in (text or "").replace("\n", ". ").replace("?", ".").split(".") if p.strip()]
        return parts[-1] if parts else ""

    kept = [(row, words) for row in rows if len(words := hashed(row["text"]))]
    return _Items(
        [row["item_id"] for row, _ in kept],
        [words for _, words in kept],
        [hashed(row["answer"] or answer(row["text"])) for row, _ in kept],
        [bool(row["answer"]) for row, _ in kept],
        np.unique(np.concatenate([np.zeros(0, np.uint64), *(words for _, words in kept)])),
    )


def _cells(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First cell of each text (cells of different texts never share a passage), and each word's cell."""
    counts = np.diff(places)
    first = np.concatenate(([0], np.cumsum(-(-counts // CELL) + WINDOW - 1)))
    inner = np.arange(places[-1]) - np.repeat(places[:-1], counts)
    return first, np.repeat(first[:-1], counts) + inner // CELL


def _over_passages(sums: np.ndarray) -> np.ndarray:
    """Sum over the cells of the passage that starts at each cell."""
    padded = np.concatenate((sums, np.zeros((WINDOW - 1, *sums.shape[1:]), sums.dtype)))
    return sum(padded[k : k + len(sums)] for k in range(WINDOW))


def _passage_sums(vectors: np.ndarray, words: np.ndarray, cells: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Sums of word vectors in the ``wanted`` passages; ``cells`` is in ascending order."""
    near = np.zeros(len(wanted) + WINDOW - 1, bool)
    for k in range(WINDOW):
        near[k : k + len(wanted)] |= wanted
    keep = near[cells]
    words, cells = words[keep], cells[keep]
    row = np.cumsum(near) - 1
    sums = np.zeros((int(near.sum()) + WINDOW, vectors.shape[1]), np.float32)
    if len(cells):
        heads = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
        rank = np.arange(len(cells)) - np.repeat(heads, np.diff(np.append(heads, len(cells))))
        for turn in range(int(rank.max()) + 1):  # a cell occurs once in each turn
            own = rank == turn
            sums[row[cells[own]]] += vectors[words[own]]
    # Cells of a wanted passage follow each other in ``near`` and so in ``sums``.
    first = row[: len(wanted)][wanted]
    return sum(sums[first + k] for k in range(WINDOW))


def _passage_frequencies(docs: DataFrame, items: _Items) -> tuple[np.ndarray, float]:
    """In how many cells of all documents each benchmark word stands, and the number of cells."""
    index = HashIndex(items.vocabulary)
    size = len(items.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, totals = SpanHasher(), np.zeros(size + 1)
        for _, data, offsets in text_blocks(batches, "text", BLOCK_BYTES):
            hashes, places = _words(data, offsets, hasher)
            first, cells = _cells(places)
            found = index.find(hashes)
            known = found >= 0
            found, cells = found[known], cells[known]
            order = np.argsort(found.astype(np.uint16) if size < 1 << 16 else found, kind="stable")
            found, cells = found[order], cells[order]
            fresh = np.concatenate(([True], (found[1:] != found[:-1]) | (cells[1:] != cells[:-1])))[: len(found)]
            totals[:size] += np.bincount(found[fresh], minlength=size)
            totals[size] += first[-1] - (WINDOW - 1) * (len(offsets) - 1)
        yield array_blocks(totals)

    totals = summed_array(docs.select("text").mapInArrow(count, "block int, content binary"), (size + 1,))
    return totals[:size], totals[size]


def _word_weights(items: _Items, counts: np.ndarray, cells: float) -> np.ndarray:
    """Weight of each vocabulary word by its rarity; 0 for common words that no item depends on."""
    kept = counts <= max(COMMON * cells, 50)
    for _, part in items.parts():
        own = np.unique(part)
        kept[own[np.argsort(counts[own], kind="stable")[:RAREST]]] = True
    return np.where(kept, np.log1p((cells + 2) / (counts + 1)), 0.0)


def _set_rare_answers(items: _Items, counts: np.ndarray, cells: float) -> None:
    """Let an item's last few rare words be its answer where its last sentence is all of it or has only common words."""
    for k, words in enumerate(items.words):
        if items.answer_given[k]:
            continue
        shares, answer = (counts[np.searchsorted(items.vocabulary, part)] for part in (words, items.answers[k]))
        if len(answer) == len(words) or (answer > max(COMMON * cells, 50)).all():
            items.answers[k] = words[shares <= np.median(shares)][-ANSWER_WORDS:]


def _latent_space(docs: DataFrame, items: _Items, weights: np.ndarray, rank: int) -> np.ndarray:
    """Latent vector of each vocabulary word times its weight, by a one-pass randomised SVD.

    The decomposed matrix holds every document passage and, weighted up, every benchmark
    item, so that each item is represented whatever the corpus holds.
    """
    index = HashIndex(items.vocabulary)
    size = len(weights)
    width = min(rank + 8, size)
    probe = np.linalg.qr(np.random.default_rng(7).standard_normal((size, width)))[0]
    weighted = (probe * weights[:, None]).astype(np.float32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = SpanHasher(), np.zeros((size, width))
        for _, data, offsets in text_blocks(batches, "text"):
            hashes, places = _words(data, offsets, hasher)
            first, cells = _cells(places)
            found = index.find(hashes)
            known = np.flatnonzero(found >= 0)
            known = known[weights[found[known]] > 0]
            if not len(known):
                continue
            found, cells = found[known], cells[known]
            # A single benchmark word does not tell which words go together.
            several = _over_passages(np.bincount(cells, minlength=first[-1])) >= 2
            passages = _passage_sums(weighted, found, cells, several)
            own = several[cells]
            found, cells = found[own], (np.cumsum(several) - 1)[cells[own]]
            if not len(found):
                continue
            order = np.argsort(found, kind="stable")
            heads = np.flatnonzero(np.concatenate(([True], np.diff(found[order]) != 0)))
            total[found[order[heads]]] += np.add.reduceat(passages[cells[order]], heads, axis=0)
        yield array_blocks(total * weights[:, None])

    gathered = summed_array(docs.select("text").mapInArrow(sketch, "block int, content binary"), (size, width))
    own = np.zeros((size, width))
    for _, part in items.parts():
        np.add.at(own, part, weighted[part].sum(axis=0))
    own *= weights[:, None]
    gathered += own * (10 * max(np.linalg.norm(gathered), 1.0) / max(np.linalg.norm(own), 1e-9))
    values, vectors = np.linalg.eigh((probe.T @ gathered + gathered.T @ probe) / 2)
    strong = values > max(values.max(), 0) * 1e-9
    half = gathered @ (vectors[:, strong] / np.sqrt(values[strong]))
    singular = np.linalg.svd(half, full_matrices=False)[0][:, :rank]
    return (singular * weights[:, None]).astype(np.float32)


def common_subsequence(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common subsequence, with one machine word per 64 cells or more."""
    places: dict[int, int] = {}
    for k, word in enumerate(left.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(left)) - 1
    row = full
    for word in right.tolist():
        matches = places.get(word, 0)
        if matches:
            both = row & matches
            row = ((row + both) | (row - both)) & full
    return len(left) - row.bit_count()


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class Retriever:
    """Searches whole texts for the items of one benchmark block."""

    items: _Items
    latent: np.ndarray

    def __post_init__(self) -> None:
        self._index = HashIndex(self.items.vocabulary)
        self._lengths = np.linalg.norm(self.latent, axis=1)
        owners, parts = zip(*self.items.parts(), strict=True)
        self._owners = np.array(owners)
        queries = np.stack([self.latent[part].sum(axis=0) for part in parts])
        self._queries = _unit(queries)
        self._least = MIN_PROJECTION * np.maximum(np.linalg.norm(queries, axis=1), 1e-6)
        self._hasher = SpanHasher()

    def __getstate__(self) -> dict:
        return {"items": self.items, "latent": self.latent}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def search(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, float, float]]:
        """``(text, item, share of the item's words found in order, cosine)``, best passage of each pair."""
        hashes, places = _words(data, offsets, self._hasher)
        first, cells = _cells(places)
        found = self._index.find(hashes)
        known = np.flatnonzero(found >= 0)
        known = known[self._lengths[found[known]] > 0]
        found, cells = found[known], cells[known]
        # No projection is longer than the word vectors laid end to end.
        reach = _over_passages(np.bincount(cells, self._lengths[found], minlength=first[-1]))
        wanted = reach >= self._least.min()
        passages = _passage_sums(self.latent, found, cells, wanted)
        chosen = np.flatnonzero(wanted)
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for part in range(0, len(chosen), 8192):
            some, vectors = chosen[part : part + 8192], passages[part : part + 8192]
            projections = vectors @ self._queries.T
            lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
            near = (projections >= self._least) & (projections >= MIN_COSINE * lengths[:, None])
            # Neighbouring passages near one long item are compared with it together.
            places_near: dict[tuple[int, int, int], tuple[int, int, float]] = {}
            for k, query in zip(*np.nonzero(near), strict=True):
                item = int(self._owners[query])
                text = int(np.searchsorted(first, some[k], "right")) - 1
                cell = int(some[k] - first[text])
                key = (text, item, cell // max(1, len(self.items.words[item]) // (4 * CELL)))
                low, high, cosine = places_near.get(key, (cell, cell, 0.0))
                places_near[key] = (min(low, cell), max(high, cell), max(cosine, float(projections[k, query] / lengths[k])))
            for (text, item, _), (low, high, cosine) in places_near.items():
                share = self._share(hashes, places, text, low, high, item)
                if share > best.get((text, item), (0.0, 0.0))[0]:
                    best[text, item] = (share, cosine)
        return [(*pair, *scores) for pair, scores in sorted(best.items())]

    def _share(self, hashes: np.ndarray, places: np.ndarray, text: int, low: int, high: int, item: int) -> float:
        """Share of the item found near the passages from cell ``low`` to ``high``, or 0 if neither it nor the answer suffices."""
        words = self.items.words[item]
        start = places[text] + max(0, low * CELL - len(words))
        region = hashes[start : min(places[text + 1], places[text] + (high + WINDOW) * CELL + len(words))]
        share = common_subsequence(words, region) / len(words)
        if share >= COPY_SHARE:
            return share
        answer = self.items.answers[item]
        has_answer = len(answer) and common_subsequence(answer, region) >= 0.8 * len(answer)
        return share if share >= REWORDED_SHARE and has_answer else 0.0


def fit_retrievers(docs: DataFrame, benchmark: DataFrame, rank: int = RANK) -> Iterator[Retriever]:
    """A retriever for each block of ``ITEMS_PER_PASS`` benchmark items.

    ``benchmark`` has ``item_id`` and ``text``, and may have ``answer``; without one, an
    item's last sentence or, if that does not tell it apart, its last rare words stand for it. Items without a word are left out.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text"), answer.alias("answer"))
    parts = items.agg(F.sum(F.greatest(F.lit(1.0), F.length("text") / PART_CHARACTERS))).first()[0] or 0
    blocks = int(-(-parts // ITEMS_PER_PASS))
    for block in range(blocks):
        own = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        loaded = _load_items(items.where(own).collect())
        if not loaded.ids:
            continue
        counts, cells = _passage_frequencies(docs, loaded)
        _set_rare_answers(loaded, counts, cells)
        yield Retriever(loaded, _latent_space(docs, loaded, _word_weights(loaded, counts, cells), rank))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, share, cosine)`` for every benchmark item found in a document.

    Null and empty texts contain nothing; repeated rows give repeated results; an empty
    benchmark or corpus gives no rows. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    item_type = benchmark.schema["item_id"].dataType
    schema = f"doc_id long, item_id {item_type.simpleString()}, share double, cosine double"
    result = docs.sparkSession.createDataFrame([], schema)
    for retriever in fit_retrievers(docs, benchmark):

        def find(batches: Iterator[pa.RecordBatch], retriever: Retriever = retriever) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in text_blocks(batches, "text", BLOCK_BYTES):
                if found := retriever.search(data, offsets):
                    texts, items, shares, cosines = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows.column(0).take(pa.array(texts)),
                            pa.array([retriever.items.ids[k] for k in items]),
                            pa.array(shares),
                            pa.array(cosines),
                        ],
                        ["doc_id", "item_id", "share", "cosine"],
                    )

        result = result.union(docs.mapInArrow(find, schema))
    return result


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark item; all columns stay as they are."""
    result = docs
    for retriever in fit_retrievers(docs.select(F.col("text").cast("string")), benchmark):

        def clean(batches: Iterator[pa.RecordBatch], retriever: Retriever = retriever) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in text_blocks(batches, "text", BLOCK_BYTES):
                keep = np.ones(rows.num_rows, bool)
                keep[[text for text, *_ in retriever.search(data, offsets)]] = False
                yield rows.filter(pa.array(keep))

        result = result.mapInArrow(clean, docs.schema)
    return result


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the evidence for each."""
    return find_leaks(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
