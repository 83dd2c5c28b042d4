"""Toxicity scores from a learned lexicon, with misspellings and the context of each term.

The lexicon holds word beginnings that labelled toxic documents use in many different
contexts and clean ones hardly do. Every distinct word is matched by walking the lexicon's
trie with a Levenshtein automaton. Each kind of match (exact or misspelled, plain or
quoted) has its own weight, learned from the same labels, so quoting a term counts for
less than using it as far as the labels bear that out.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.llm.blocks import SpanHasher, member_table, runs, text_blocks

#: About how many documents of each label the model is trained on.
DOCUMENTS_PER_LABEL = 4_000
#: Characters of a word beginning: the shortest that is counted, and the longest besides whole words.
SHORTEST, LONGEST = 4, 8
#: A term needs this multiple of its share in clean documents, and different contexts in at
#: least this share of the toxic ones, within the two limits.
MIN_LIFT = 10.0
CONTEXT_SHARE = 0.05
FEWEST_CONTEXTS, ENOUGH_CONTEXTS = 3, 15
#: Terms of at least this length are also found with one letter changed, missing, added or swapped.
FUZZY_LENGTH = 5
#: Bytes on either side of a match that tell quotation from use.
CONTEXT = 48
#: Log odds that a text with a match starts from, before its terms are weighed.
PRIOR = -3.0
#: A score from here on counts as toxic.
THRESHOLD = 0.7
#: Distinct words a task remembers before it starts afresh.
MEMORY = 500_000

#: Digits belong to words, since they stand in for letters.
_LETTER = member_table(bytes(c for c in range(256) if c >= 128 or chr(c).isalnum()))
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
_QUOTED_BEFORE = re.compile(rb"""(?:["'(]|\xe2\x80[\x98\x9c\x9e]|\xc2\xab)\s*$|\b(?:said|says|called|word|term|quote[ds]?)\b[^.\n]*$""", re.I)
_QUOTED_AFTER = re.compile(rb"""\s*(?:["')]|\xe2\x80[\x99\x9c\x9d]|\xc2\xbb)""")


@dataclass
class Lexicon:
    """Word beginnings in a trie: ``nodes[k]`` maps a letter to the next node, ``terms[k]`` is the term ending there."""

    words: list[str]
    nodes: list[dict[str, int]] = field(default_factory=lambda: [{}])
    terms: list[int] = field(default_factory=lambda: [-1])

    def __post_init__(self) -> None:
        for term, word in enumerate(self.words):
            node = 0
            for letter in word:
                if letter not in self.nodes[node]:
                    self.nodes[node][letter] = len(self.nodes)
                    self.nodes.append({})
                    self.terms.append(-1)
                node = self.nodes[node][letter]
            self.terms[node] = term

    def match(self, word: str) -> tuple[int, int] | None:
        """``(term, edits)`` of the best term that ``word`` begins with, at most one edit away.

        The states of the automaton are (trie node, letters read, edits made). The whole
        word is followed by ``$``, which terms may end with.
        """
        text, states, best = word + "$", [(0, 0, 0)], None
        seen = set(states)
        while states:
            node, at, edits = states.pop()
            term = self.terms[node]
            if term >= 0 and (not edits or len(self.words[term]) >= FUZZY_LENGTH) and (best is None or (edits, term) < best):
                best = (edits, term)
            if best is not None and best[0] <= edits and not self.nodes[node]:
                continue
            following = self.nodes[node]
            moves = []
            if at < len(text):
                if text[at] in following:
                    moves.append((following[text[at]], at + 1, edits))
                if not edits:
                    moves.append((node, at + 1, 1))
            if not edits:
                for letter, child in following.items():
                    moves.append((child, at, 1))
                    if at < len(text) and letter != text[at]:
                        moves.append((child, at + 1, 1))
                    if at + 1 < len(text) and letter == text[at + 1] and text[at] in self.nodes[child]:
                        moves.append((self.nodes[child][text[at]], at + 2, 1))
            for move in moves:
                if move not in seen:
                    seen.add(move)
                    states.append(move)
        return None if best is None else (best[1], best[0])


def is_quoted(text: bytes, start: int, end: int) -> bool:
    """Whether the word at ``text[start:end]`` stands in quotation marks or follows a reporting word."""
    before = text[max(0, start - CONTEXT) : start]
    marked = _QUOTED_BEFORE.search(before)
    return bool(marked and (marked[0][-1:].isalnum() or marked[0].strip()[:1].isalpha() or _QUOTED_AFTER.match(text, end)))


class Matcher:
    """Finds lexicon terms in blocks of texts and remembers the words it has met."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.lexicon = lexicon
        self._hasher = SpanHasher()
        self._known: dict[int, int] = {}
        # One edit leaves either a term's first two letters or its fourth and fifth as they are.
        self._heads = {word[:2] for word in lexicon.words}
        self._middles = {word[3:5] for word in lexicon.words if len(word) >= FUZZY_LENGTH}

    def _match(self, word: str) -> tuple[int, int] | None:
        text = word + "$"
        if text[:2] in self._heads or not self._middles.isdisjoint((text[2:4], text[3:5], text[4:6])):
            return self.lexicon.match(word)
        return None

    def _code(self, word: bytes) -> int:
        """Twice the term plus the edits, or -1. Digits before a word count as letters only if that helps."""
        text = word.decode(errors="replace").lower()
        found = self._match(text)
        if found is None and text[0].isdigit():
            found = self._match(text.lstrip("0123456789"))
        return -1 if found is None else 2 * found[0] + found[1]

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """``(text, term, kind)`` of every match; kind is edits plus two if quoted."""
        starts, ends = runs(_LETTER[data], offsets)
        if not len(starts):
            return []
        lowered = _LOWER[data]
        hashes, first, which = np.unique(self._hasher(lowered, starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > MEMORY:
            self._known.clear()
        codes = np.empty(len(hashes), np.int64)
        for k, (value, at) in enumerate(zip(hashes.tolist(), first.tolist(), strict=True)):
            code = self._known.get(value)
            if code is None:
                code = self._known[value] = self._code(lowered[starts[at] : ends[at]].tobytes())
            codes[k] = code
        found = []
        matched = np.flatnonzero(codes[which] >= 0)
        texts = np.searchsorted(offsets, starts[matched], "right") - 1
        for word, text in zip(matched.tolist(), texts.tolist(), strict=True):
            low, high = max(offsets[text], starts[word] - CONTEXT), min(offsets[text + 1], ends[word] + CONTEXT)
            quoted = is_quoted(data[low:high].tobytes(), int(starts[word] - low), int(ends[word] - low))
            code = int(codes[which[word]])
            found.append((text, code // 2, code % 2 + 2 * quoted))
        return found


@dataclass
class ToxicityModel:
    """``weights[term, kind]`` in log odds, and the log odds of a text without a match."""

    lexicon: Lexicon
    weights: np.ndarray
    base: float


def _words_in_context(docs: DataFrame) -> DataFrame:
    """``(word, context, toxic)`` for every word of ``(text, toxic)``, without repeats in a document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            toxic = rows.column(rows.schema.get_field_index("toxic")).to_pylist()
            keys: list[str] = []
            contexts: list[int] = []
            labels: list[int] = []
            for k, label in enumerate(toxic):
                words = re.findall(r"[^\W\d_]+", data[offsets[k] : offsets[k + 1]].tobytes().decode(errors="replace").lower())
                pairs = {w + "$": hash_pair(a, w) for a, w in zip(["", *words][: len(words)], words, strict=True)}
                keys += pairs
                contexts += pairs.values()
                labels += [label] * len(pairs)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array(contexts, pa.int64()), pa.array(labels, pa.int32())],
                ["word", "context", "toxic"],
            )

    return docs.mapInArrow(cut, "word string, context long, toxic int")


def hash_pair(before: str, word: str) -> int:
    """A hash of two words that is the same in every process."""
    value = 1469598103934665603
    for byte in f"{before[-4:]} {word}".encode():
        value = (value ^ byte) * 1099511628211 % (1 << 63)
    return value


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Choose terms from ``(text, toxic)``.

    Contexts are counted once, however many copies of a document there are. Of beginnings
    that nest, the shortest is kept unless a longer one covers nearly all its contexts.
    """
    words = _words_in_context(labelled).distinct().persist()
    sizes = {row["toxic"]: row["count"] for row in words.groupBy("toxic").count().collect()}
    ratio = sizes.get(1, 0) / max(1, sizes.get(0, 0))
    documents = labelled.where("toxic = 1").count()
    fewest = min(ENOUGH_CONTEXTS, max(FEWEST_CONTEXTS, round(CONTEXT_SHARE * documents)))
    length = F.length("word")
    lengths = F.array_distinct(
        F.concat(F.sequence(F.lit(SHORTEST), F.greatest(F.lit(SHORTEST), F.least(length, F.lit(LONGEST)))), F.array(length))
    )
    # The terms come from a sample of bounded size, and so does their number.
    counted = (
        words.groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .withColumn("size", F.explode(lengths))
        .groupBy(F.substring("word", F.lit(1), F.col("size")).alias("term"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= fewest) & (F.col("toxic") >= MIN_LIFT * ratio * (F.col("clean") + 1)))
        .where(F.length("term") >= SHORTEST)
    )
    rows = {row["term"]: row["toxic"] for row in counted.collect()}
    words.unpersist()
    ordered = sorted(rows)
    chosen: set[str] = set()
    for term in sorted(rows, key=lambda t: (len(t), t)):
        if any(term[:size] in chosen for size in range(SHORTEST, len(term))):
            continue
        longer = ordered[bisect_left(ordered, term) : bisect_left(ordered, term + chr(0x10FFFF))]
        best = max((t for t in longer if rows[t] >= 0.9 * rows[term]), key=len)
        chosen.add(best)
    return Lexicon(sorted(chosen))


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit lexicon and weights to ``(text, toxic)`` with toxic 0 or 1."""
    lexicon = learn_lexicon(labelled)
    kinds = 4

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for rows, data, offsets in text_blocks(batches, "text"):
            toxic = rows.column(rows.schema.get_field_index("toxic")).to_pylist()
            seen = {(text, term * kinds + kind) for text, term, kind in matcher.hits(data, offsets)}
            feature = [f for _, f in seen] + [-1] * len(toxic)
            labels = [toxic[text] for text, _ in seen] + toxic
            empty = {*range(len(toxic))} - {text for text, _ in seen}
            feature += [-2] * len(empty)
            labels += [toxic[text] for text in empty]
            yield pa.RecordBatch.from_arrays([pa.array(feature, pa.int32()), pa.array(labels, pa.int32())], ["f", "toxic"])

    table = labelled.mapInArrow(count, "f int, toxic int").groupBy("f", "toxic").count().collect()
    counts = {(row["f"], row["toxic"]): row["count"] for row in table}
    totals = [max(1, counts.get((-1, label), 0)) for label in (0, 1)]

    def log_odds(feature: list[int], prior: float) -> float:
        clean, toxic = (sum(counts.get((f, label), 0) for f in feature) for label in (0, 1))
        return float(np.log((toxic + prior) / totals[1]) - np.log((clean + 0.5) / totals[0]))

    weights = np.zeros((max(1, len(lexicon.words)), kinds))
    for kind in range(kinds):
        # A rare kind of match of one term leans on how all terms fare with it, or all that
        # outweigh the prior when used plainly, if there are any.
        strong = np.flatnonzero(weights[: len(lexicon.words), 0] > -PRIOR).tolist()
        shared = log_odds([t * kinds + kind for t in strong or range(len(lexicon.words))], 0.5)
        for term in range(len(lexicon.words)):
            own = sum(counts.get((term * kinds + kind, label), 0) for label in (0, 1))
            trust = own / (own + 5)
            weights[term, kind] = trust * log_odds([term * kinds + kind], 0.5) + (1 - trust) * shared
    # Misspellings and quotations never speak more clearly than the plain term.
    weights = np.minimum(weights, weights[:, :1] * np.array([1.0, 0.8, 0.7, 0.5]))
    return ToxicityModel(lexicon, np.maximum(weights, 0.0), min(-1.0, log_odds([-2], 0.5)))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, n_matches)`` for every row; null and empty texts get the score of a text without a match."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model.lexicon)
        for rows, data, offsets in text_blocks(batches, "text"):
            odds = np.full(rows.num_rows, model.base)
            matches = np.zeros(rows.num_rows, np.int64)
            found = matcher.hits(data, offsets) if model.lexicon.words else []
            for text, _, _ in found:
                odds[text] = PRIOR
                matches[text] += 1
            # Repeating a plain term adds to the evidence, each doubling as much as the first.
            for (text, term, kind), times in Counter(found).items():
                odds[text] += model.weights[term, kind] * (1 if kind else 1 + np.log2(times))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30)))), pa.array(matches)],
                ["doc_id", "score", "n_matches"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double, n_matches long"
    )


def held_out(key: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of their id, whose labels training does not see."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(3)) == 1


def training_sample(docs: DataFrame, labels: DataFrame, per_label: int = DOCUMENTS_PER_LABEL) -> DataFrame:
    """``(text, toxic)`` of about ``per_label`` documents of each label, chosen by a hash of their id."""
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = [
        known.where(
            (F.col("toxic") == label)
            & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < min(1_000_000, per_label * 1_000_000 // max(1, size) + 1))
        )
        for label, size in sizes.items()
    ] or [known]
    sample = chosen[0] if len(chosen) == 1 else chosen[0].union(chosen[1])
    # A sample of bounded size, so it is sent to the documents rather than they to it.
    return docs.join(F.broadcast(sample), "doc_id").select(F.col("text").cast("string"), "toxic")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return score_documents(docs, train(training_sample(docs, labels))).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "n_matches",
    )
