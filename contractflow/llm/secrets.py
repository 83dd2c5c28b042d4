"""Find credentials in texts by their form, and by how random their characters look.

Fixed patterns find key assignments, cloud access keys and long hexadecimal strings.
Other long tokens are scored by two character Markov models, one of random strings and
one of ordinary identifiers and words. Their log-likelihood ratio decides. Both models
are trained on tokens that the fixed patterns label in a bounded sample of documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.llm.blocks import array_blocks, member_table, runs, summed_array, text_blocks

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{16,}")
_KEYWORDS = (b"passw", b"secret", b"token", b"api")
_HEX_DIGITS = bytes(1 if chr(c) in "0123456789abcdef" else 0 for c in range(256))

_TOKEN = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_IN_TOKEN = member_table(_TOKEN)
_STATES = len(_TOKEN) + 1
_STATE = np.zeros(256, np.int64)
_STATE[np.frombuffer(_TOKEN, np.uint8)] = np.arange(1, _STATES)
#: Lower case, upper case, digits and the rest.
_KIND = np.array([1 if chr(c).islower() else 2 if chr(c).isupper() else 3 if chr(c).isdigit() else 0 for c in range(128)] + [0] * 128)
#: Shortest token that the Markov models judge, and the ratio (natural log) from which it counts as random.
MIN_TOKEN = 20
MIN_RATIO = 18.0
#: About how many documents the models are trained on.
TRAINING_DOCUMENTS = 20_000
REPLACEMENT = b"[REDACTED]"


def fixed_spans(text: bytes) -> list[tuple[int, int, int, int, int]]:
    """``(start, kind, end, secret start, secret end)`` in bytes of what the fixed patterns find."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _KEYWORDS):
        found += [(m.start(), 0, m.end(), *m.span(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end(), *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    if b"\1" * 16 in text.translate(_HEX_DIGITS):
        found += [(m.start(), 2, m.end(), *m.span()) for m in _HEX.finditer(text)]
    return found


def _transitions(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State pairs of the characters of some tokens, and where each token begins among them."""
    sizes = ends - starts
    begins = np.cumsum(sizes) - sizes
    at = np.repeat(starts - begins, sizes) + np.arange(int(sizes.sum()))
    states = _STATE[data[at]]
    before = np.concatenate(([0], states[:-1]))
    before[begins] = 0
    return before * _STATES + states, begins


def train(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Log-likelihood ratio of every character transition, random strings against ordinary tokens.

    The sample is drawn by a hash of the text, so it does not depend on partitioning.
    What the fixed patterns find is labelled random. Other tokens of the same documents
    are labelled ordinary if they have at least six characters and rarely change between
    lower case, upper case and digits, which keeps unlabelled secrets out.
    """
    total = docs.count()
    parts = max(1, total // documents)
    sample = docs.select(F.col("text").cast("string").alias("text")).where(
        F.pmod(F.xxhash64("text"), F.lit(parts)) == 0
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, _STATES * _STATES))
        for _, data, offsets in text_blocks(batches, "text"):
            secret = np.zeros(len(data) + 1, bool)
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                for *_, start, end in fixed_spans(data[a:b].tobytes()):
                    secret[a + start : a + end] = True
            starts, ends = runs(_IN_TOKEN[data], offsets)
            keep = ends - starts >= 6
            starts, ends = starts[keep], ends[keep]
            labelled = secret[starts]
            kinds = _KIND[data]
            changes = np.concatenate(([0], np.cumsum(kinds[1:] != kinds[:-1]), [0]))
            plain = ~labelled & (3 * (changes[ends - 1] - changes[starts]) <= ends - starts)
            for label, own in enumerate((plain, labelled)):
                pairs, _ = _transitions(data, starts[own], ends[own])
                totals[label] += np.bincount(pairs, minlength=_STATES * _STATES)
        yield array_blocks(totals)

    ordinary, random = summed_array(sample.mapInArrow(count, "block int, content binary"), (2, _STATES, _STATES))

    def chances(counts: np.ndarray, weight: float, overall: np.ndarray) -> np.ndarray:
        return (counts + weight * overall) / (counts.sum(axis=1, keepdims=True) + weight)

    # Secrets draw on all characters alike, so few examples lean on the uniform distribution;
    # after a character that is rare in ordinary tokens, their overall frequencies count.
    uniform = np.full(_STATES, 1 / (_STATES - 1))
    overall = (ordinary.sum(axis=0) + 1) / (ordinary.sum() + _STATES)
    return (np.log(chances(random, 500.0, uniform)) - np.log(chances(ordinary, 20.0, overall))).ravel()


def find_spans(ratios: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> list[list[tuple[int, int, int, int, int]]]:
    """Sorted spans of each text as in ``fixed_spans``, with random tokens that no other span touches."""
    found = [fixed_spans(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    starts, ends = runs(_IN_TOKEN[data], offsets)
    keep = ends - starts >= MIN_TOKEN
    starts, ends = starts[keep], ends[keep]
    if len(starts):
        pairs, begins = _transitions(data, starts, ends)
        high = np.flatnonzero(np.add.reduceat(ratios[pairs], begins) >= MIN_RATIO)
        texts = np.searchsorted(offsets, starts[high], "right") - 1
        for text, a, b in zip(texts.tolist(), starts[high].tolist(), ends[high].tolist(), strict=True):
            a, b = a - int(offsets[text]), b - int(offsets[text])
            if all(b <= start or end <= a for start, _, end, *_ in found[text]):
                found[text].append((a, 3, b, a, b))
    for spans in found:
        spans.sort()
    return found


def _listed(text: np.ndarray, spans: list[tuple[int, int, int, int, int]]) -> tuple[str, str]:
    """``kind:start:end`` of the spans of the fixed patterns, and of all; offsets count code points."""
    if not spans:
        return "", ""
    points = np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)))
    parts = [(kind, f"{KINDS[kind]}:{points[start]}:{points[end]}") for start, kind, end, *_ in spans]
    return ",".join(p for kind, p in parts if kind < 3), ",".join(p for _, p in parts)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Counts and places of secrets in every row of ``docs``.

    Null texts count as empty and have none. Repeated rows are reported repeatedly.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ratios = train(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            found = find_spans(ratios, data, offsets)
            listed = [_listed(data[a:b], s) for a, b, s in zip(offsets[:-1], offsets[1:], found, strict=True)]
            counts = [np.bincount([kind for _, kind, *_ in spans], minlength=len(KINDS)) for spans in found]
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    *columns[:3],
                    pa.array([hashlib.sha256(base.encode()).hexdigest() for base, _ in listed]),
                    pa.array([spans for _, spans in listed]),
                    columns[3],
                ],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"],
            )

    return docs.mapInArrow(
        scan,
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long",
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; rows, other columns and null texts stay as they are."""
    ratios = train(docs)
    place = docs.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            found = find_spans(ratios, data, offsets)
            if any(found):
                texts = rows.column(place).to_pylist()
                for k, spans in enumerate(found):
                    if spans:
                        texts[k] = _redacted(data[offsets[k] : offsets[k + 1]].tobytes(), spans)
                rows = rows.set_column(place, rows.schema.field(place), pa.array(texts, rows.schema.field(place).type))
            yield rows

    return docs.mapInArrow(redact, docs.schema)


def _redacted(text: bytes, spans: list[tuple[int, int, int, int, int]]) -> str:
    parts, done = [], 0
    for start, end in sorted((start, end) for *_, start, end in spans):
        if start >= done:
            parts += [text[done:start], REPLACEMENT]
        done = max(done, end)
    return b"".join([*parts, text[done:]]).decode()


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
