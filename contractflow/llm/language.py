"""Language identification with n-gram filters that answer for all languages at once.

Every slot of a Bloom filter holds one bit per language, so a lookup is the bitwise AND
of a few slots and returns the set of languages whose texts use the n-gram. A text gets
the language with the largest share of its n-grams, after the number of chance hits
expected from how full that language's filter is has been taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.llm.blocks import text_blocks

#: Bytes in an n-gram, slots of the filter (a power of two), and lookups per n-gram.
GRAM = 4
SLOT_BITS = 20
LOOKUPS = 2
#: About how many training documents are read per language.
DOCUMENTS_PER_LANGUAGE = 3_000
#: An n-gram belongs to a language if it is at least this frequent there, relative to where it is most frequent.
MIN_RELATIVE = 0.25
MIN_COUNT = 3
MAX_LANGUAGES = 64
UNDETERMINED = "und"

_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
#: Lower-cased ASCII letters and all bytes of other characters; anything else separates words.
_LETTER = np.array([ord(chr(c).lower()) if c < 128 and chr(c).isalpha() else c if c >= 128 else 32 for c in range(256)], np.uint8)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams that lie within a text, and where each text's begin."""
    letters = _LETTER[data].astype(np.uint64)
    count = max(0, len(data) - GRAM + 1)
    grams = np.zeros(count, np.uint64)
    for k in range(GRAM):
        grams = grams << np.uint64(8) | letters[k : k + count]
    inside = np.ones(count, bool)
    for k in range(1, GRAM):
        across = offsets[1:-1] - k
        inside[across[(across >= 0) & (across < count)]] = False
    inside &= grams != np.uint64(int.from_bytes(b" " * GRAM, "big"))
    places = np.concatenate(([0], np.cumsum(inside)))[np.minimum(offsets, count)]
    return grams[inside], places


@dataclass
class LanguageFilter:
    """``slots`` has one bit per language of ``languages``, the most frequent one first."""

    languages: list[str]
    slots: np.ndarray

    def __post_init__(self) -> None:
        bits = np.arange(len(self.languages), dtype=np.uint64)
        full = np.array([np.count_nonzero(self.slots >> b & np.uint64(1)) for b in bits]) / len(self.slots)
        self._chance = full**LOOKUPS

    def identify(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the language of each text, and its share among all languages' corrected counts."""
        grams, places = _grams(data, offsets)
        found = np.full(len(grams), np.uint64(2**64 - 1))
        for factor in _FACTORS[:LOOKUPS]:
            found &= self.slots[grams * factor >> np.uint64(64 - SLOT_BITS)]
        total = np.diff(places)
        counts = np.empty((len(total), len(self.languages)))
        for k in range(len(self.languages)):
            hits = np.concatenate(([0], np.cumsum(found >> np.uint64(k) & np.uint64(1), dtype=np.int64)))
            own = hits[places[1:]] - hits[places[:-1]]
            counts[:, k] = np.maximum(0, own - total * self._chance[k]) / max(1e-9, 1 - self._chance[k])
        if not self.languages:
            return np.zeros(len(total), int), np.zeros(len(total))
        best = counts.argmax(axis=1)
        sums = counts.sum(axis=1)
        return best, np.where(sums > 0, counts.max(axis=1) / np.maximum(sums, 1e-9), 0.0)


def _padded(text: str = "text") -> Column:
    """The text between spaces, so that short words and word ends form n-grams too."""
    return F.concat(F.lit("  "), F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit("  ")).alias("text")


def train_filter(docs: DataFrame) -> LanguageFilter:
    """Fit the filter to ``docs``, whose ``lang`` is not null.

    About ``DOCUMENTS_PER_LANGUAGE`` documents of each language are read, chosen by a hash
    of their text. Beyond ``MAX_LANGUAGES`` languages the rarest are left out.
    """
    sizes = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    if not sizes:
        return LanguageFilter([], np.zeros(1 << SLOT_BITS, np.uint64))
    languages = [row["lang"] for row in sizes]
    shares = F.create_map(
        *[F.lit(x) for r in sizes for x in (r["lang"], min(1_000_000, DOCUMENTS_PER_LANGUAGE * 1_000_000 // r["count"] + 1))]
    )
    positions = F.create_map(*[F.lit(x) for k, lang in enumerate(languages) for x in (lang, k)])
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.try_element_at(shares, F.col("lang"))).select(
        F.element_at(positions, F.col("lang")).alias("language"), _padded()
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            grams, places = _grams(data, offsets)
            language = np.repeat(rows.column(0).to_numpy(), np.diff(places)).astype(np.uint64)
            keys, counts = np.unique(grams | language << np.uint64(8 * GRAM), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    table = (
        sample.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)
    ).toPandas()
    keys, counts = table["key"].to_numpy(np.uint64), table["n"].to_numpy(np.float64)
    language = (keys >> np.uint64(8 * GRAM)).astype(int)
    grams, which = np.unique(keys & np.uint64((1 << 8 * GRAM) - 1), return_inverse=True)
    share = counts / np.maximum(np.bincount(language, counts, len(languages)), 1)[language]
    most = np.zeros(len(grams))
    np.maximum.at(most, which, share)
    keep = share >= MIN_RELATIVE * most[which]
    slots = np.zeros(1 << SLOT_BITS, np.uint64)
    bits = np.uint64(1) << language[keep].astype(np.uint64)
    for factor in _FACTORS[:LOOKUPS]:
        np.bitwise_or.at(slots, grams[which[keep]] * factor >> np.uint64(64 - SLOT_BITS), bits)
    return LanguageFilter(languages, slots)


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``.

    A null text and a text without a letter are ``und`` with score 0. A text with letters
    but no known n-gram gets the most frequent training language with score 0.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            best, score = model.identify(data, offsets)
            # Bytes of other characters may be signs, so texts without ASCII letters are looked at one by one.
            plain = np.concatenate(([0], np.cumsum((_LETTER[data] != 32) & (data < 128))))
            lettered = plain[offsets[1:]] > plain[offsets[:-1]]
            for k in np.flatnonzero(~lettered):
                lettered[k] = any(map(str.isalpha, data[offsets[k] : offsets[k + 1]].tobytes().decode(errors="replace")))
            known = lettered & bool(model.languages)
            names = np.array([*model.languages, UNDETERMINED], object)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                    pa.array(np.where(known, score, 0.0)),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), _padded()).mapInArrow(
        identify, "doc_id long, lang_pred string, score double"
    )


def held_out(key: str = "doc_id", parts: int = 5, part: int = 0) -> Column:
    """A fixed share of the documents, by a checksum of their id, that training does not see."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(parts)) == part


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of those with a known language."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train_filter(docs.where("lang IS NOT NULL AND text IS NOT NULL").where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
