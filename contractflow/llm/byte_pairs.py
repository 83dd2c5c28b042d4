"""Byte-pair encoding in batched merge rounds, and decoding.

The symbols of many words lie in one flat array. Each round finds all neighbouring
pairs by binary search over the sorted keys of the merge table, picks the pair of the
lowest rank in every word and merges it wherever it stands in that word. Words without a
known pair are done. Only words that a task has not met before go through the rounds.

Texts are normalised and split into words by the rules of the tokenizer file, once for
each distinct stretch between spaces.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contractflow.llm.blocks import text_blocks

#: Stretches a task remembers before it starts afresh.
MEMORY = 200_000
_NONE = 1 << 40


class BytePairModel:
    """Merge table and rules of a byte-level BPE tokenizer, from the JSON text of its file.

    The file's rules lower-case texts, drop white space and find words by a pattern.
    """

    def __init__(self, content: str) -> None:
        self.content = content
        rules = json.loads(content)
        model = rules["model"]
        vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.names = {k: name for name, k in (vocabulary | self.special).items()}
        steps = [step["type"] for step in rules["normalizer"]["normalizers"]]
        split, *rest = rules["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or not split["invert"] or [r["type"] for r in rest] != ["ByteLevel"]:
            raise ValueError("unsupported rules in the tokenizer file")
        self._word = regex.compile(split["pattern"]["Regex"])
        tokenizer = Tokenizer.from_str(content)
        self._normalizer, self._splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or r"(?!)")

        # Each byte is one character; the last one of a word may have a symbol of its own.
        suffix = model.get("end_of_word_suffix") or ""
        single = [name for name in vocabulary if len(name) == 1]
        self._inner, self._last = np.zeros((2, max(map(ord, single)) + 1), np.int64)
        for name in single:
            self._inner[ord(name)], self._last[ord(name)] = vocabulary[name], vocabulary[name + suffix]

        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._size = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self._size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, 0)
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)

    def __reduce__(self):
        return BytePairModel, (self.content,)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word begins. Words are not empty."""
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self._inner[letters]
        symbols[ends - 1] = self._last[letters[ends - 1]]
        word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        ranks = self._pair_ranks(symbols, word, np.arange(len(symbols)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            active = lowest < _NONE
            done.append((word[~active], symbols[~active]))
            symbols, word, ranks, lowest = symbols[active], word[active], ranks[active], lowest[active]
            left = np.flatnonzero(ranks == lowest)
            # In a run like "aaaa" the pairs overlap: every second one counts, from the left.
            runs = np.flatnonzero(np.diff(left, prepend=-2) != 1)
            place = np.arange(len(left)) - np.repeat(runs, np.diff(runs, append=len(left)))
            left = left[place % 2 == 0]
            symbols[left] = self._merged[ranks[left]]
            stays = np.ones(len(symbols), bool)
            stays[left + 1] = False
            symbols, word, ranks = symbols[stays], word[stays], ranks[stays]
            changed = left - np.arange(len(left))
            changed = np.concatenate((changed, changed[changed > 0] - 1))
            ranks[changed] = self._pair_ranks(symbols, word, changed)
        found, ids = (np.concatenate(parts) for parts in zip(*done, strict=True)) if done else np.zeros((2, 0), np.int64)
        order = np.argsort(found, kind="stable")
        return ids[order], np.searchsorted(found[order], np.arange(len(words) + 1))

    def _pair_ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that begin at these positions."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] * self._size + symbols[after]
        found = np.searchsorted(self._keys, keys)
        known = (self._keys[found] == keys) & (word[at] == word[after]) & (after > at)
        return np.where(known, self._ranks[found], _NONE)

    def encode(self, stretches: list[bytes]) -> list[bytes]:
        """Ids of texts without inner spaces, packed as little-endian unsigned 32-bit numbers."""
        # Words are str, special tokens are bytes, so that equal spellings stay apart.
        parts: list[list[str | bytes]] = []
        for stretch in stretches:
            text, own, begin = stretch.decode(), [], 0
            for found in self._special.finditer(text) if any(name in text for name in self.special) else ():
                own += [*self._split(text[begin : found.start()]), found[0].encode()]
                begin = found.end()
            parts.append(own + self._split(text[begin:]))
        words = list({word for own in parts for word in own if isinstance(word, str)})
        ids, starts = self.merge(words)
        packed, places = ids.astype("<u4").tobytes(), (4 * starts).tolist()
        known: dict[str | bytes, bytes] = {name.encode(): k.to_bytes(4, "little") for name, k in self.special.items()}
        known.update(zip(words, (packed[a:b] for a, b in zip(places[:-1], places[1:], strict=True)), strict=True))
        return [b"".join(map(known.__getitem__, own)) for own in parts]

    def _split(self, text: str) -> list[str]:
        if text.isascii() and text.isprintable():
            return self._word.findall(text.lower())  # such bytes stand for themselves
        return [word for word, _ in self._splitter.pre_tokenize_str(self._normalizer.normalize_str(text))]

def load_model(path: str) -> BytePairModel:
    """Read a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return BytePairModel(file.read())


def encode_documents(docs: DataFrame, model: BytePairModel) -> DataFrame:
    """``(doc_id, ids binary)`` for every row: packed little-endian unsigned 32-bit ids.

    Null texts are encoded like empty ones, repeated rows repeatedly; columns other than
    ``doc_id`` and ``text`` are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, bytes] = {}
        for rows, data, offsets in text_blocks(batches, "text", max_bytes=1 << 20):
            content = data.tobytes()
            texts = [content[a:b].split() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            if len(known) > MEMORY:
                known.clear()
            new = list({stretch for text in texts for stretch in text}.difference(known))
            known.update(zip(new, model.encode(new), strict=True))
            ids = [b"".join(map(known.__getitem__, text)) for text in texts]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids binary"
    )


def decode_documents(encoded: DataFrame, model: BytePairModel) -> DataFrame:
    """``(doc_id, ids, text)`` from ``(doc_id, ids)``.

    The text is the names of the ids, joined by spaces: such files have no decoder.
    """
    names = model.names

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                ids = (np.frombuffer(row.as_buffer(), "<u4").tolist() for row in part.column(1))
                texts = pa.array([" ".join(map(names.__getitem__, own)) for own in ids], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def document_tokens(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Number of ids of every document, with checksums of the ids and of the decoded text.

    The tokenizer file is taken from ``folder``, by default that of environment variable
    TOKENIZER_DIR.
    """
    model = load_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), model)
    return decode_documents(encoded, model).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"),
    )
