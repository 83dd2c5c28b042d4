"""Licences of files, from their own notices or those of the directories above them.

Lines, short texts and all stretches as long as a template, across line breaks, are compared
with licence notices by the cosine of sparse TF-IDF vectors. A text is looked at only around
words without which no notice can be reached, which loses nothing. Long texts are also
compared with the full licence texts. A file without a notice of its own takes the licence of the nearest
directory above it that has a licence file, found by joins on paths.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from importlib.resources import files as package_files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contractflow.llm.blocks import array_blocks, summed_array, text_blocks

#: Usual notices and openings of licence texts, by SPDX identifier.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the software without restriction.",
    ],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal."],
    "Proprietary": ["All rights reserved."],
}
#: Says only that there is no licence, so any licence found beside it counts instead.
RESERVED = "Proprietary"
MIN_COSINE = 0.75
#: Names of files whose licence covers their directory.
LICENSE_FILE = r"(?i)(^|/)(LICEN[CS]E|COPYING)([.-][^/]*)?$"
#: Texts up to this many words are also compared as a whole.
WHOLE_TEXT_WORDS = 60

_WORD = re.compile(r"[a-z0-9]+")
_BYTE_WORD = re.compile(rb"[a-z0-9]+")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _cosine(template: dict[str, float], vector: dict[str, float]) -> float:
    return sum(value * vector.get(word, 0.0) for word, value in template.items())


def _sliding_sums(values: np.ndarray, size: int) -> np.ndarray:
    sums = np.concatenate(([0.0], np.cumsum(values)))
    return sums[size:] - sums[:-size]


@cache
def full_texts() -> dict[str, list[str]]:
    """Words of whole licence texts, by SPDX identifier."""
    folder = package_files("contractflow.llm") / "license_texts"
    return {f.name.removesuffix(".txt"): _words(f.read_text("utf-8")) for f in sorted(folder.iterdir(), key=lambda f: f.name)}


class TemplateIndex:
    """TF-IDF vectors of the templates, and the words that a near text cannot do without."""

    def __init__(self, weights: dict[str, float], templates: dict[str, list[str]] = TEMPLATES) -> None:
        self.weights = weights
        self.vectors = [(name, self._vector(_words(text))) for name, texts in templates.items() for text in texts]
        self.sizes = [len(_words(text)) for texts in templates.values() for text in texts]
        self.full = [(name, self._vector(words), len(words)) for name, words in full_texts().items()]
        needed: set[str] = set()
        for _, vector in self.vectors:
            # Without the heaviest words, what is left of a template is too short for the least cosine.
            left = 1.0
            for word in sorted(vector, key=lambda w: (-vector[w], w)):
                if left < MIN_COSINE**2:
                    break
                needed.add(word)
                left -= vector[word] ** 2
        self.needed = frozenset(needed)
        self._needed_bytes = {word.encode() for word in needed}

    def _vector(self, words: list[str]) -> dict[str, float]:
        rare = max(self.weights.values(), default=1.0)
        vector: dict[str, float] = {}
        for word in words:
            vector[word] = vector.get(word, 0.0) + self.weights.get(word, rare)
        length = sum(v * v for v in vector.values()) ** 0.5
        return {word: value / length for word, value in vector.items()} if length else {}

    def _lines(self, lowered: bytes) -> list[tuple[int, int]]:
        """Start and end of every line that holds a needed word."""
        lines = set()
        for word in self._needed_bytes.intersection(_BYTE_WORD.findall(lowered)):
            at = lowered.find(word)
            while at >= 0:
                after = at + len(word)
                if lowered[at - 1 : at].isalnum() or lowered[after : after + 1].isalnum():
                    at = lowered.find(word, at + 1)
                    continue
                end = lowered.find(b"\n", after)
                end = len(lowered) if end < 0 else end
                lines.add((lowered.rfind(b"\n", 0, at) + 1, end))
                at = lowered.find(word, end)
        return sorted(lines)

    def best(self, text: bytes) -> tuple[str, float] | None:
        """The licence whose notice or full text is nearest to some part of the text."""
        lowered = text.lower()
        lines = self._lines(lowered)
        parts = [_words(lowered[a:b].decode(errors="replace")) for a, b in lines]
        if len(lines) > 1 and len(lowered) < 40 * WHOLE_TEXT_WORDS:
            parts.append(_words(lowered.decode(errors="replace"))[: WHOLE_TEXT_WORDS + 1])
        found: dict[str, float] = {}
        for words in parts:
            for part in self._sentences(words):
                vector = self._vector(part)
                for name, template in self.vectors:
                    found[name] = max(found.get(name, 0.0), _cosine(template, vector))
        if lines:
            words = _words(lowered.decode(errors="replace"))
            for (name, template), size in zip(self.vectors, self.sizes, strict=True):
                found[name] = max(found.get(name, 0.0), self._nearest_stretch(words, template, size))
            for name, template, size in self.full:
                if len(words) >= size // 2:
                    found[name] = max(found.get(name, 0.0), self._nearest_stretch(words, template, size, 1))
        near = [(name != RESERVED, round(cosine, 9), name) for name, cosine in found.items() if cosine >= MIN_COSINE]
        if not near:
            return None
        _, cosine, name = max(near, key=lambda n: n[:2])
        return name, cosine

    def _nearest_stretch(self, words: list[str], template: dict[str, float], size: int, tries: int | None = None) -> float:
        """Best cosine of ``size`` consecutive words, or of the ``tries`` stretches that share most with the template."""
        rare = max(self.weights.values(), default=1.0)
        weights = np.array([self.weights.get(word, rare) for word in words])
        shared = np.array([template.get(word, 0.0) for word in words]) * weights
        size = min(size, len(words))
        dots, squares = (_sliding_sums(x, size) for x in (shared, weights**2))
        # Repeated words only lengthen a vector, so no cosine is above this bound.
        bounds = dots / np.sqrt(np.maximum(squares, 1e-12))
        best = 0.0
        for first in np.argsort(-(dots if tries else bounds), kind="stable")[:tries].tolist():
            if bounds[first] < max(MIN_COSINE, best):
                break
            best = max(best, _cosine(template, self._vector(words[first : first + size])))
        return best

    def _sentences(self, words: list[str]) -> Iterator[list[str]]:
        """The words as a whole and, if they are many, each stretch as long as a template."""
        yield words
        at = [k for k, word in enumerate(words) if word in self.needed]
        for size in sorted({sum(1 for _ in template) for _, template in self.vectors}):
            if len(words) > size:
                for first in sorted({max(0, k - shift) for k in at for shift in (0, size // 2, size - 1)}):
                    yield words[first : first + size]


def word_weights(files: DataFrame) -> dict[str, float]:
    """Inverse document frequency, over all of ``files``, of the words in the templates."""
    words = sorted({word for texts in TEMPLATES.values() for text in texts for word in _words(text)}.union(*full_texts().values()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, known = np.zeros(len(words) + 1), {word.encode(): k for k, word in enumerate(words)}
        for _, data, offsets in text_blocks(batches, "text"):
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                for word in known.keys() & {*_BYTE_WORD.findall(data[a:b].tobytes().lower())}:
                    totals[known[word]] += 1
            totals[-1] += len(offsets) - 1
        yield array_blocks(totals)

    counted = files.select("text").mapInArrow(count, "block int, content binary")
    totals = summed_array(counted, (len(words) + 1,))
    return {word: float(np.log((totals[-1] + 2) / (n + 1))) for word, n in zip(words, totals[:-1], strict=True)}


def detect_notices(files: DataFrame) -> DataFrame:
    """``files`` with columns ``notice`` (a licence or null) and ``cosine`` instead of ``text``."""
    index = TemplateIndex(word_weights(files))
    kept = [c for c in files.columns if c != "text"]
    place = files.columns.index("text")

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            found = [index.best(data[a:b].tobytes()) or (None, None) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            others = rows.remove_column(place)
            yield pa.RecordBatch.from_arrays(
                [*others.columns, pa.array([n for n, _ in found], pa.string()), pa.array([c for _, c in found], pa.float64())],
                [*kept, "notice", "cosine"],
            )

    schema = ", ".join(f"`{c}` {files.schema[c].dataType.simpleString()}" for c in kept)
    return files.mapInArrow(detect, f"{schema}, notice string, cosine double")


def _directory(path: str) -> Column:
    """The path up to its last slash; the empty string for the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def file_licenses(files: DataFrame) -> DataFrame:
    """``(path, license, cosine, inherited_from)`` for every row of ``files (path, text)``.

    ``inherited_from`` is the directory whose licence file decides, null for a file with
    its own notice. If a directory has several licence files, the best match counts and
    then the first licence by name. A null path inherits nothing; null and empty texts
    have no notice; repeated rows are reported repeatedly. Other columns are ignored.
    """
    noticed = detect_notices(files.select(F.col("path").cast("string"), F.col("text").cast("string")))
    noticed = noticed.withColumn("directory", _directory("path")).checkpoint()
    covered = (
        noticed.where(F.col("path").rlike(LICENSE_FILE) & F.col("notice").isNotNull())
        .groupBy("directory")
        .agg(F.min_by("notice", F.struct(-F.col("cosine"), "notice")).alias("license"))
        .select(F.col("directory").alias("above"), "license")
    )
    # Every directory once, however many files it holds, with all directories above it.
    parts = F.split("directory", "/")
    depths = F.sequence(F.lit(0), F.when(F.col("directory") == "", 0).otherwise(F.size(parts)))
    nearest = (
        noticed.where("path IS NOT NULL")
        .select("directory")
        .distinct()
        .select("directory", F.explode(F.transform(depths, lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above"))
        .join(covered, "above")
        .groupBy("directory")
        .agg(F.max_by(F.struct("above", "license"), F.length("above")).alias("from"))
        .checkpoint()
    )
    own = F.col("notice").isNotNull()
    return noticed.join(nearest, "directory", "left").select(
        "path",
        F.coalesce("notice", "from.license").alias("license"),
        "cosine",
        F.when(~own, F.col("from.above")).alias("inherited_from"),
    )
