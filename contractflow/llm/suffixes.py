"""Suffix order of a byte array by induced sorting, with queues that spill to disk."""

from __future__ import annotations

import tempfile

import numpy as np

#: Bytes up to which suffixes are told apart; a multiple of eight.
DEPTH = 56


class BucketQueue:
    """A priority queue of suffixes by first byte that keeps the order of arrival within a byte.

    Suffixes arrive in the order of what follows their first byte, so that order is the
    suffix order. Beyond ``memory`` positions the queue moves what it holds to a temporary file.
    """

    def __init__(self, memory: int) -> None:
        self._memory, self._held = memory, 0
        self._parts: list[list] = [[] for _ in range(256)]
        self._file = None

    def push(self, positions: np.ndarray, first_bytes: np.ndarray) -> None:
        """Add suffixes that arrive in this order."""
        if not len(positions):
            return
        order = np.argsort(first_bytes, kind="stable")
        cuts = np.concatenate(([0], np.cumsum(np.bincount(first_bytes, minlength=256))))
        positions = positions[order]
        for byte in np.unique(first_bytes).tolist():
            self._parts[byte].append(positions[cuts[byte] : cuts[byte + 1]])
        self._held += len(positions)
        if self._held > self._memory:
            self._spill()

    def _spill(self) -> None:
        self._file = self._file or tempfile.TemporaryFile()
        self._file.seek(0, 2)
        for parts in self._parts:
            held = [p for p in parts if isinstance(p, np.ndarray)]
            if held:
                joined = np.concatenate(held)
                parts[:] = [p for p in parts if not isinstance(p, np.ndarray)] + [(self._file.tell(), len(joined))]
                self._file.write(joined.tobytes())
        self._held = 0

    def pop(self, byte: int) -> np.ndarray:
        """Take out all suffixes that begin with ``byte`` so far."""
        parts, self._parts[byte] = self._parts[byte], []
        loaded = []
        for part in parts:
            if isinstance(part, tuple):
                self._file.seek(part[0])
                part = np.frombuffer(self._file.read(8 * part[1]), np.int64)
            else:
                self._held -= len(part)
            loaded.append(part)
        return np.concatenate(loaded) if loaded else np.zeros(0, np.int64)


def words_at(text: np.ndarray, shift: int, count: int) -> np.ndarray:
    """The eight bytes from each position on, as numbers in byte order; ``text`` is padded beyond the last."""
    return np.ndarray((count,), ">u8", text, shift, (1,))


def suffix_order(text: np.ndarray, memory: int = 50_000_000) -> np.ndarray:
    """Positions of ``text`` sorted by the ``DEPTH`` bytes from there on, the last position left out.

    ``text`` ends with a zero byte after a non-zero one. Suffixes that begin a rise after a fall are sorted
    directly; each of the others is one byte put before a suffix whose place is known, so
    a pass upwards and one downwards over the bytes induce the rest.
    """
    size = len(text)
    padded = np.concatenate((text, np.zeros(DEPTH + 8, np.uint8)))
    # A position falls if the next different byte is smaller.
    changes = np.flatnonzero(text[1:] != text[:-1])
    ends = np.append(changes, size - 1)
    falls = np.repeat(np.append(text[changes + 1] < text[changes], False), np.diff(np.concatenate(([-1], ends))))
    seeds = np.flatnonzero(falls[:-1] & ~falls[1:]) + 1
    seeds = seeds[np.lexsort([words_at(padded, shift, size)[seeds] for shift in range(DEPTH - 8, -8, -8)])]
    seed_cuts = np.searchsorted(text[seeds], np.arange(257))

    def before(found: np.ndarray, falling: bool) -> np.ndarray:
        found = found[found > 0] - 1
        return found[falls[found] == falling]

    falling: list[np.ndarray] = []
    queue = BucketQueue(memory)
    for byte in range(256):
        own = [np.zeros(0, np.int64)]
        while len(found := queue.pop(byte)):
            own.append(found)
            previous = before(found, True)
            queue.push(previous, text[previous])
        falling.append(np.concatenate(own))
        previous = before(seeds[seed_cuts[byte] : seed_cuts[byte + 1]], True)
        queue.push(previous, text[previous])
    rising: list[np.ndarray] = [np.zeros(0, np.int64)] * 256
    queue = BucketQueue(memory)
    for byte in range(255, -1, -1):
        own = [np.zeros(0, np.int64)]
        while len(found := queue.pop(byte)):
            own.append(found)
            previous = before(found, False)
            queue.push(previous, text[previous])
        rising[byte] = np.concatenate(own)[::-1]
        previous = before(falling[byte][::-1], False)
        queue.push(previous, text[previous])
    return np.concatenate([part for pair in zip(falling, rising, strict=True) for part in pair])
