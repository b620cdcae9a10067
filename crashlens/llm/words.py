"""Hashed words of Arrow text columns, computed for whole batches at once.

The text operators of this package run inside ``mapInArrow`` tasks. They need
the words of every text as 64-bit hashes rather than as Python strings, so
this module finds word borders and word hashes with NumPy on the UTF-8 bytes
of a batch. Which bytes belong to words is given by a 256-entry table, which
covers every word definition built from ASCII ranges plus "anything beyond
ASCII". A NULL text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; one longer text is still handled whole.
SLICE_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
#: A fixed random 64-bit code for every byte value.
_CODES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**63, 256, dtype=np.uint64)


def byte_table(separators: Iterable[int]) -> np.ndarray:
    """Token kind of every byte: 0 for separators, 1 for the rest."""
    table = np.ones(256, np.uint8)
    table[list(separators)] = 0
    return table


#: Words are separated by the ASCII white space characters alone.
SPACED = byte_table([0x20, *range(0x09, 0x0E)])
#: Words are runs of digits, letters and characters beyond ASCII.
ALPHANUMERIC = byte_table([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: As ALPHANUMERIC, but runs of punctuation are tokens too.
WORDS_AND_MARKS = np.where(SPACED == 1, 2 - ALPHANUMERIC, 0).astype(np.uint8)
WORDS_AND_MARKS[:0x20] = 0
#: Lines: everything between line feeds.
LINES = byte_table([0x0A])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _powers(name: str, n: int) -> np.ndarray:
    """The first n powers of the multiplier ("up") or of its inverse ("down")."""
    if len(_POWERS[name]) < n:
        base = _MULTIPLIER if name == "up" else pow(_MULTIPLIER, -1, 2**64)
        size = max(n, 2 * len(_POWERS[name]), 2 * SLICE_BYTES)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS[name][:n]


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``hashes`` has one value a word, ``begin`` and ``end`` its bytes within
    ``data``; the words of text i are those from ``first[i]`` to ``first[i + 1]``
    and its bytes those from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def word(self, i: int) -> str:
        return self.data[self.begin[i] : self.end[i]].tobytes().decode("utf-8", "replace")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offsets of each); NULL is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, kinds: np.ndarray, lower: bool = True) -> Words:
    """Words of every text; a word ends where the kind of byte changes.

    ``lower`` makes A-Z equal to a-z, both for the kinds and for the hashes.
    """
    data, offsets = text_bytes(texts)
    n = len(data)
    if lower:
        kinds = kinds[_LOWER]
    kind = kinds[data]
    border = np.zeros(n + 1, bool)
    border[offsets] = True
    border[n] = True
    if n:
        border[1:n] |= kind[1:] != kind[:-1]
    inside = kind > 0
    begin = np.flatnonzero(border[:n] & inside)
    end = np.flatnonzero(border[1:] & inside) + 1
    codes = _CODES[_LOWER] if lower else _CODES
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[data] * _powers("up", n), out=sums[1:])
    hashes = (sums[end] - sums[begin]) * _powers("down", n + 1)[begin]
    hashes = mix(hashes + (end - begin).astype(np.uint64))
    return Words(hashes, begin, end, np.searchsorted(begin, offsets), data, offsets)


def shingles(words: Words, size: int, whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every run of ``size`` words, first run of each text).

    A text with fewer words has no run or, with ``whole``, one of all its
    words; a text without words never has one.
    """
    n, counts = len(words.hashes), words.counts()
    runs = np.maximum(counts - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(runs)])
    joined = np.zeros(max(n - size + 1, 0), np.uint64)
    for k in range(size):
        joined = joined * np.uint64(_MULTIPLIER) + words.hashes[k : k + len(joined)]
    starts = np.repeat(words.first[:-1] - first[:-1], runs) + np.arange(first[-1])
    found = mix(joined[starts]) if len(starts) else np.zeros(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < size)) if whole else []
    if len(short):
        values = []
        for i in short:
            value = 0
            for h in words.hashes[words.first[i] : words.first[i + 1]]:
                value = (value * _MULTIPLIER + int(h)) % 2**64
            values.append((value + int(counts[i])) % 2**64)
        found = np.insert(found, first[short], mix(np.array(values, np.uint64)))
        runs[short] = 1
        first = np.concatenate([[0], np.cumsum(runs)])
    return found, first


def run_hashes(words: Words, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each run of words from ``begin`` to before ``end``, whatever its length."""
    n = len(words.hashes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * _powers("up", n), out=sums[1:])
    return mix((sums[end] - sums[begin]) * _powers("down", n + 1)[begin] + (end - begin).astype(np.uint64))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about SLICE_BYTES of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
