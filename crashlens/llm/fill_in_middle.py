"""Rearranging documents so that a model learns to fill in their middle.

A document is cut at two random places into prefix, middle and suffix, and the middle moves to
the end. Cuts lie between units: words with the white space before them. To find the end of
the n-th unit without listing all units, a text's bytes are divided into fixed blocks, and a
Fenwick tree keeps how many units end and how many code points begin in each. Descending
the tree gives the block of a cut; only that block is then searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import SPACED, text_bytes, text_slices

#: Bytes of text in a block.
BLOCK_BYTES = 2048
#: What precedes prefix, suffix and middle. Texts that hold one of these stay as they are.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


class BlockTree:
    """Prefix sums of unit ends and code points over the blocks of one text."""

    def __init__(self, unit_ends: np.ndarray, points: np.ndarray):
        """``unit_ends`` marks the last byte of each unit, ``points`` the first of each code point."""
        self.unit_ends, self.points = unit_ends, points
        starts = np.arange(0, len(points), BLOCK_BYTES)
        counts = [np.add.reduceat(marks, starts, dtype=np.int64).tolist() if len(starts) else [] for marks in (unit_ends, points)]
        self.units, self.chars = [0, *counts[0]], [0, *counts[1]]
        for i in range(1, len(self.units)):
            parent = i + (i & -i)
            if parent < len(self.units):
                self.units[parent] += self.units[i]
                self.chars[parent] += self.chars[i]

    def cut(self, units: int) -> tuple[int, int]:
        """(bytes, code points) up to the end of the first ``units`` units."""
        if not units:
            return 0, 0
        block, chars, step = 0, 0, 1 << len(self.units).bit_length()
        while step := step >> 1:
            if block + step < len(self.units) and self.units[block + step] < units:
                block += step
                units -= self.units[block]
                chars += self.chars[block]
        start = block * BLOCK_BYTES
        end = start + int(np.flatnonzero(self.unit_ends[start : start + BLOCK_BYTES])[units - 1]) + 1
        return end, chars + int(np.count_nonzero(self.points[start:end]))


def draws(seed: int, key: object) -> list[int]:
    """Four numbers below 2^32 that depend on seed and key alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearranged(keys: pa.Array, texts: pa.Array, rate: int, suffix_first: int, seed: int) -> Iterator[tuple]:
    """(units, form, code points of prefix, of middle, output) of every text."""
    data, offsets = text_bytes(texts)
    last = np.zeros(len(data), bool)
    last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    inside = SPACED[data] > 0
    unit_ends = last.copy()
    unit_ends[:-1] |= inside[:-1] & ~inside[1:]
    points = (data & 0xC0) != 0x80
    for i, key in enumerate(keys.to_pylist()):
        own = slice(offsets[i], offsets[i + 1])
        text, n = data[own].tobytes(), int(np.count_nonzero(unit_ends[own]))
        first, second, chosen, order = draws(seed, key)
        if not text or chosen % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            yield n, "plain", None, None, text
            continue
        tree = BlockTree(unit_ends[own], points[own])
        (begin, before), (end, until) = sorted(tree.cut(h % (n + 1)) for h in (first, second))
        prefix, middle, suffix = PREFIX + text[:begin], MIDDLE + text[begin:end], SUFFIX + text[end:]
        if order % 100 < suffix_first:
            yield n, "spm", before, until - before, suffix + prefix + middle
        else:
            yield n, "psm", before, until - before, prefix + suffix + middle


def fill_in_middle(
    docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, n, form, prefix_chars, middle_chars, output) for every row of ``docs``.

    ``rate`` percent of the texts are rearranged, and ``suffix_first`` percent of these begin with the suffix
    (``form`` spm; else psm). n counts the units: words with the ASCII white space before them, and white space
    at the end. The cuts follow from a hash of seed and key, so a repeated task makes the same; rows that repeat a key are
    cut by the same draws. Empty texts and those that hold a marker are ``plain``: the output is the text itself,
    and prefix_chars and middle_chars are NULL. A NULL text counts as an empty one, a NULL key as an empty key. Further columns are
    ignored and an empty table gives no rows.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = ["key", "n", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def rearrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            keys = part.column("key")
            columns = zip(*rearranged(keys, part.column("text"), rate, suffix_first, seed), strict=True)
            made = [pa.array(values, type) for values, type in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([keys, *made], names)

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return rows.mapInArrow(rearrange, schema).withColumnRenamed("key", key)


def restored(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``."""
    parts = F.split(output, "<[PSM]>")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged, with digests of the output and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
