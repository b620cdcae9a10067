"""Finding benchmark items inside training documents.

A test item is short and a document may be long, so their word sets are never alike as a
whole. Items are therefore partitioned by size. For each partition, documents are read
through overlapping windows about as long as its items: any passage of that length lies
within one window. The windows' MinHash values are compared with those of the items, and
each match is verified by the exact share of the item's shingles found around the window.
Items of a few shingles need all of them, so these are looked up directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import stored
from crashlens.llm.words import ALPHANUMERIC, shingles, split_words, text_slices

SHINGLE = 5
MIN_CONTAINED = 0.8
#: Hash functions of a signature. An item of which MIN_CONTAINED is present shares a fifth or
#: more of its window's shingles, so one in a million is missed.
HASHES = 64
#: Of up to so many shingles, MIN_CONTAINED means all.
FEW = 4
#: Characters of scripts that are written without spaces: Thai, Lao, Khmer, Burmese, kana and Chinese characters.
UNSPACED = "[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF]"
#: Shingles of the smallest windows' halves; each further partition doubles them.
SMALLEST = 8
#: Text of the items that are searched for in one pass over the documents.
PASS_BYTES = 8_000_000

MULTIPLIERS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class SizePartition:
    """Items of up to ``size`` shingles, found by their MinHash values."""

    size: int
    items: list[int]
    values: np.ndarray
    owners: np.ndarray
    filter: np.ndarray

    @classmethod
    def of(cls, size: int, items: list[int], sets: list[np.ndarray]) -> SizePartition:
        signatures = np.array([[(sets[i] * m).min() for m in MULTIPLIERS] for i in items], np.uint64)
        values, owners = signatures.ravel(), np.repeat(items, HASHES)
        order = np.argsort(values, kind="stable")
        bits = 1 << max(16, int(values.size * 32 - 1).bit_length())
        known = np.zeros(bits, bool)
        known[(values & np.uint64(bits - 1)).astype(np.int64)] = True
        return cls(size, items, values[order], owners[order], known)

    def matches(self, minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place among ``minima``, item) of every value that an item has too."""
        place = np.flatnonzero(self.filter[(minima & np.uint64(len(self.filter) - 1)).astype(np.int64)])
        low = np.searchsorted(self.values, minima[place], "left")
        number = np.searchsorted(self.values, minima[place], "right") - low
        at = np.repeat(low - np.cumsum(number) + number, number) + np.arange(number.sum())
        return np.repeat(place, number), self.owners[at]


def word_texts(text: Column) -> Column:
    """Lower-case text in which each character of an unspaced script is a word of its own."""
    return F.regexp_replace(F.lower(text), f"({UNSPACED})", " $1 ")


class ItemIndex:
    """Test items, partitioned by size."""

    def __init__(self, texts: list[str]):
        found, first = shingles(split_words(pa.array(texts, pa.string()), ALPHANUMERIC), SHINGLE)
        self.sets = [np.unique(found[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        by_size: dict[int, list[int]] = defaultdict(list)
        few = [i for i, own in enumerate(self.sets) if 0 < len(own) <= FEW]
        rarest = np.array([self.sets[i][0] for i in few], np.uint64)
        order = np.argsort(rarest, kind="stable")
        self.few, self.few_values = np.array(few, np.int64)[order], rarest[order]
        for i, n in enumerate(np.diff(first).tolist()):
            if len(self.sets[i]) > FEW:
                by_size[max(SMALLEST, 1 << (n - 1).bit_length())].append(i)
        self.partitions = [SizePartition.of(size, items, self.sets) for size, items in sorted(by_size.items())]

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """(text, item, share of the item found, first word of the window), best window first."""
        found, first = shingles(split_words(texts, ALPHANUMERIC), SHINGLE)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        if len(found):
            self._search_few(found, first, best)
        if len(found) and self.partitions:
            self._search_windows(found, first, best)
        for (t, i), (share, at) in sorted(best.items()):
            yield t, i, share, at

    def _search_few(self, found: np.ndarray, first: np.ndarray, best: dict[tuple[int, int], tuple[float, int]]) -> None:
        """Items of a few shingles, wherever one of these stands."""
        low, high = (np.searchsorted(self.few_values, found, side) for side in ("left", "right"))
        for at in np.flatnonzero(low < high).tolist():
            t = int(np.searchsorted(first, at, "right")) - 1
            begin = max(at - 2 * FEW, int(first[t]))
            for i in self.few[low[at] : high[at]].tolist():
                if (t, i) not in best and np.isin(self.sets[i], found[begin : min(at + 2 * FEW, int(first[t + 1]))]).all():
                    best[t, i] = 1.0, begin - int(first[t])

    def _search_windows(self, found: np.ndarray, first: np.ndarray, best: dict[tuple[int, int], tuple[float, int]]) -> None:
        """Larger items, by the MinHash values of windows of their size."""
        # Blocks run on from one text into the next; only the check keeps to one text.
        # A column holds a block, so that minima are taken over whole rows at a time.
        columns = -(-len(found) // self.partitions[-1].size) * self.partitions[-1].size // SMALLEST
        blocks = np.resize(found, columns * SMALLEST).reshape(columns, SMALLEST).T.copy()
        minima = np.stack([(blocks * m).min(0) for m in MULTIPLIERS])
        size = SMALLEST
        for part in self.partitions:
            while size < part.size:
                minima, size = np.minimum(minima[:, ::2], minima[:, 1::2]), 2 * size
            windows = minima.copy()
            np.minimum(minima[:, :-1], minima[:, 1:], out=windows[:, :-1])
            place, item = part.matches(windows.ravel())
            for window, i in set(zip((place % minima.shape[1]).tolist(), item.tolist(), strict=True)):
                at = window * size
                t = max(int(np.searchsorted(first, at, "right")) - 1, 0)
                while t < len(first) - 1 and first[t] < at + 2 * size:
                    around = found[max(at - size, first[t]) : min(at + 3 * size, first[t + 1])]
                    share = np.isin(self.sets[i], around).mean()
                    if share > best.get((t, i), (0.0, 0))[0]:
                        best[t, i] = float(share), max(at - int(first[t]), 0)
                    t += 1


def find_contained_items(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
    min_contained: float = MIN_CONTAINED,
) -> DataFrame:
    """(key, item key, contained, near_word) for every item found in a document.

    An item is found where ``min_contained`` or more of its distinct five-word shingles stand
    within one stretch of a document, letter case and punctuation aside; ``contained`` is that
    share and ``near_word`` the word at which the stretch's window begins. Characters of scripts without spaces count as
    words. Items of fewer than five words are too short to tell and are never found (:func:`too_short` lists them), nor is
    anything in NULL or short texts. Pairs come once,
    with the largest share, also for repeated rows. NULL keys stay, further columns are ignored and empty
    tables give no rows.

    Many items are searched for in several passes, each with a set of items of bounded size. What a pass finds is stored
    before the next one begins, so only one set is held at a time.
    """
    spark = docs.sparkSession
    kind, item_kind = docs.schema[key].dataType.simpleString(), items.schema[item_key].dataType
    wanted = items.select(items[item_key].alias("item"), word_texts(items[item_text]).alias("text")).dropna(subset=["text"]).distinct()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    rows = docs.select(docs[key].alias("key"), word_texts(docs[text]).alias("text"))

    def search_for(own: list) -> DataFrame:
        index = spark.sparkContext.broadcast(ItemIndex([r["text"] for r in own]))
        names = spark.sparkContext.broadcast([r["item"] for r in own])

        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                hits = [h for h in index.value.search(part.column("text")) if h[2] >= min_contained]
                if hits:
                    texts, found, shares, words = zip(*hits, strict=True)
                    item = pa.array([names.value[i] for i in found])
                    yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(texts)), item, pa.array(shares), pa.array(words, pa.int64())], ["key", "item", "contained", "near_word"])

        matches = rows.mapInArrow(search, f"key {kind}, item {item_kind.simpleString()}, contained double, near_word bigint")
        if passes > 1:
            matches = stored(matches, "benchmark-matches")
            index.unpersist()
            names.unpersist()
        return matches

    part_of = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    found = search_for(wanted.where(part_of == 0).collect())
    for number in range(1, passes):
        found = found.union(search_for(wanted.where(part_of == number).collect()))
    best = F.max(F.struct("contained", -F.col("near_word"))).alias("best")
    grouped = found.groupBy("key", "item").agg(best)
    return grouped.select(F.col("key").alias(key), F.col("item").alias(item_key), "best.contained", (-F.col("best.col2")).alias("near_word"))


def too_short(items: DataFrame, item_text: str = "text") -> DataFrame:
    """The items that are never searched for, as they have fewer words than a shingle."""
    words = F.regexp_count(word_texts(items[item_text]), F.lit("[0-9a-z\\x{80}-\\x{10FFFF}]+"))
    return items.where(F.coalesce(words, F.lit(0)) < SHINGLE)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document."""
    docs, items = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_contained_items(docs, items)
