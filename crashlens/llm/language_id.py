"""Language identification by words first, then by ever shorter letter groups.

Words that are frequent in some language are scored by their log frequency in each
language. Any other word is scored by the letter groups it is made of: groups of
four letters if one of them is known, else of three, two and one. Both tables hold
only entries above a fixed share of a language's text, so the model has a bounded
size however large the corpus it is counted from.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import stored
from crashlens.llm.words import byte_table, mix, split_words, text_slices

UNKNOWN = "und"
#: Letter groups from longest to shortest; order 0 stands for whole words.
ORDERS = (4, 3, 2, 1)
#: Entries below this share of a language's words or groups are left out, which
#: bounds each table to its inverse for each language.
MIN_SHARE = 2e-5
#: Words are runs of ASCII letters and characters beyond ASCII.
LETTERS = byte_table([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Counts held by a task before they are added up.
HELD = 2_000_000


@dataclass
class Tally:
    """Adds up counts by 64-bit key."""

    keys: list[np.ndarray] = field(default_factory=list)
    counts: list[np.ndarray] = field(default_factory=list)
    held: int = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts)
        self.held += len(keys)
        if self.held > HELD:
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if len(self.keys) > 1:
            keys, inverse = np.unique(np.concatenate(self.keys), return_inverse=True)
            counts = np.bincount(inverse, np.concatenate(self.counts), len(keys)).astype(np.int64)
            self.keys, self.counts, self.held = [keys], [counts], 0
        return self.keys[0], self.counts[0]


def spelt(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(code points of all words, the word of each); a space marks each border."""
    text = np.frombuffer("".join([f" {w} " for w in words]).encode("utf-32-le", "replace"), np.uint32)
    return text.astype(np.uint64), np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64) + 2)


def letter_groups(text: np.ndarray, owner: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, word) of every group of ``order`` letters within a spelt word."""
    n = max(len(text) - order + 1, 0)
    value = np.full(n, order, np.uint64)
    for k in range(order):
        value = value * np.uint64(0x9E3779B97F4A7C15) + text[k : k + n]
    inside = owner[:n] == owner[order - 1 : order - 1 + n]
    if order == 1:
        inside &= text != 0x20
    return mix(value[inside]), owner[:n][inside]


def language_counts(docs: DataFrame) -> DataFrame:
    """(lang, part, key, n): counts of words (part 0) and letter groups by language."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies: dict[tuple[str, int], Tally] = defaultdict(Tally)
        for part in text_slices(batches):
            words = split_words(part.column("text"), LETTERS)
            langs = part.column("lang").to_pylist()
            owner = words.owner()
            for lang in sorted(set(langs)):
                own = np.flatnonzero(np.array([x == lang for x in langs])[owner])
                if not len(own):
                    continue
                keys, first, counts = np.unique(words.hashes[own], return_index=True, return_counts=True)
                tallies[lang, 0].add(keys, counts)
                spelling = spelt([words.word(i) for i in own[first]])
                for order in ORDERS:
                    groups, word = letter_groups(*spelling, order)
                    keys, inverse = np.unique(groups, return_inverse=True)
                    tallies[lang, order].add(keys, np.bincount(inverse, counts[word], len(keys)).astype(np.int64))
        for (lang, order), tally in tallies.items():
            keys, counts = tally.total()
            for at in range(0, len(keys), 100_000):
                some = keys[at : at + 100_000].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(some)), pa.array(np.full(len(some), order, np.int32)), pa.array(some), pa.array(counts[at : at + 100_000])],
                    ["lang", "part", "key", "n"],
                )

    parts = docs.mapInArrow(count, "lang string, part int, key bigint, n bigint")
    return parts.groupBy("lang", "part", "key").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Log frequencies by language: for each part its sorted keys and their scores."""

    langs: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]

    def look_up(self, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(whether each key is known, its row of scores)."""
        known, scores = self.tables[part]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return known[at] == keys, scores[at]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Summed log frequency of each text's words in every language."""
        words = split_words(texts, LETTERS)
        if not len(words.hashes):
            return np.zeros((len(texts), len(self.langs)))
        keys, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        known, scores = self.look_up(0, keys)
        scores[~known] = 0
        left = np.flatnonzero(~known)
        for order in ORDERS:
            if not len(left):
                break
            groups, word = letter_groups(*spelt([words.word(i) for i in first[left]]), order)
            seen, values = self.look_up(order, groups)
            number = np.bincount(word[seen], minlength=len(left))
            for lang in range(len(self.langs)):
                total = np.bincount(word[seen], values[seen, lang], len(left))
                scores[left, lang] = total / np.maximum(number, 1)
            left = left[number == 0]
        sums = np.zeros((len(texts), len(self.langs)))
        for lang in range(len(self.langs)):
            sums[:, lang] = np.bincount(words.owner(), scores[inverse, lang], len(texts))
        return sums


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", min_share: float = MIN_SHARE) -> LanguageModel | None:
    """Count words and letter groups of all labelled texts and keep the frequent ones.

    Rows without text or language are left out; None if no row is left.
    """
    rows = docs.select(F.lower(docs[text]).alias("text"), docs[lang].cast("string").alias("lang")).dropna()
    counts = stored(language_counts(rows), "language-counts")
    totals = counts.groupBy("lang", "part").agg(F.sum("n").alias("total"))
    frequent = counts.join(F.broadcast(totals), ["lang", "part"]).where(F.col("n") >= min_share * F.col("total"))
    # A key kept for one language needs its count in every language.
    kept = counts.join(frequent.select("part", "key").distinct(), ["part", "key"]).toArrow().to_pandas()
    size = {(r["lang"], r["part"]): r["total"] for r in totals.collect()}
    if not size:
        return None
    langs = sorted({k[0] for k in size}, key=lambda x: (-size.get((x, 0), 0), x))
    tables = {}
    for part in (0, *ORDERS):
        own = kept[kept["part"] == part]
        keys, row = np.unique(own["key"].to_numpy().view(np.uint64), return_inverse=True)
        found = np.full((len(keys), len(langs)), 0.5)
        found[row, own["lang"].map(langs.index).to_numpy(int)] += own["n"].to_numpy()
        found /= np.array([size.get((x, part), 0) + 1 for x in langs])
        tables[part] = (keys, np.log(found)) if len(keys) else (np.zeros(1, np.uint64), np.zeros((1, len(langs))))
    return LanguageModel(langs, tables)


def identify_languages(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score) for every row of ``docs``.

    ``score`` is the share of the chosen language in the likelihood of all. A text
    that is NULL or has no letter gets ``und`` and score 0, as does every text if
    there is no model. Between equal languages the one with more training text wins.
    Repeated rows and NULL keys stay, further columns are ignored and an empty table
    gives no rows.
    """
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(batches):
            texts = part.column("text")
            written = [t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()]
            if model is None:
                langs, shares = [UNKNOWN] * len(texts), np.zeros(len(texts))
            else:
                scores = model.score(texts)
                best = scores.argmax(1)
                shares = 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1) * written
                langs = [model.langs[b] if w else UNKNOWN for b, w in zip(best, written, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(langs, pa.string()), pa.array(shares)], ["key", "lang_pred", "score"])

    rows = docs.select(docs[key].alias("key"), F.lower(docs[text]).alias("text"))
    return rows.mapInArrow(identify, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them.

    The documents whose hashed id leaves the remainder 1 are held out of training.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
