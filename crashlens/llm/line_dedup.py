"""Removing passages that other documents have already.

A passage counts as repeated wherever it begins and ends, also inside lines. Comparing every
run of ``min_words`` words would take a row for each word of the corpus, so neighbouring runs
are first put together: those whose smallest short run (their anchor) is the same one make a
stretch. Equal runs have equal anchors. Stretches that have an earlier equal are repeated as a
whole; among the different ones, only those with a common anchor can share runs, and only their
runs are compared one by one. Whole lines are compared too, so that short repeated lines go
along with the passages that they touch. The places that were cut out are kept as offsets into
the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import stored
from crashlens.llm.words import SPACED, Words, run_hashes, split_words, text_slices

#: Words of the shortest repeated passage that is removed.
MIN_WORDS = 50

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


def line_places(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(first word, word after the last) of every line that has words."""
    line = np.searchsorted(np.flatnonzero(words.data == 0x0A), words.begin)
    new = np.ones(len(line), bool)
    new[1:] = line[1:] != line[:-1]
    new[words.first[:-1][words.counts() > 0]] = True
    begin = np.flatnonzero(new)
    return begin, np.append(begin[1:], len(line))[: len(begin)]


def stretches(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, word after the last, hash of the anchor) of every stretch.

    Each run of ``min_words`` words lies in one stretch, and equal runs never lie in the same one.
    """
    short = max(min_words // 4, 1)
    at = np.arange(max(len(words.hashes) - short + 1, 0))
    hashes = run_hashes(words, at, at + short)
    least, width, wanted = (hashes & _HIGH) | at.astype(np.uint64), 1, min_words - short + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    runs = np.maximum(words.counts() - min_words + 1, 0)
    begin = np.arange(runs.sum()) + np.repeat(words.first[:-1] - np.cumsum(runs) + runs, runs)
    anchor = (least[begin] & _LOW).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(new[1:], len(anchor))[: len(new)] - 1
    return begin[new], begin[last] + min_words, hashes[anchor[new]]


def cut_words(text: str, repeated: Iterable[Sequence[int]], min_words: int) -> tuple[str, list[dict[str, int]]]:
    """Text without its long repeated passages, and their (begin, end) offsets.

    ``repeated`` has the (first word, word after the last) of what was seen earlier; neighbours
    make one passage. A passage takes the white space after it along, and its line break if it
    began its line.
    """
    passages: list[list[int]] = []
    for begin, end in sorted(repeated):
        if passages and begin <= passages[-1][1]:
            passages[-1][1] = max(end, passages[-1][1])
        else:
            passages.append([begin, end])
    passages = [p for p in passages if p[1] - p[0] >= min_words]
    if not passages:
        return text, []
    words = [(0, 0), *(found.span() for found in _WORD.finditer(text)), (len(text), len(text))]
    spans, kept, last = [], [], 0
    for first, after in passages:
        (_, before), (begin, _), (_, end), (follows, _) = words[first], words[first + 1], words[after], words[after + 1]
        new_line = first == 0 or "\n" in text[before:begin]
        if new_line:
            begin = text.rfind("\n", before, begin) + 1
        line_break = text.find("\n", end, follows)
        end = follows if line_break < 0 else line_break + new_line
        spans.append({"begin": begin, "end": end})
        kept.append(text[last:begin])
        last = end
    return "".join([*kept, text[last:]]), spans


def _first_places(runs: DataFrame, *more: Column) -> DataFrame:
    """The first place of every run of words, its length and how often it was seen."""
    first = F.min(F.struct("_own", "begin")).alias("first")
    return runs.groupBy("digest").agg(first, F.max(F.col("end") - F.col("begin")).alias("words"), F.count("*").alias("n"), *more)


def _seen_before(runs: DataFrame, firsts: DataFrame, min_words: int) -> DataFrame:
    """(_own, begin, end) of the runs of words with an earlier equal.

    Where words repeat at once, as in a refrain, their first ``min_words`` stay.
    """
    again = firsts.where("n > 1").select("digest", "first", "words")
    later = runs.select("digest", "_own", "begin").join(again, "digest").where(F.struct("_own", "begin") != F.col("first"))
    beyond = F.greatest("begin", F.col("first.begin") + F.least("words", F.lit(min_words)))
    begin = F.when(F.col("first._own") == F.col("_own"), beyond).otherwise(F.col("begin"))
    return later.select("_own", begin.alias("begin"), (F.col("begin") + F.col("words")).alias("end"))


def _places(frame: DataFrame, name: str) -> DataFrame:
    """The (begin, end) of each document's runs as one column."""
    return frame.groupBy(F.col("_own").alias("_other")).agg(F.collect_set(F.struct("begin", "end")).alias(name))


def drop_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", rank: str | None = None, min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` without passages that an earlier text, or the same one before, has.

    Every run of ``min_words`` or more words that occurs earlier goes, wherever it begins or
    ends. Whole lines that occur earlier count as repeated too, and neighbouring ones go if they
    have ``min_words`` together. Letter case and the amount of white space make no difference.

    All columns stay; ``text`` is cut and ``removed`` lists the (begin, end) offsets of what was
    cut from the original. The row with the smallest ``rank`` (the key by default) keeps a
    passage, then the smallest key. A NULL text stays NULL with nothing removed. Rows equal in
    rank, key and text count as one, so none of them loses what only they have. NULL keys come
    first. An own column called ``removed`` is replaced, and an empty table gives no rows.
    """
    order = [F.col(f"_row.{rank}").alias("rank")] if rank else []
    own = F.struct(*order, F.col(f"_row.{key}").alias("key"), F.xxhash64(F.col(f"_row.{text}")).alias("text"))
    rows = docs.select(F.struct("*").alias("_row")).select("_row", own.alias("_own"))
    lowered = rows.select("_own", F.lower(f"_row.{text}").alias("text"))
    owner = rows.schema["_own"].dataType.simpleString()

    def table(part: pa.RecordBatch, words: Words, begin: np.ndarray, end: np.ndarray, **more: pa.Array) -> pa.RecordBatch:
        """Runs of words with their places counted from the start of their text."""
        text_of = np.searchsorted(words.first, begin, "right") - 1
        digest, start = run_hashes(words, begin, end), words.first[text_of]
        columns = {"_own": part.column("_own").take(pa.array(text_of)), "digest": digest.view(np.int64), "begin": begin - start, "end": end - start}
        return pa.RecordBatch.from_pydict(columns | more)

    def units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words(part.column("text"), SPACED)
            begin, end = line_places(words)
            # Stretches cover the longer lines.
            short = end - begin < min_words
            begin, end = begin[short], end[short]
            yield table(part, words, begin, end, anchor=pa.nulls(len(begin), pa.int64()))
            begin, end, anchor = stretches(words, min_words)
            yield table(part, words, begin, end, anchor=pa.array(anchor.view(np.int64)))

    def single_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words(part.column("text"), SPACED)
            places = part.column("_places")
            inner = places.flatten()
            start = np.repeat(words.first[:-1], places.value_lengths().to_numpy())
            begin, end = (inner.field(i).to_numpy() + start for i in (0, 1))
            runs = end - begin - min_words + 1
            at = np.arange(runs.sum()) + np.repeat(begin - np.cumsum(runs) + runs, runs)
            yield table(part, words, at, at + min_words)

    run = f"_own {owner}, digest bigint, begin bigint, end bigint"
    found = stored(lowered.mapInArrow(units, f"{run}, anchor bigint"), "passage-units")
    firsts = stored(_first_places(found, F.max("anchor").alias("anchor")), "passage-firsts")
    shared = firsts.where("anchor IS NOT NULL").groupBy("anchor").agg(F.min("digest").alias("_a"), F.max("digest").alias("_b")).where("_a != _b")
    unlike = firsts.join(shared.select("anchor"), "anchor", "left_semi").select("first._own", "first.begin", (F.col("first.begin") + F.col("words")).alias("end"))
    opened = lowered.join(_places(unlike, "_places"), F.col("_own") == F.col("_other")).select("_own", "text", "_places")
    single = stored(opened.mapInArrow(single_runs, run), "passage-runs")
    repeated = _seen_before(found, firsts, min_words).union(_seen_before(single, _first_places(single), min_words)).where("begin < end")
    joined = rows.join(_places(repeated, "_places"), F.col("_own") == F.col("_other"), "left")
    flat = joined.select("_row", F.col(f"_row.{text}").alias("text"), "_places")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            made = [
                cut_words(t, [(p["begin"], p["end"]) for p in places], min_words) if places else (t, [])
                for t, places in zip(part.column("text").to_pylist(), part.column("_places").to_pylist(), strict=True)
            ]
            texts, spans = zip(*made, strict=True)
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([part.column("_row"), pa.array(texts, pa.string()), pa.array(spans, kind)], ["row", "text", "removed"])

    row = docs.schema.simpleString()
    done = flat.mapInArrow(cut, f"row {row}, text string, removed array<struct<begin:bigint,end:bigint>>")
    columns = [F.col("text").alias(c) if c == text else F.col(f"row.{c}") for c in docs.columns if c != "removed"]
    return done.select(*columns, "removed")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has."""
    return drop_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
