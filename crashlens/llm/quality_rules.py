"""Rules that keep documents whose text is mostly content.

Counts of words, symbols and repeats reject texts that are too short or repeat
themselves. In the rest, a conditional random field labels every line as content
or boilerplate, and a document stays if enough of its words are in content lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.line_crf import LineCrf, fit
from crashlens.llm.words import LINES, SPACED, Words, mix, shingles, split_words, text_slices

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 0.2
MIN_CONTENT = 0.5
#: Labelled documents from which the line model is fitted, at most.
TRAINING_DOCUMENTS = 2000

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
CONTINUES = np.arange(256) & 0xC0 == 0x80
#: Bytes counted for a line's features.
COUNTED = {
    "symbols": SYMBOLS,
    "shouts": np.arange(256) == ord("!"),
    "capitals": (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z")),
    "digits": (np.arange(256) >= ord("0")) & (np.arange(256) <= ord("9")),
    "stops": np.isin(np.arange(256), np.frombuffer(b".,;:?", np.uint8)),
}
N_FEATURES = len(COUNTED) + 6


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each stretch of ``values`` between neighbouring positions."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[first])


def repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur again in the same text, and which have occurred before."""
    own = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, inverse, counts = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    before = np.ones(len(own), bool)
    before[first] = False
    return counts[inverse] > 1, before


@dataclass
class Measures:
    """Counts of each text of a batch, and its lines with their features."""

    columns: dict[str, np.ndarray]
    line_words: np.ndarray
    features: np.ndarray
    first_line: np.ndarray


def measure(texts: pa.Array) -> Measures:
    words: Words = split_words(texts, SPACED, lower=False)
    lines: Words = split_words(texts, LINES, lower=False)
    data, n_texts = words.data, len(texts)

    # Words within windows that occur twice or more.
    windows, first = shingles(words, WINDOW)
    owner = np.repeat(np.arange(n_texts), np.diff(first))
    again = np.flatnonzero(repeats(windows, owner)[0]) if len(windows) else np.zeros(0, int)
    starts = again - first[owner[again]] + words.first[owner[again]]
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    repeated = np.cumsum(edges[:-1]) > 0

    in_words = SPACED[data] > 0
    columns = {
        "n_words": words.counts(),
        "word_chars": sums(in_words & ~CONTINUES[data], words.offsets),
        "n_symbols": sums(SYMBOLS[data], words.offsets),
        "n_repeat_words": sums(repeated, words.first),
    }

    # Lines with a word, each with the words that begin in it.
    at = np.searchsorted(words.begin, np.concatenate([lines.begin, lines.end]))
    from_word, to_word = at[: len(lines.begin)], at[len(lines.begin) :]
    full = to_word > from_word
    from_word, to_word = from_word[full], to_word[full]
    before = repeats(lines.hashes[full], lines.owner()[full])[1] if full.any() else np.zeros(0, bool)
    first_line = np.concatenate([[0], np.cumsum(full)])[lines.first]
    columns["n_dup_lines"] = sums(before, first_line)

    def counted(table: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        return total[lines.end[full]] - total[lines.begin[full]]

    n_words = to_word - from_word
    size = np.maximum(lines.end[full] - lines.begin[full], 1)
    shares = [np.minimum(counted(table) / np.maximum(n_words, 1), 5) for table in COUNTED.values()]
    total = np.concatenate([[0], np.cumsum(repeated, dtype=np.int64)])
    features = np.column_stack(
        [
            np.ones(len(n_words)),
            *shares,
            (total[to_word] - total[from_word]) / np.maximum(n_words, 1),
            before,
            n_words < 4,
            n_words > 40,
            np.minimum(size / np.maximum(n_words, 1), 20) / 10,
        ]
    )
    return Measures(columns, n_words, features, first_line)


def fit_line_model(docs: DataFrame, labels: DataFrame, n_documents: int = TRAINING_DOCUMENTS) -> LineCrf:
    """Fit the line model on labelled documents.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality``.
    Lines of documents with quality 1 count as content, those of quality 0 as
    boilerplate. At most ``n_documents`` labelled documents are used, chosen by a
    hash of their id; only numbers about their lines reach the driver. Without
    labelled documents every line counts as content.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(n_documents)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("int"))

    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            made = measure(part.column("text"))
            rows = [made.features[a:b].ravel() for a, b in zip(made.first_line[:-1], made.first_line[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("quality"), pa.array(rows, pa.list_(pa.float64()))], ["quality", "features"]
            )

    rows = sample.mapInArrow(lines, "quality int, features array<double>").toArrow().to_pydict()
    made = [np.array(x).reshape(-1, N_FEATURES) for x in rows["features"]]
    sequences = [(x, np.full(len(x), q)) for x, q in zip(made, rows["quality"], strict=True) if len(x)]
    if not sequences:
        return LineCrf((1.0, *[0.0] * (N_FEATURES - 1)))
    return fit(sequences)


def apply_quality_rules(
    docs: DataFrame, model: LineCrf, key: str = "doc_id", text: str = "text", min_content: float = MIN_CONTENT
) -> DataFrame:
    """Measures and verdict for every row of ``docs``.

    Returns the key, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under MIN_WORDS words, or more than
    MAX_REPEATED of them repeated), ``kept`` and ``content_share``, the share of words
    in content lines. A NULL or empty text has no words and is not kept. Repeated
    rows and NULL keys stay, further columns are ignored and an empty table gives
    no rows.
    """
    kind = docs.schema[key].dataType.simpleString()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            made = measure(part.column("text"))
            content = model.decode(made.features, made.first_line)
            n_words, n_repeat = made.columns["n_words"], made.columns["n_repeat_words"]
            share = sums(content * made.line_words, made.first_line) / np.maximum(n_words, 1)
            failed = (n_words < MIN_WORDS) | (100 * n_repeat > round(100 * MAX_REPEATED) * n_words)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), *(pa.array(made.columns[c], pa.int64()) for c in counts), pa.array(failed), pa.array(~failed & (share >= min_content)), pa.array(share)],
                ["key", *counts, "base_failed", "kept", "content_share"],
            )

    judged = docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        judge, f"key {kind}, {', '.join(f'{c} bigint' for c in counts)}, base_failed boolean, kept boolean, content_share double"
    )
    return judged.withColumnRenamed("key", key)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document, with a line model fitted on the labels."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return apply_quality_rules(docs, fit_line_model(docs, spark.read.parquet(f"{root}/labels.parquet")))
