"""Choosing documents that resemble a target text by importance resampling.

Two bags of hashed words and word pairs are counted: one of target documents, one
of the whole corpus. The log ratio of both models, summed over a document, is its
importance weight. Adding Gumbel noise to the weights and keeping the largest values
draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import stored
from crashlens.llm.words import WORDS_AND_MARKS, shingles, split_words, text_slices

#: Buckets into which words and word pairs are hashed.
BUCKETS = 1 << 16
#: Target documents from which the target model is counted, at most.
TARGET_DOCUMENTS = 5000
#: Added to the count of every bucket.
SMOOTHING = 1.0
#: The cut that keeps the asked share of documents is exact to one part in so many.
RANK_ACCURACY = 100_000


def buckets_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text) of every word, run of punctuation and neighbouring pair."""
    words = split_words(texts, WORDS_AND_MARKS)
    pairs, first = shingles(words, 2)
    found = np.concatenate([words.hashes, pairs]) >> np.uint64(64 - BUCKETS.bit_length() + 1)
    return found.astype(np.int64), np.concatenate([words.owner(), np.repeat(np.arange(len(texts)), np.diff(first))])


def log_ratios(docs: DataFrame) -> np.ndarray:
    """Log of target over corpus frequency for each bucket.

    ``docs`` has ``text`` and the flag ``is_target``. Each task adds up its own
    texts first, so at most one row a bucket and task is shuffled.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for part in text_slices(batches):
            bucket, text = buckets_of(part.column("text"))
            corpus += np.bincount(bucket, minlength=BUCKETS)
            chosen = np.array(part.column("is_target").to_pylist(), bool)[text]
            target += np.bincount(bucket[chosen], minlength=BUCKETS)
        full = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(corpus[full]), pa.array(target[full])], ["bucket", "corpus", "target"])

    counted = docs.mapInArrow(count, "bucket bigint, corpus bigint, target bigint")
    rows = counted.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toArrow()
    logs = []
    for name in ("target", "corpus"):
        counts = np.full(BUCKETS, SMOOTHING)
        counts[rows["bucket"].to_numpy()] += rows[name].to_numpy()
        logs.append(np.log(counts / counts.sum()))
    return logs[0] - logs[1]


class Resampling:
    """A draw of documents towards a target, for the rows of ``docs``.

    ``target_keys`` holds, in its one column, the keys of documents that show what is
    wanted; at most TARGET_DOCUMENTS of them are used, chosen by hash. ``share`` of all rows
    is kept; rows that tie with the last one stay too. The noise comes from a hash of
    the key and ``seed``, so a repeated task draws the same. Without target documents every
    weight is 0 up to smoothing and the draw is uniform. A NULL or empty text has
    weight 0. Repeated rows and NULL keys stay and an empty table gives no rows.
    """

    def __init__(self, docs: DataFrame, target_keys: DataFrame, share: float, key: str = "doc_id", text: str = "text", seed: int = 0):
        self.docs, self.key = docs, key
        wanted = target_keys.toDF("key").dropna().distinct().orderBy(F.xxhash64("key"), "key").limit(TARGET_DOCUMENTS)
        rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
        flagged = rows.join(F.broadcast(wanted.withColumn("wanted", F.lit(True))), "key", "left")
        ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(flagged.select("text", F.col("wanted").isNotNull().alias("is_target"))))

        def weigh(texts: pa.Array) -> pa.Array:
            weights = [np.zeros(0)]
            for part in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
                bucket, owner = buckets_of(part.column("text"))
                weights.append(np.bincount(owner, ratios.value[bucket], part.num_rows))
            return pa.array(np.concatenate(weights))

        self.weight = F.arrow_udf(weigh, "double")(docs[text])
        even = (F.pmod(F.xxhash64(docs[key], F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        self.noise = F.log(-F.log(even))
        scores = docs.select(docs[key].alias("key"), self.weight.alias("log_weight"), self.noise.alias("noise"))
        self.scores = stored(scores.select("key", "log_weight", (F.col("log_weight") - F.col("noise")).alias("score")), "importance-weights")
        self.cut = F.lit(self.scores.agg(F.percentile_approx(-F.col("score"), share, RANK_ACCURACY)).first()[0])

    def verdicts(self) -> DataFrame:
        """(key, log_weight, score, kept) for every row."""
        return self.scores.select(F.col("key").alias(self.key), "log_weight", "score", (-F.col("score") <= self.cut).alias("kept"))

    def kept(self) -> DataFrame:
        """The rows that are kept, with all columns. They are weighed again where they lie, so no text is moved."""
        return self.docs.where(-(self.weight - self.noise) <= self.cut)


def choose_good_documents(docs: DataFrame, labels: DataFrame) -> Resampling:
    """Resample documents towards those labelled good.

    The target are documents with quality 1 that aren't toxic. As many documents stay
    as the labels have good ones in proportion, all of them if nothing is labelled.
    """
    known = labels.where(F.col("quality").isNotNull())
    share = known.agg(F.avg((F.col("quality") == 1).cast("double"))).first()[0]
    good = known.where((F.col("quality") == 1) & ~F.coalesce(F.col("toxic") == 1, F.lit(False)))
    return Resampling(docs, good.select("doc_id"), 1.0 if share is None else share)


def document_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight and verdict of every document."""
    return choose_good_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")).verdicts()
