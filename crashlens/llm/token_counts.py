"""Token counts of documents, with a cache of counts by content.

Counts are stored by two digests: one of the text and one of the tokenizer
file. A run joins the texts' digests with the cache, encodes each distinct text
that is not there once, and appends its count. Repeated texts and later runs
over the same texts cost a join, and a new tokenizer version never reads counts
of the old one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tokenizer_memo import TokenCounter
from crashlens.llm.words import text_slices
from crashlens.session import scratch_path

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


@cache
def counter_of(tokenizer_json: str) -> TokenCounter:
    """One counter a worker, kept with the words it has encoded."""
    return TokenCounter(tokenizer_json)


def read_cache(spark: SparkSession, cache_path: str, version: str) -> DataFrame:
    """(digest, n_tokens) stored for a tokenizer version, each digest once.

    A retried or concurrent run may have appended a digest again.
    """
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    return stored.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_path: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, n_bytes, n_tokens) for every row of ``docs``; updates the cache.

    Counts are those of the ``tokenizers`` library for the JSON file at
    ``tokenizer_path``, without added begin and end tokens. A NULL text counts
    as an empty one: 0 bytes, 0 tokens. Repeated rows stay, keys may be NULL or
    repeat with other texts, further columns are ignored, and an empty table
    gives no rows. Only a row repeated with key and text is encoded again. ``cache_path`` is a Parquet folder, made on first use.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    version = hashlib.sha256(spec.encode()).hexdigest()
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    keyed = rows.select("key", F.octet_length("text").cast("long").alias("n_bytes"), digest)

    # An empty append makes the folder readable on first use.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    cached = read_cache(spark, cache_path, version)
    missing = keyed.join(cached, "digest", "left_anti").groupBy("digest").agg(F.min("key").alias("key"))

    # One row stands for each missing text; only the texts of those rows are kept.
    sought = missing.select(F.col("key").alias("sought_key"), F.col("digest").alias("sought")).hint("shuffle_hash")
    texts = rows.select("key", digest, "text")
    chosen = F.col("key").eqNullSafe(F.col("sought_key")) & (F.col("digest") == F.col("sought"))
    texts = texts.join(sought, chosen).select("digest", "text")
    tokenizer = spark.sparkContext.broadcast(spec)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(tokenizer.value)
        for part in text_slices(batches):
            counts = counter.count(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts)), part.column("digest"), pa.array(counts, pa.int64())],
                ["tokenizer", "digest", "n_tokens"],
            )

    texts.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    counted = keyed.join(read_cache(spark, cache_path, version), "digest")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(docs, tokenizer, scratch_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
