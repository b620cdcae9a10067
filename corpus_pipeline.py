"""From raw documents to token ids: the cleaning steps of a training corpus, in order.

Every stage takes the documents that its predecessor kept and returns those it keeps, with the same
columns; the last one returns their tokens. ``run`` writes each stage's result as Parquet in the
cluster's shared folder and reads it back, so that a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontamination import find_contained_items
from crashlens.llm.importance_sampling import choose_good_documents
from crashlens.llm.jaccard_join import link_similar
from crashlens.llm.line_dedup import drop_repeated_passages
from crashlens.llm.sentencepiece_codec import encode_texts
from crashlens.llm.tables import stored


def only(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Documents whose id is among ``ids``, or isn't with ``left_anti``; NULL ids match each other."""
    wanted = ids.select(F.col("doc_id").alias("_wanted"))
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["_wanted"]), how)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled good."""
    return choose_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).kept()


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Documents are linked if they share four fifths of their five-word shingles. Rows that
    repeat an id count as one document and stay together.
    """
    groups = link_similar(docs, size=5, percent=80)
    return only(docs, groups.where("doc_id <=> component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with nothing left go."""
    cut = drop_repeated_passages(docs)
    left = cut.where((F.size("removed") == 0) | (F.trim("text") != "")).drop("removed")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    leaks = find_contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return only(docs, leaks.select("doc_id").distinct(), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-copy removal", keep_one_of_near_copies),
    ("passage dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
