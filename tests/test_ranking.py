"""Ranks and top-k against a plain sort, across partition counts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crashlens.operators.ranking import by_count_then_label, first_per_group, rank_slice, ranked, top_k


@pytest.fixture(scope="module")
def counts(spark):
    rng = random.Random(5)
    rows = [(f"L{i:04d}" if i % 37 else None, rng.randint(0, 40)) for i in range(2000)]
    # Labels repeat only for NULL; measures tie often.
    return spark.createDataFrame(rows, "label string, n bigint").dropDuplicates(["label"]).repartition(13)


def expected(frame):
    rows = frame.collect()
    rows.sort(key=lambda r: (-r.n, r.label is None, r.label or ""))
    return [(i + 1, r.label, r.n) for i, r in enumerate(rows)]


@pytest.mark.parametrize("partitions", [1, 3, 8, 50])
def test_ranked_equals_sort(spark, counts, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = ranked(counts, by_count_then_label("n", "label")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(tuple(r) for r in got) == expected(counts)


def test_top_k_and_slice(spark, counts):
    order = by_count_then_label("n", "label")
    assert [tuple(r) for r in top_k(counts, 7, order).orderBy("rank").collect()] == expected(counts)[:7]
    assert sorted(tuple(r) for r in rank_slice(counts, 5, 15, order).collect()) == expected(counts)[4:15]


def test_top_k_of_fewer_rows_than_k(spark):
    frame = spark.createDataFrame([("a", 1), ("b", 3)], "label string, n bigint")
    assert [tuple(r) for r in top_k(frame, 5, by_count_then_label("n", "label")).collect()] == [(1, "b", 3), (2, "a", 1)]
    assert rank_slice(frame, 5, 15, by_count_then_label("n", "label")).count() == 0


def test_first_per_group_breaks_ties_on_smallest_label(spark):
    frame = spark.createDataFrame(
        [("g1", "b", 5), ("g1", "a", 5), ("g1", "c", 2), ("g2", "z", 1)], "g string, label string, n bigint"
    )
    got = {tuple(r) for r in first_per_group(frame, ["g"], "n", "label").collect()}
    assert got == {("g1", "a", 5), ("g2", "z", 1)}
    window = Window.partitionBy("g").orderBy(F.desc("n"), "label")
    want = {
        (r.g, r.label, r.n)
        for r in frame.withColumn("rn", F.row_number().over(window)).where("rn = 1").collect()
    }
    assert got == want


def test_ranked_without_exchange_reuse(spark, counts):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = ranked(counts, by_count_then_label("n", "label")).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert sorted(tuple(r) for r in got) == expected(counts)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_of_many_rows_with_further_columns_do_not_repeat(spark, reuse):
    n = 2_000_000
    frame = spark.range(n).select("id", F.hash("id").alias("n"), F.sha1(F.col("id").cast("string")).alias("other"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        found = ranked(frame, by_count_then_label("n", "id"))
        ranks = found.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
        first = found.where("rank <= 5").orderBy("rank").select("id", "other").collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    assert tuple(ranks) == (n, 1, n)
    assert first == frame.orderBy(*by_count_then_label("n", "id")).limit(5).select("id", "other").collect()
