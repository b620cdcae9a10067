"""Salted joins give the plain join's rows, whichever keys are salted."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.operators.skew import heavy_keys, salted, skew_join
from crashlens.plans import analyses as A
from tests.oracle import assert_same, duck


def test_analysis_7_with_heavy_keys_salted(spark, sf001):
    units = spark.read.parquet(f"{sf001}/units.parquet")
    damages = spark.read.parquet(f"{sf001}/damages.parquet")
    salted = A.insured_severe_damage.plan(damages, units, rows_per_task=3)
    assert_same(salted, duck(sf001), A.INSURED_SEVERE_DAMAGE_SQL)


def test_skew_join_matches_plain_join_on_hand_made_rows(spark):
    # One key holds most rows; NULL keys and repeated rows on both sides.
    big = spark.createDataFrame(
        [(1, i % 3) for i in range(200)] + [(2, 0), (2, 0), (3, 1), (None, 5)], "k bigint, v int"
    )
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "z"), (4, "d")], "k bigint, w string")
    heavy = heavy_keys(big, "k", rows_per_task=10).collect()
    assert [(r.k, r._buckets) for r in heavy] == [(1, 20)]
    for how in ("inner", "left_semi", "left_anti"):
        got = Counter(skew_join(big, small, "k", how, rows_per_task=10).collect())
        want = Counter(big.join(small, "k", how).collect())
        assert got == want, how


def test_salted_buckets_are_deterministic(spark):
    big = spark.range(1000).select((F.col("id") % 2).alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([(0, "x"), (1, "y")], "k bigint, w string")
    first = skew_join(big, small, "k", rows_per_task=100).repartition(7)
    second = skew_join(big, small, "k", rows_per_task=100).repartition(3)
    assert Counter(first.collect()) == Counter(second.collect())


def test_keys_above_an_even_share_are_split_and_equal_rows_spread(spark):
    # 900 equal rows of one key among 100 other keys.
    big = spark.createDataFrame([(1, "NONE")] * 900 + [(k, "x") for k in range(2, 102)], "k bigint, v string")
    heavy = heavy_keys(big, "k")
    assert [(r.k, r._buckets) for r in heavy.collect()] == [(1, 8)]
    spread = salted(big, "k", heavy).where("k = 1").groupBy("_salt").count().collect()
    assert len(spread) == 8 and max(r["count"] for r in spread) < 200
    small = spark.createDataFrame([(1, "a"), (5, "b")], "k bigint, w string")
    assert Counter(skew_join(big, small, "k").collect()) == Counter(big.join(small, "k").collect())


keys = st.one_of(st.none(), st.sampled_from([1, 1, 1, 2, 3]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    big=st.lists(st.tuples(keys, st.integers(0, 3)), max_size=40),
    small=st.lists(st.tuples(keys, st.sampled_from(["a", "b"])), max_size=8),
    rows_per_task=st.integers(1, 10),
)
def test_skew_join_equals_plain_join_for_any_threshold(spark, big, small, rows_per_task):
    left = spark.createDataFrame(big, "k bigint, v int")
    right = spark.createDataFrame(small, "k bigint, w string")
    for how in ("inner", "left_semi", "left_anti"):
        got = Counter(skew_join(left, right, "k", how, rows_per_task=rows_per_task).collect())
        assert got == Counter(left.join(right, "k", how).collect()), how
