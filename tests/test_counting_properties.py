"""Pair and triple counts built per key equal brute-force counts of the join."""

from __future__ import annotations

from collections import Counter
from itertools import product

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens.operators.counting import pair_count, triple_count, value_counts, weighted_pair_counts

keys = st.sampled_from([1, 2, 3, 9999999])
labels = st.sampled_from(["A", "B", "NA", None])
rows = st.lists(st.tuples(keys, labels), min_size=0, max_size=25)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(left=rows, right=rows)
def test_weighted_pair_counts_equal_brute_force(spark, left, right):
    lf = spark.createDataFrame(left, "CRASH_ID bigint, a string")
    rf = spark.createDataFrame(right, "CRASH_ID bigint, b string")
    got = {(r.a, r.b): r.pair_count for r in weighted_pair_counts(lf, ["a"], rf, ["b"]).collect()}
    want = Counter((la, rb) for (lk, la), (rk, rb) in product(left, right) if lk == rk)
    assert got == dict(want)
    total = pair_count(lf.select("CRASH_ID"), rf.select("CRASH_ID")).first()[0]
    assert total == sum(want.values())


@SETTINGS
@given(first=rows, second=rows, third=rows)
def test_triple_count_equals_brute_force(spark, first, second, third):
    frames = [spark.createDataFrame(r, "CRASH_ID bigint, x string").select("CRASH_ID") for r in (first, second, third)]
    want = sum(1 for a, b, c in product(first, second, third) if a[0] == b[0] == c[0])
    assert triple_count(*frames).first()[0] == want


@SETTINGS
@given(data=st.lists(st.tuples(labels, labels), max_size=30))
def test_value_counts_equal_counter(spark, data):
    frame = spark.createDataFrame(data, "p string, q string")
    got = {(r.column_name, r.value): r["count"] for r in value_counts(frame, ["p", "q"]).collect()}
    want = Counter(("p", p) for p, _ in data) + Counter(("q", q) for _, q in data)
    assert got == dict(want)
