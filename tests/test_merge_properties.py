"""The latest-report merge is order-free and idempotent."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens.operators.dedup import current_reports
from tests.oracle import rows_of_spark

SCHEMA = "CRASH_ID bigint, RPT_TS timestamp, CRASH_SEV_ID string, NARRATIVE string"
times = st.one_of(st.none(), st.sampled_from([dt.datetime(2020, 1, d) for d in (1, 2, 3)]))
reports = st.lists(
    st.tuples(st.sampled_from([1, 2, 9999999]), times, st.sampled_from(["KILLED", "NOT INJURED", None]),
              st.sampled_from(["a", "b", None])),
    min_size=1,
    max_size=20,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=reports, cuts=st.lists(st.integers(0, 3), min_size=20, max_size=20), repeat=st.integers(0, 3))
def test_any_batching_order_and_repeat_gives_one_pass(spark, rows, cuts, repeat):
    whole = current_reports(spark.createDataFrame(rows, SCHEMA))
    batches = [[r for r, c in zip(rows, cuts) if c == k] for k in range(4)]
    batches = [b for b in batches if b]
    state = None
    for batch in reversed(batches + batches[: repeat % (len(batches) + 1)]):
        frame = spark.createDataFrame(batch, SCHEMA)
        merged = frame if state is None else state.unionByName(frame)
        state = current_reports(merged)
    assert rows_of_spark(state) == rows_of_spark(whole)
