"""The latest-report merge in batches and as a stream equals one pass."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from crashlens.operators.dedup import current_reports
from crashlens.plans.crash_views import CRASH_LATEST_REPORTS_SQL
from crashlens.plans.upsert import current_crash_table, merge_report_batch
from crashlens.streaming import crash_stream as S
from tests.oracle import assert_same, duck, rows_of_spark


def test_batches_in_any_order_and_repeated(spark, sf0001, scratch):
    crashes = spark.read.parquet(f"{sf0001}/crashes.parquet")
    part = F.pmod(F.xxhash64(*crashes.columns), F.lit(3))
    for k in [2, 0, 0, 1, 2]:
        merge_report_batch(f"{scratch}/target", crashes.where(part == k))
    assert_same(current_crash_table(spark, f"{scratch}/target"), duck(sf0001), CRASH_LATEST_REPORTS_SQL)


def test_latest_wins_ties_and_nulls(spark):
    rows = [
        (1, None, "A", "x"),
        (1, "2020-01-02 00:00:00", "KILLED", "b"),
        (1, "2020-01-02 00:00:00", "KILLED", "a"),
        (1, "2020-01-01 00:00:00", "NOT INJURED", "z"),
        (2, None, "B", None),
        (2, None, None, "y"),
    ]
    # Made-up reports for the test: ties on RPT_TS, NULL report times.
    frame = spark.createDataFrame(rows, "CRASH_ID bigint, RPT_TS string, CRASH_SEV_ID string, NARRATIVE string")
    frame = frame.withColumn("RPT_TS", F.col("RPT_TS").cast("timestamp"))
    got = {r.CRASH_ID: (r.CRASH_SEV_ID, r.NARRATIVE) for r in current_reports(frame).collect()}
    assert got == {1: ("KILLED", "b"), 2: ("B", None)}


def _deliver(spark, frame, folder, k, parts=4):
    part = F.pmod(F.xxhash64(*frame.columns), F.lit(parts))
    half = frame.where(part < parts // 2) if k == 0 else frame.where(part >= parts // 2)
    half.repartition(parts // 2, part).write.mode("append").parquet(folder)


def test_streams_resume_after_stop(spark, sf0001, scratch):
    con = duck(sf0001)
    crashes = spark.read.parquet(f"{sf0001}/crashes.parquet")
    src = f"{scratch}/in/crashes"
    for k in (0, 1):
        _deliver(spark, crashes, src, k)
        S.await_all(S.start_crash_upsert(spark, src, f"{scratch}/target", f"{scratch}/ck1", files_per_batch=1))
        S.await_all(S.start_daily_crash_counts(spark, src, f"{scratch}/daily", f"{scratch}/ck2", files_per_batch=1))
        S.await_all(
            S.start_late_report_routing(
                spark, src, f"{scratch}/routed", f"{scratch}/ck3", files_per_batch=1
            )
        )
    assert_same(current_crash_table(spark, f"{scratch}/target"), con, CRASH_LATEST_REPORTS_SQL)
    assert_same(
        S.daily_crash_counts(spark, f"{scratch}/daily"),
        con,
        "SELECT CAST(timezone('UTC', CRASH_TS) AS DATE) AS crash_date, count(DISTINCT CRASH_ID) AS crash_count "
        "FROM crashes WHERE CRASH_TS IS NOT NULL GROUP BY 1",
    )
    late = S.routed_rows(spark, f"{scratch}/routed", late=True)
    main = S.routed_rows(spark, f"{scratch}/routed", late=False)
    assert late.count() + main.count() == crashes.count()
    assert rows_of_spark(late) == rows_of_spark(crashes.where(S.is_late()))
    assert rows_of_spark(late.unionByName(main)) == rows_of_spark(crashes)


SPEEDING_TRIPLES_SQL = """
SELECT u.VEH_MAKE_ID, count(*) AS count
FROM primary_person p JOIN charges c ON p.CRASH_ID = c.CRASH_ID JOIN units u ON u.CRASH_ID = p.CRASH_ID
WHERE p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.') AND contains(c.CHARGE, 'SPEED')
GROUP BY 1
"""


def test_speeding_counts_stream_resumes_after_stop(spark, sf0001, scratch):
    names = ["primary_person", "charges", "units"]
    sources = {t: f"{scratch}/in/{t}" for t in names}
    for k in (0, 1):
        for t in names:
            _deliver(spark, spark.read.parquet(f"{sf0001}/{t}.parquet"), sources[t], k)
        S.await_all(
            S.start_speeding_make_counts(
                spark, sources, f"{scratch}/out", f"{scratch}/ck", files_per_batch=1
            )
        )
    assert_same(S.speeding_make_running_counts(spark, f"{scratch}/out"), duck(sf0001), SPEEDING_TRIPLES_SQL)


def _forget_last_commit(checkpoint):
    """Put a stream back to where it stood before it recorded its last micro-batch as done."""
    last = max((int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()))
    os.remove(f"{checkpoint}/commits/{last}")
    checksum = f"{checkpoint}/commits/.{last}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)


def test_replayed_micro_batches_change_nothing(spark, sf0001, scratch):
    names = ["crashes", "primary_person", "charges", "units"]
    sources = {t: f"{scratch}/in/{t}" for t in names}
    for t in names:
        for k in (0, 1):
            _deliver(spark, spark.read.parquet(f"{sf0001}/{t}.parquet"), sources[t], k)
    jobs = {
        "upsert": (S.start_crash_upsert, current_crash_table),
        "daily": (S.start_daily_crash_counts, S.daily_crash_counts),
        "late": (S.start_late_report_routing, lambda s, out: S.routed_rows(s, out, late=True)),
        "speeding": (S.start_speeding_make_counts, S.speeding_make_running_counts),
    }
    for name, (start, read) in jobs.items():
        source = sources if name == "speeding" else sources["crashes"]
        out, checkpoint = f"{scratch}/{name}", f"{scratch}/checkpoint-{name}"
        S.await_all(start(spark, source, out, checkpoint, files_per_batch=2))
        before = rows_of_spark(read(spark, out))
        _forget_last_commit(checkpoint)
        S.await_all(start(spark, source, out, checkpoint, files_per_batch=2))
        assert before and rows_of_spark(read(spark, out)) == before, name


def test_outputs_are_empty_before_the_first_batch(spark, scratch):
    nowhere = f"{scratch}/nowhere"
    assert current_crash_table(spark, nowhere).isEmpty()
    assert S.daily_crash_counts(spark, nowhere).isEmpty()
    assert S.routed_rows(spark, nowhere, late=True).isEmpty()
    assert S.speeding_make_running_counts(spark, nowhere).isEmpty()


def test_batches_of_several_writers_are_all_kept(spark, sf0001, scratch):
    crashes = spark.read.parquet(f"{sf0001}/crashes.parquet")
    part = F.pmod(F.xxhash64(*crashes.columns), F.lit(3))
    target = f"{scratch}/target"
    merge_report_batch(target, crashes.where(part == 0))
    for k in (1, 2):
        # Each delivery has a folder and a stream with a new checkpoint of its own.
        crashes.where(part == k).write.parquet(f"{scratch}/in-{k}")
        S.await_all(S.start_crash_upsert(spark, f"{scratch}/in-{k}", target, f"{scratch}/ck-{k}"))
    assert len([n for n in os.listdir(target) if n.startswith("writer=")]) == 3
    assert_same(current_crash_table(spark, target), duck(sf0001), CRASH_LATEST_REPORTS_SQL)
