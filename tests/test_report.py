"""The batch report: answers against SQL, and resuming after a stop."""

from __future__ import annotations

import os

import pytest

from crashlens.plans import analyses as A
from crashlens.plans import incremental as I
from crashlens.plans import report as R
from crashlens.sources import sinks
from crashlens.sources.tables import CrashTables, ddl
from tests.oracle import assert_same, duck, rows_of_spark


class Stop(Exception):
    """Raised to stop a run part-way."""


def test_report_matches_sql(spark, sf001, scratch):
    result = R.crash_report_batch(spark, sf001, f"{scratch}/out")
    assert_same(result, duck(sf001), R.CRASH_REPORT_SQL)


def test_restart_keeps_finished_tables_and_rewrites_partial_ones(spark, sf0001, scratch):
    out = f"{scratch}/out"
    tables = CrashTables(spark, sf0001)

    def stop_after_three(name, seen=[]):
        seen.append(name)
        if len(seen) == 3:
            raise Stop()

    with pytest.raises(Stop):
        R.run_report(spark, tables, out, on_table_written=stop_after_three)
    finished = {n: R.complete_attempt(spark, f"{out}/{n}") for n in R.STORED_TABLES}
    assert all(finished[n] for n in list(R.STORED_TABLES)[:3])
    assert not any(finished[n] for n in list(R.STORED_TABLES)[3:])
    # A stopped write leaves an attempt folder without a marker; fake one.
    partial = f"{out}/alcohol_top_zips/attempt-stopped"
    spark.range(3).write.parquet(partial)
    os.remove(f"{partial}/_SUCCESS")

    report = R.run_report(spark, tables, out)
    for name in list(R.STORED_TABLES)[:3]:
        assert R.complete_attempt(spark, f"{out}/{name}") == finished[name]
    assert R.complete_attempt(spark, f"{out}/alcohol_top_zips") != partial
    fresh = R.crash_report_batch(spark, sf0001, f"{scratch}/fresh")
    assert rows_of_spark(report) == rows_of_spark(fresh)
    for name in R.STORED_TABLES:
        assert rows_of_spark(R.stored_table(spark, out, name)) == rows_of_spark(
            R.stored_table(spark, f"{scratch}/fresh", name)
        )
    assert sinks.is_complete(spark, R.complete_attempt(spark, f"{out}/report"))


def test_report_is_one_file_and_cached_run_agrees(spark, sf0001, scratch):
    cached = R.run_report(spark, CrashTables(spark, sf0001), f"{scratch}/cached", cache_inputs=True)
    plain = R.crash_report_batch(spark, sf0001, f"{scratch}/plain")
    assert rows_of_spark(cached) == rows_of_spark(plain)
    attempt = R.complete_attempt(spark, f"{scratch}/plain/report")
    parts = [n for n in os.listdir(attempt) if n.startswith("part-")]
    assert len(parts) == 1


def test_parallel_writes_store_the_same_tables(spark, sf0001, scratch):
    seen = []
    parallel = R.run_report(spark, CrashTables(spark, sf0001), f"{scratch}/par", on_table_written=seen.append, parallelism=4)
    assert sorted(seen) == sorted(R.STORED_TABLES)
    serial = R.crash_report_batch(spark, sf0001, f"{scratch}/ser")
    assert rows_of_spark(parallel) == rows_of_spark(serial)
    for name in R.STORED_TABLES:
        assert rows_of_spark(R.stored_table(spark, f"{scratch}/par", name)) == rows_of_spark(
            R.stored_table(spark, f"{scratch}/ser", name)
        )


def test_changed_input_replaces_the_report_and_unchanged_input_keeps_it(spark, sf0001, scratch):
    folder = f"{scratch}/persons"
    persons = spark.read.parquet(f"{sf0001}/primary_person.parquet")
    persons.write.parquet(folder)

    def run():
        tables = CrashTables(spark, sf0001, paths={"primary_person": folder})
        report = R.run_report(spark, tables, f"{scratch}/out", parallelism=4)
        count = report.where("analysis = 'male_person_count'").first().value
        return int(count), {n: sorted(os.listdir(f"{scratch}/out/{n}")) for n in [*R.STORED_TABLES, "report"]}

    first, attempts = run()
    assert run() == (first, attempts)
    persons.write.mode("append").parquet(folder)
    doubled, later = run()
    assert doubled == 2 * first
    assert later["two_wheelers"] == attempts["two_wheelers"]
    assert len(later["report"]) == 2


def test_equally_worded_notes_are_stored_once_and_read_back_as_pairs(spark, scratch):
    # Made-up rows: one crash with five damaged units and 41 notes of two wordings.
    insured = {"FIN_RESP_TYPE_ID": "LIABILITY INSURANCE POLICY", "VEH_DMAG_SCL_1_ID": "DAMAGED 6"}
    units = spark.createDataFrame([{"CRASH_ID": 9999999, "UNIT_NBR": n, **insured} for n in range(5)], ddl("units"))
    damages = spark.createDataFrame([(9999999, "NONE")] * 40 + [(9999999, "NO DAMAGE TO FENCE")], ddl("damages"))
    pairs = rows_of_spark(A.insured_severe_damage.plan(damages, units))
    assert pairs.total() == 5 * 41

    plan, _ = R.STORED_TABLES["insured_severe_damage"]
    path = sinks.write_attempt(plan(damages, units), f"{scratch}/insured_severe_damage")
    assert spark.read.parquet(path).count() == 5 * 2
    assert rows_of_spark(R.stored_table(spark, scratch, "insured_severe_damage")) == pairs

    others = {name: spark.createDataFrame([], ddl(name)) for name in ("primary_person", "charges")}
    I.add_set(spark, f"{scratch}/state", 1, {"units": units, "damages": damages, **others})
    assert spark.read.parquet(f"{scratch}/state/tables/insured_severe_damage/set=1/*").count() == 5 * 2
    assert rows_of_spark(I.refreshed_table(spark, f"{scratch}/state", "insured_severe_damage", 1)) == pairs
