"""Incremental refresh: after each file set, the report and the stored
tables equal a full run over everything received so far."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.plans import incremental as I
from crashlens.plans import report as R
from crashlens.sources.csv_ingest import read_raw, typed_and_quarantine
from crashlens.sources.sinks import saved
from crashlens.sources.tables import CrashTables, ddl
from tests.oracle import rows_of_spark


def test_refresh_after_each_set_equals_batch(spark, sf0001, scratch):
    sets = 3
    tables = CrashTables(spark, sf0001)
    sources = {t: f"{scratch}/arrivals/{t}" for t in R.REPORT_INPUTS}
    state = f"{scratch}/state"
    assert I.incremental_report_refresh(spark, sources, state) is None
    received = {}
    for k in range(sets):
        for t in R.REPORT_INPUTS:
            frame = tables[t]
            part = frame.where(F.pmod(F.xxhash64(*frame.columns), F.lit(sets)) == k)
            if t == "damages" and k == 1:
                continue  # a set may bring no rows of a table
            part.write.parquet(f"{sources[t]}/delivery-{k}")
            received[t] = part if t not in received else received[t].unionByName(part)
        got = I.incremental_report_refresh(spark, sources, state)
        batch_out = f"{scratch}/batch-{k}"
        so_far = R.run_report(spark, CrashTables(spark, frames=received), batch_out)
        assert rows_of_spark(got) == rows_of_spark(so_far)
        for name in R.STORED_TABLES:
            assert rows_of_spark(I.refreshed_table(spark, state, name)) == rows_of_spark(
                R.stored_table(spark, batch_out, name)
            ), (k, name)
    before = I.States(spark, state, sets).before("ethnicity_per_crash")
    assert before._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    again = I.incremental_report_refresh(spark, sources, state)
    assert rows_of_spark(again) == rows_of_spark(got)
    assert I.completed_sets(spark, state, "plans") == list(range(1, sets + 1))


def test_sets_that_share_crashes_are_paired_without_summing_earlier_sets(spark, scratch):
    # The same rows come in both sets. Crash ids are repeated, NULL, negative and far apart.
    ids = [1, 1, None, -5, 1 << 40]
    made = {
        "primary_person": ("PRSN_ETHNICITY_ID string, DRVR_ZIP string, PRSN_ALC_RSLT_ID string", ("WHITE", "78701", "Positive")),
        "units": (
            "VEH_BODY_STYL_ID string, VEH_DMAG_SCL_1_ID string, FIN_RESP_TYPE_ID string",
            ("VAN", "DAMAGED 6", "LIABILITY INSURANCE POLICY"),
        ),
        "charges": ("CHARGE string", ("SPEEDING",)),
        "damages": ("DAMAGED_PROPERTY string", ("NONE",)),
    }
    sources, frames = {t: f"{scratch}/arrivals/{t}" for t in R.REPORT_INPUTS}, {}
    for t, (columns, values) in made.items():
        rows = spark.createDataFrame([(i, *values) for i in ids], f"CRASH_ID bigint, {columns}")
        frames[t] = spark.createDataFrame([], ddl(t)).unionByName(rows, allowMissingColumns=True)
    for k in range(2):
        for t, frame in frames.items():
            frame.write.parquet(f"{sources[t]}/delivery-{k}")
        got = I.incremental_report_refresh(spark, sources, f"{scratch}/state")
    twice = CrashTables(spark, frames={t: frame.unionByName(frame) for t, frame in frames.items()})
    assert rows_of_spark(got) == rows_of_spark(R.run_report(spark, twice, f"{scratch}/batch"))
    assert {r.analysis: r.value for r in got.collect()}["insured_severe_damage_count"] == "24"
    lookup = I.States(spark, f"{scratch}/state", 2).before("style_per_crash")
    assert "Exchange" not in lookup._jdf.queryExecution().executedPlan().toString()


def test_refresh_from_csv_equals_the_batch_report(spark, sf0001, scratch):
    tables = CrashTables(spark, sf0001)
    sources = {t: f"{scratch}/arrivals/{t}" for t in R.REPORT_INPUTS}
    for t, folder in sources.items():
        options = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        tables[t].write.options(**options).csv(folder)
    got = I.incremental_report_refresh(spark, sources, f"{scratch}/state", "csv")
    assert rows_of_spark(got) == rows_of_spark(R.run_report(spark, tables, f"{scratch}/batch", parallelism=4))


def test_rejected_values_come_from_the_stored_copy_of_an_extract(spark, scratch):
    # Made up for the test: two values that fail their type, a record with too many fields and one without a crash id.
    lines = ["CRASH_ID,UNIT_NBR,NOTE,CHARGE", "1,1,a,SPEEDING", "x,2,b,SPEEDING", "3,y,c,", "4,1,d,DWI,more", ",1,e,DWI"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{scratch}/extract")
    raw, stored = read_raw(spark, f"{scratch}/extract"), []

    def store(rows):
        stored.append(saved(rows, "charges", f"{scratch}/stored-{len(stored)}"))
        return stored[-1]

    for apart, once in zip(typed_and_quarantine(raw, "charges"), typed_and_quarantine(raw, "charges", store), strict=True):
        assert once.columns == apart.columns and rows_of_spark(once) == rows_of_spark(apart)
        assert "FileScan csv" not in once._jdf.queryExecution().executedPlan().toString()
    assert len(stored) == 1 and once.count() == 3
