"""The command-line report, from Parquet and from CSV extracts."""

from __future__ import annotations

from crashlens.__main__ import main
from crashlens.plans import analyses as A
from crashlens.plans import report as R
from tests.oracle import assert_same, duck, rows_of_spark


def test_report_from_parquet(spark, sf0001, scratch):
    assert main(["report", "--input", sf0001, "--output", f"{scratch}/out", "--show", "0"], spark) == 0
    assert_same(R.stored_table(spark, f"{scratch}/out", "report"), duck(sf0001), R.CRASH_REPORT_SQL)


def test_report_from_csv_extracts(spark, sf0001, scratch):
    tables = {}
    for name in R.REPORT_INPUTS:
        frame = spark.read.parquet(f"{sf0001}/{name}.parquet")
        frame.write.options(
            header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
        ).csv(f"{scratch}/raw/{name}")
        tables[name] = f"{scratch}/raw/{name}"
    args = ["report", "--input-format", "csv", "--output", f"{scratch}/out", "--show", "0"]
    for name, path in tables.items():
        args += ["--table", f"{name}={path}"]
    assert main(args, spark) == 0
    parquet_run = R.crash_report_batch(spark, sf0001, f"{scratch}/from_parquet")
    assert rows_of_spark(R.stored_table(spark, f"{scratch}/out", "report")) == rows_of_spark(parquet_run)


def test_refresh_command(spark, sf0001, scratch):
    args = ["refresh", "--state", f"{scratch}/state", "--show", "0"]
    for name in R.REPORT_INPUTS:
        args += ["--source", f"{name}={scratch}/feed/{name}"]
    assert main(args, spark) == 0
    for name in R.REPORT_INPUTS:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/feed/{name}/delivery-0")
    assert main(args, spark) == 0
    from crashlens.plans.incremental import completed_sets, refreshed_table

    assert completed_sets(spark, f"{scratch}/state", "done") == [1]
    assert_same(refreshed_table(spark, f"{scratch}/state", "female_state_counts"), duck(sf0001), A.FEMALE_STATE_COUNTS_SQL)
