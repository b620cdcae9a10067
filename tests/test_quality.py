"""Data-quality jobs against DuckDB SQL, plus hand-made rule cases."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from crashlens.plans import quality as Q
from tests.oracle import assert_same, duck

CASES = [
    (Q.column_null_profile, Q.COLUMN_NULL_PROFILE_SQL),
    (Q.sentinel_value_report, Q.SENTINEL_VALUE_REPORT_SQL),
    (Q.orphan_child_rows, Q.ORPHAN_CHILD_ROWS_SQL),
    (Q.unit_rule_breaks, Q.UNIT_VALIDATION_QUARANTINE_SQL),
    (Q.person_rule_breaks, Q.PERSON_VALIDATION_QUARANTINE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


def test_table_schemas(spark, sf001):
    rows = Q.table_schemas(spark, sf001).collect()
    con = duck(sf001)
    for table in ("crashes", "units", "charges"):
        names = [r[0] for r in con.execute(f"DESCRIBE {table}").fetchall()]
        got = [r.column_name for r in sorted((r for r in rows if r.table_name == table), key=lambda r: r.position)]
        assert got == names
    kinds = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert kinds[("crashes", "CRASH_ID")] == "bigint"
    assert kinds[("crashes", "CRASH_TS")] == "timestamp"
    assert kinds[("units", "UNIT_NBR")] == "int"
    assert kinds[("crashes", "LATITUDE")] == "double"


def test_exact_duplicate_removal(spark, sf001, scratch):
    result = Q.exact_duplicate_removal(spark, sf001, f"{scratch}/clean")
    assert_same(result, duck(sf001), Q.EXACT_DUPLICATE_REMOVAL_SQL)
    copy = spark.read.parquet(f"{scratch}/clean/units")
    assert copy.count() == copy.distinct().count()


def test_quarantine_splits_every_row(spark, sf001, scratch):
    quarantined = Q.unit_validation_quarantine(spark, sf001, f"{scratch}/units")
    clean = spark.read.parquet(f"{scratch}/units/clean")
    total = spark.read.parquet(f"{sf001}/units.parquet").count()
    assert clean.count() + quarantined.count() == total
    assert set(clean.columns) == set(spark.read.parquet(f"{sf001}/units.parquet").columns)


def test_rules_on_hand_made_rows(spark):
    persons = spark.createDataFrame(
        [
            (1, 1, 1, 0, "7701", "male"),
            (1, 1, 2, 30, "77010-1234", "MALE"),
            (2, 1, 1, None, None, None),
            (2, 1, 2, 111, " 77010", "FEMALE"),
        ],
        "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, PRSN_AGE int, DRVR_ZIP string, PRSN_GNDR_ID string",
    )
    got = {(r.CRASH_ID, r.PRSN_NBR): r.reasons for r in Q.split_by_rules(persons, Q.person_rules())[1].collect()}
    assert got == {
        (1, 1): ["bad_age", "bad_zip", "unknown_gender"],
        (2, 2): ["bad_age", "bad_zip"],
    }


def test_approximate_profile_is_close(spark, sf001):
    exact = {(r.table_name, r.column_name): r for r in Q.column_null_profile(spark, sf001).collect()}
    rough = {(r.table_name, r.column_name): r for r in Q.column_null_profile(spark, sf001, exact=False).collect()}
    assert exact.keys() == rough.keys()
    for key, row in exact.items():
        assert (rough[key].row_count, rough[key].null_count) == (row.row_count, row.null_count)
        assert abs(rough[key].distinct_count - row.distinct_count) <= max(2, 0.05 * row.distinct_count), key


def test_zip_with_a_line_break_is_broken(spark):
    people = spark.createDataFrame([("77001",), ("77001\n",), ("77001-1234",)], "DRVR_ZIP string")
    rule = dict(Q.person_rules())["bad_zip"]
    assert [r.DRVR_ZIP for r in people.where(rule).collect()] == ["77001\n"]


def test_distinct_times_are_exact_where_clocks_go_back(spark):
    # Six half hours around the end of daylight saving time.
    times = spark.range(6).select(F.timestamp_micros(F.lit(1604206800000000) + F.col("id") * 1800000000).alias("CRASH_TS"))
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert Q.column_profile({"crashes": times}).first().distinct_count == 6
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_orphans_are_found_by_one_aggregate(spark, sf001):
    plan = Q.orphan_child_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1
