"""Crash-level views against DuckDB SQL, and approximate answers against exact ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.plans import crash_views as V
from tests.oracle import assert_same, duck

CASES = [
    (V.crash_latest_reports, V.CRASH_LATEST_REPORTS_SQL),
    (V.crash_summary_view, V.CRASH_SUMMARY_SQL),
    (V.monthly_crash_severity_trend, V.MONTHLY_CRASH_SEVERITY_TREND_SQL),
    (V.county_severity_rollup, V.COUNTY_SEVERITY_ROLLUP_SQL),
    (V.report_delay_profile, V.REPORT_DELAY_PROFILE_SQL),
    (V.crash_unit_count_histogram, V.CRASH_UNIT_COUNT_HISTOGRAM_SQL),
    (V.charge_text_counts, V.CHARGE_TEXT_COUNTS_SQL),
    (V.driver_zip_counts, V.DRIVER_ZIP_COUNTS_SQL),
    (V.repeat_vehicle_crashes, V.REPEAT_VEHICLE_CRASHES_SQL),
    (V.death_count_reconciliation, V.DEATH_COUNT_RECONCILIATION_SQL),
    (V.license_endorsement_restriction_profile, V.LICENSE_ENDORSEMENT_RESTRICTION_PROFILE_SQL),
    (V.contributing_factor_counts, V.CONTRIBUTING_FACTOR_COUNTS_SQL),
    (V.county_fatality_rates, V.COUNTY_FATALITY_RATES_SQL),
    (V.crash_time_profile, V.CRASH_TIME_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


def test_crash_summary_writes_a_table(spark, sf001, scratch):
    out = f"{scratch}/summary"
    written = V.crash_summary(spark, sf001, out)
    assert_same(written, duck(sf001), V.CRASH_SUMMARY_SQL)


def test_distinct_estimates_within_five_percent(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute("SELECT CNTY_NAME, count(DISTINCT CRASH_ID) FROM crashes GROUP BY 1").fetchall())
    est = dict(V.approx_distinct_crashes_by_county(spark, sf001).collect())
    assert est.keys() == exact.keys()
    for county, n in exact.items():
        assert abs(est[county] - n) <= 0.05 * n
    exact = dict(con.execute("SELECT VEH_MAKE_ID, count(DISTINCT VIN) FROM units GROUP BY 1").fetchall())
    est = dict(V.approx_distinct_vins_by_make(spark, sf001).collect())
    assert est.keys() == exact.keys()
    for make, n in exact.items():
        assert abs(est[make] - n) <= 0.05 * n


def test_age_quartiles_are_within_rank_tolerance(spark, sf001):
    persons = spark.read.parquet(f"{sf001}/primary_person.parquet")
    ages = {}
    for state, age in persons.where(F.col("PRSN_AGE").isNotNull()).select("DRVR_LIC_STATE_ID", "PRSN_AGE").collect():
        ages.setdefault(state, []).append(age)
    result = {r[0]: r[1:] for r in V.approx_age_quantiles_by_state(spark, sf001).collect()}
    assert result.keys() == ages.keys()
    for state, values in ages.items():
        values.sort()
        n = len(values)
        for q, got in zip((0.25, 0.5, 0.75), result[state]):
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1, (state, q, got)


def test_vehicle_linkage_components(spark, sf001):
    assert_same(V.vehicle_linkage_components(spark, sf001), duck(sf001), V.VEHICLE_LINKAGE_COMPONENTS_SQL)


def test_components_with_salted_hub(spark):
    from crashlens.operators.graph import connected_components

    # A hub linked to 50 nodes, a chain 100-101-...-110, and a lone node.
    edges = [(0, i) for i in range(1, 51)] + [(i, i + 1) for i in range(100, 110)]
    nodes = spark.createDataFrame([(i,) for i in list(range(0, 51)) + list(range(100, 111)) + [500]], "id bigint")
    frame = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = dict(connected_components(nodes, frame, rows_per_task=5).collect())
    assert all(got[i] == 0 for i in range(0, 51))
    assert all(got[i] == 100 for i in range(100, 111))
    assert got[500] == 500


def test_rollup_of_no_crashes_has_a_total(spark, sf0001):
    none = spark.read.parquet(f"{sf0001}/crashes.parquet").limit(0)
    assert [tuple(r) for r in V.county_severity_rollup.plan(none).collect()] == [("all", None, None, 0)]
