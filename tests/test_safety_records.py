"""Tables and figures about road safety against SQL that DuckDB runs over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from crashlens.operators.skew import heavy_keys
from crashlens.plans import analyses, feed_load, nearby, records, road_safety
from crashlens.sources.sinks import saved
from crashlens.sources.tables import CRASH_TABLES, CrashTables, ddl
from tests.oracle import assert_same, duck

CASES = [
    (analyses.ethnicity_ranks_by_body_style, analyses.ETHNICITY_RANKS_BY_BODY_STYLE_SQL),
    (records.crash_report_history, records.CRASH_REPORT_HISTORY_SQL),
    (records.person_crash_facts, records.PERSON_CRASH_FACTS_SQL),
    (records.vehicle_register, records.VEHICLE_REGISTER_SQL),
    (records.public_person_release, records.PUBLIC_PERSON_RELEASE_SQL),
    (nearby.secondary_crashes, nearby.SECONDARY_CRASHES_SQL),
    (nearby.crash_county_repair, nearby.CRASH_COUNTY_REPAIR_SQL),
    (road_safety.factor_severity_risk, road_safety.FACTOR_SEVERITY_RISK_SQL),
    (road_safety.annual_safety_report, road_safety.ANNUAL_SAFETY_REPORT_SQL),
    (road_safety.high_injury_streets, road_safety.HIGH_INJURY_STREETS_SQL),
    (feed_load.crash_feed_load, feed_load.CRASH_FEED_LOAD_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


def test_loading_clean_tables_again_sets_nothing_aside(spark, sf001, scratch):
    first = {r.table_name: r for r in feed_load.crash_feed_load(spark, sf001, f"{scratch}/first").collect()}
    clean = CrashTables(spark, paths={t: f"{scratch}/first/clean/{t}" for t in CRASH_TABLES})
    again = feed_load.load_feed(spark, clean, f"{scratch}/again").collect()
    assert {tuple(r) for r in again} == {(t, r.rows_out, 0, 0, 0, 0, r.rows_out) for t, r in first.items()}
    for table, r in first.items():
        if table != "crashes":
            reasons = [q.reason for q in spark.read.parquet(f"{scratch}/first/quarantine/{table}").select("reason").collect()]
            assert (reasons.count("no_crash"), reasons.count("no_unit")) == (r.no_crash, r.no_unit)


def test_rows_of_a_catch_all_crash_are_loaded_by_several_tasks(spark, scratch):
    frames = {t: spark.createDataFrame([], ddl(t)) for t in CRASH_TABLES}
    frames["crashes"] = spark.createDataFrame([(9, *[None] * 9)], ddl("crashes"))
    units = spark.range(4000).selectExpr("9L AS CRASH_ID", "CAST(id AS int) AS UNIT_NBR", "'CAR' AS UNIT_DESC_ID")
    frames["units"] = frames["units"].unionByName(units, allowMissingColumns=True)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        feed_load.load_feed(spark, CrashTables(spark, frames=frames), scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    written = spark.read.parquet(f"{scratch}/clean/units").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in written) == 4000 and max(r["count"] for r in written) < 3000


def test_rows_with_null_keys_and_repeats_are_set_aside(spark, scratch):
    frames = {t: spark.createDataFrame([], ddl(t)) for t in CRASH_TABLES}

    def fill(table: str, columns: str, rows: list[tuple]) -> None:
        frames[table] = frames[table].unionByName(spark.createDataFrame(rows, columns), allowMissingColumns=True)

    fill("crashes", "CRASH_ID bigint, CRASH_SEV_ID string", [(1, "A"), (1, "A"), (1, "B"), (None, "A")])
    fill("units", "CRASH_ID bigint, UNIT_NBR int", [(1, 1), (1, 1), (1, None), (2, 1), (None, 1)])
    fill("damages", "CRASH_ID bigint, DAMAGED_PROPERTY string", [(1, "FENCE"), (2, "FENCE"), (None, "FENCE"), (None, "FENCE")])
    charged = [(1, 1), (1, 1), (1, 2), (1, None), (2, 1), (2, None), (None, 1), (None, None)]
    fill("charges", "CRASH_ID bigint, UNIT_NBR int", charged)
    account = {r.table_name: tuple(r)[1:] for r in feed_load.load_feed(spark, CrashTables(spark, frames=frames), scratch).collect()}
    assert account == {
        "crashes": (4, 1, 1, 0, 0, 2),
        "units": (5, 1, 0, 2, 0, 2),
        "damages": (4, 1, 0, 2, 0, 1),
        "charges": (8, 1, 0, 2, 4, 1),
        "primary_person": (0,) * 6,
        "endorsements": (0,) * 6,
        "restrictions": (0,) * 6,
    }


def test_rows_are_dealt_out_once_if_few_keys_lack_a_parent(spark, sf0001, scratch):
    units = spark.read.parquet(f"{sf0001}/units.parquet")
    heavy = saved(heavy_keys(units, "CRASH_ID"), "heavy", f"{scratch}/heavy")
    few = spark.createDataFrame([(1, "no_crash", 0)], "CRASH_ID bigint, reason string, _bucket int")
    judged = feed_load.judged_rows(units, saved(few, "few", f"{scratch}/few"), heavy, ["CRASH_ID"])
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


def frequent_sets(baskets: list[set], least: int) -> dict[tuple, int]:
    """All sets that ``least`` baskets have, by extending the frequent ones by one item at a time."""
    items, found = sorted({i for b in baskets for i in b}), {}
    level = [(i,) for i in items]
    while level:
        counts = {s: sum(b.issuperset(s) for b in baskets) for s in level}
        kept = {s: n for s, n in counts.items() if n >= least}
        found |= kept
        level = [(*s, i) for s in kept for i in items if i > s[-1]]
    return found


@pytest.mark.parametrize("crashes", [0, 3, 700])
def test_factor_rules(spark, crashes):
    made = random.Random(2)
    names = ["speed", "alcohol", "rain", "phone", "sleep", "NA", "NONE", None]
    rows = [(i, *made.choices(names, weights=[9, 7, 5, 2, 1, 3, 3, 3], k=3)) for i in range(crashes) for _ in range(made.randrange(1, 3))]
    units = spark.createDataFrame([*rows, *rows[:9]], "CRASH_ID long, CONTRIB_FACTR_1_ID string, CONTRIB_FACTR_2_ID string, CONTRIB_FACTR_P1_ID string")
    baskets = {}
    for i, *factors in rows:
        baskets.setdefault(i, set()).update(f for f in factors if f not in ("NA", "NONE", None))
    baskets = [b for b in baskets.values() if b]
    sets = frequent_sets(baskets, max(-(-len(baskets) // 100), 1))
    expected = {}
    for items, n in sets.items():
        for c in items if len(items) > 1 else ():
            rest = tuple(i for i in items if i != c)
            confidence = n / sets[rest]
            expected[rest, c] = (n, round(confidence, 9), round(confidence * len(baskets) / sets[c,], 9))
    found = road_safety.factor_association_rules.plan(units).collect()
    assert {(tuple(r.antecedent), r.consequent): (r.crash_count, round(r.confidence, 9), round(r.lift, 9)) for r in found} == expected
    assert len(found) == len(expected)


def test_forecasts_follow_season_and_trend(spark):
    """Made-up counts: a summer peak in both counties, and one of them growing."""
    made, rows = random.Random(6), []

    def usual(county: str, k: int) -> float:
        return (60 + (k if county == "growing" else 0)) * (1 + 0.5 * math.sin(math.pi * (k % 12 - 3) / 6))

    for county in ("steady", "growing"):
        for k in range(60):
            for _ in range(round(usual(county, k) + made.gauss(0, 3))):
                rows.append((len(rows), dt.datetime(2019 + k // 12, k % 12 + 1, made.randrange(1, 29), 12), county))
    rows += [(-1, None, "steady"), (-2, dt.datetime(2020, 1, 1), None)]
    schema = "CRASH_ID long, CRASH_TS timestamp, CNTY_NAME string"
    extra = "timestamp'2024-06-01' AS RPT_TS", "'KILLED' AS CRASH_SEV_ID", "'' AS NARRATIVE"
    crashes = spark.createDataFrame(rows, schema).selectExpr("*", *extra)
    found = road_safety.county_crash_forecast.plan(crashes).collect()
    assert sorted((r.CNTY_NAME, r.month) for r in found) == [(c, dt.date(2024, m, 1)) for c in ("growing", "steady") for m in range(1, 13)]
    for r in found:
        actual = usual(r.CNTY_NAME, 59 + r.month.month)
        assert abs(r.expected_crashes - actual) < 0.15 * actual + 3
        assert r.low <= r.expected_crashes <= r.high
    assert road_safety.county_crash_forecast.plan(crashes.limit(0)).count() == 0


def test_nearest_points_anywhere_on_earth(spark):
    """Made-up places, some by the poles and the date line, some far from all others, many in one spot."""
    made = random.Random(9)
    spread = [(math.degrees(math.asin(made.uniform(-1, 1))), made.uniform(-180, 180)) for _ in range(300)]
    dense = [(30 + made.gauss(0, 0.001), -97 + made.gauss(0, 0.001)) for _ in range(300)]
    edge = [(89.9999, 10.0), (89.9999, -170.0), (10.0, 180.0), (10.0, -179.9999), (-90.0, 0.0), (30.0, -97.0), (30.0, -97.0)]
    points = [(i, *p) for i, p in enumerate([*spread, *dense, *edge])]
    places = [(10_000 + i, *p) for i, p in enumerate([*made.sample(spread, 20), (10.0, -180.0), (90.0, 0.0), (-89.0, 50.0), (30.0, -97.0), *((30 + made.gauss(0, 0.3), -97.0) for _ in range(30))])]

    def km(a: tuple, b: tuple) -> float:
        (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * nearby.EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(h)))

    schema = "id long, LATITUDE double, LONGITUDE double"
    found = nearby.nearest_points(spark.createDataFrame(places, schema), spark.createDataFrame(points, schema)).collect()
    got = {r.id: (r.point, round(r.km, 6)) for r in found}
    for i, *place in places:
        all_km = [km(place, p) for _, *p in points]
        nearest = next(k for k, d in enumerate(all_km) if d <= min(all_km) + nearby.SAME_KM)
        assert got[i] == (nearest, round(all_km[nearest], 6))
    assert nearby.nearest_points(spark.createDataFrame(places, schema), spark.createDataFrame([], schema)).count() == 0
