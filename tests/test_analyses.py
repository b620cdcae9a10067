"""The eight analyses against plain-join SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from crashlens.plans import analyses as A
from tests.oracle import assert_same, duck

CASES = [
    (A.male_persons, A.MALE_PERSONS_SQL),
    (A.male_person_count, A.MALE_PERSON_COUNT_SQL),
    (A.two_wheelers, A.TWO_WHEELERS_SQL),
    (A.two_wheeler_count, A.TWO_WHEELER_COUNT_SQL),
    (A.female_state_counts, A.FEMALE_STATE_COUNTS_SQL),
    (A.female_top_state, A.FEMALE_TOP_STATE_SQL),
    (A.make_casualties_top15, A.MAKE_CASUALTIES_TOP15_SQL),
    (A.make_casualties_5_to_15, A.MAKE_CASUALTIES_5_TO_15_SQL),
    (A.known_style_ethnicity_pairs, A.KNOWN_STYLE_ETHNICITY_PAIRS_SQL),
    (A.top_ethnicity_by_body_style, A.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    (A.alcohol_top_zips, A.ALCOHOL_TOP_ZIPS_SQL),
    (A.insured_severe_damage, A.INSURED_SEVERE_DAMAGE_SQL),
    (A.insured_severe_damage_count, A.INSURED_SEVERE_DAMAGE_COUNT_SQL),
    (A.insured_severe_damage_evidence, A.INSURED_SEVERE_DAMAGE_EVIDENCE_SQL),
    (A.top_colors, A.TOP_COLORS_SQL),
    (A.top_colors_raw, A.TOP_COLORS_RAW_SQL),
    (A.speeding_charges, A.SPEEDING_CHARGES_SQL),
    (A.licensed_drivers, A.LICENSED_DRIVERS_SQL),
    (A.speeding_make_counts, A.SPEEDING_MAKE_COUNTS_SQL),
    (A.speeding_top_makes, A.SPEEDING_TOP_MAKES_SQL),
    (A.speeding_top_makes_unfiltered, A.SPEEDING_TOP_MAKES_UNFILTERED_SQL),
    (A.speeding_top_makes_any_state, A.SPEEDING_TOP_MAKES_ANY_STATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


def test_known_style_ethnicity_pairs_on_hand_made_rows(spark):
    persons = spark.createDataFrame([(1, "WHITE"), (1, "WHITE"), (1, "UNKNOWN"), (2, "BLACK"), (3, None)], "CRASH_ID bigint, PRSN_ETHNICITY_ID string")
    units = spark.createDataFrame([(1, "VAN"), (1, "NA"), (2, "VAN"), (2, "VAN"), (3, "VAN")], "CRASH_ID bigint, VEH_BODY_STYL_ID string")
    got = sorted(tuple(r) for r in A.known_style_ethnicity_pairs.plan(persons, units).collect())
    assert got == [("VAN", "BLACK", 2), ("VAN", "WHITE", 2)]
