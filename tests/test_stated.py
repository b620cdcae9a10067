"""The as-worded analyses against DuckDB SQL on the same tables."""

from __future__ import annotations

import pytest

from crashlens.plans import stated as S
from tests.oracle import assert_same, duck

CASES = [
    (S.male_fatal_crash_count_stated, S.MALE_FATAL_CRASH_COUNT_STATED_SQL),
    (S.two_wheelers_booked_stated, S.TWO_WHEELERS_BOOKED_STATED_SQL),
    (S.female_crash_state_stated, S.FEMALE_CRASH_STATE_STATED_SQL),
    (S.make_casualties_stated, S.MAKE_CASUALTIES_STATED_SQL),
    (S.top_ethnicity_by_body_style_matched, S.TOP_ETHNICITY_BY_BODY_STYLE_MATCHED_SQL),
    (S.alcohol_crash_zips_stated, S.ALCOHOL_CRASH_ZIPS_STATED_SQL),
    (S.insured_severe_damage_crashes_stated, S.INSURED_SEVERE_DAMAGE_CRASHES_STATED_SQL),
    (S.speeding_top_makes_stated, S.SPEEDING_TOP_MAKES_STATED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)
