"""Exploratory queries against DuckDB SQL on the same tables."""

from __future__ import annotations

import pytest

from crashlens.plans import exploration as E
from tests.oracle import assert_same, duck

CASES = [
    (E.person_profile, E.PERSON_PROFILE_SQL),
    (E.unit_profile, E.UNIT_PROFILE_SQL),
    (E.top_casualty_units, E.TOP_CASUALTY_UNITS_SQL),
    (E.body_style_ethnicity_pairs, E.BODY_STYLE_ETHNICITY_PAIRS_SQL),
    (E.join_cardinality, E.JOIN_CARDINALITY_SQL),
    (E.damage_unit_pairs, E.DAMAGE_UNIT_PAIRS_SQL),
    (E.damage_insurance_profile, E.DAMAGE_INSURANCE_PROFILE_SQL),
    (E.no_damage_wordings, E.NO_DAMAGE_WORDINGS_SQL),
    (E.top_plate_states, E.TOP_PLATE_STATES_SQL),
    (E.invalid_plate_states, E.INVALID_PLATE_STATES_SQL),
    (E.valid_plate_states, E.VALID_PLATE_STATES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)
