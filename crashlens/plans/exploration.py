"""Exploratory queries: value profiles, join sizes and plate-state checks.

Profiles over the damage-unit join count per crash on each side and
multiply, so no pair is materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.operators.counting import (
    pair_count,
    per_key_counts,
    rows,
    triple_count,
    value_counts,
    weighted_pair_counts,
)
from crashlens.operators.ranking import by_count_then_label, top_k
from crashlens.operators.skew import skew_join
from crashlens.sources.tables import reads


@reads("primary_person")
def person_profile(persons: DataFrame) -> DataFrame:
    """Value frequencies of PRSN_GNDR_ID and DRVR_LIC_TYPE_ID."""
    return value_counts(persons, ["PRSN_GNDR_ID", "DRVR_LIC_TYPE_ID"])


@reads("units")
def unit_profile(units: DataFrame) -> DataFrame:
    """Value frequencies of VEH_BODY_STYL_ID and UNIT_DESC_ID."""
    return value_counts(units, ["VEH_BODY_STYL_ID", "UNIT_DESC_ID"])


def _profile_sql(table: str, columns: list[str], count_name: str = "count") -> str:
    parts = [
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS {count_name} "
        f"FROM {table} GROUP BY {c}"
        for c in columns
    ]
    return " UNION ALL ".join(parts)


PERSON_PROFILE_SQL = _profile_sql("primary_person", ["PRSN_GNDR_ID", "DRVR_LIC_TYPE_ID"])
UNIT_PROFILE_SQL = _profile_sql("units", ["VEH_BODY_STYL_ID", "UNIT_DESC_ID"])


@reads("units")
def top_casualty_units(units: DataFrame) -> DataFrame:
    """The ten unit rows with most injuries plus deaths, fully tie-broken."""
    scored = units.select(
        "CRASH_ID",
        "VEH_MAKE_ID",
        "TOT_INJRY_CNT",
        "DEATH_CNT",
        (F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).alias("ALL_INJURIES"),
    )
    order = [
        F.col("ALL_INJURIES").desc_nulls_last(),
        F.col("CRASH_ID").asc_nulls_last(),
        F.col("VEH_MAKE_ID").asc_nulls_last(),
        F.col("TOT_INJRY_CNT").desc_nulls_last(),
        F.col("DEATH_CNT").desc_nulls_last(),
    ]
    return top_k(scored, 10, order)


TOP_CASUALTY_UNITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ALL_INJURIES DESC NULLS LAST, CRASH_ID ASC NULLS LAST,
         VEH_MAKE_ID ASC NULLS LAST, TOT_INJRY_CNT DESC NULLS LAST, DEATH_CNT DESC NULLS LAST) AS INTEGER) AS rank,
       CRASH_ID, VEH_MAKE_ID, TOT_INJRY_CNT, DEATH_CNT, ALL_INJURIES
FROM (SELECT CRASH_ID, VEH_MAKE_ID, TOT_INJRY_CNT, DEATH_CNT, TOT_INJRY_CNT + DEATH_CNT AS ALL_INJURIES FROM units)
ORDER BY ALL_INJURIES DESC NULLS LAST, CRASH_ID ASC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST,
         TOT_INJRY_CNT DESC NULLS LAST, DEATH_CNT DESC NULLS LAST
LIMIT 10
"""


@reads("primary_person", "units")
def body_style_ethnicity_pairs(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person-unit pairs per body style and ethnicity, nothing excluded."""
    pairs = weighted_pair_counts(persons, ["PRSN_ETHNICITY_ID"], units, ["VEH_BODY_STYL_ID"])
    return pairs.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "pair_count")


BODY_STYLE_ETHNICITY_PAIRS_SQL = """
SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS pair_count
FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID
GROUP BY 1, 2
"""


def _ids(frame: DataFrame) -> DataFrame:
    return frame.select("CRASH_ID")


@reads("primary_person", "units", "charges", "damages")
def join_cardinality(
    persons: DataFrame, units: DataFrame, charges: DataFrame, damages: DataFrame
) -> DataFrame:
    """Sizes of the person-unit, damage-unit and person-charge-unit joins."""
    return (
        pair_count(_ids(persons), _ids(units)).select(F.lit("person_unit").alias("join_name"), "pair_count")
        .unionByName(
            pair_count(_ids(damages), _ids(units)).select(F.lit("damage_unit").alias("join_name"), "pair_count")
        )
        .unionByName(
            triple_count(_ids(persons), _ids(charges), _ids(units)).select(
                F.lit("person_charge_unit").alias("join_name"), "pair_count"
            )
        )
    )


JOIN_CARDINALITY_SQL = """
SELECT 'person_unit' AS join_name, count(*) AS pair_count
FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID
UNION ALL
SELECT 'damage_unit', count(*) FROM damages d JOIN units u ON d.CRASH_ID = u.CRASH_ID
UNION ALL
SELECT 'person_charge_unit', CAST(sum(p.n * c.n * u.n) AS BIGINT)
FROM (SELECT CRASH_ID, count(*) n FROM primary_person GROUP BY 1) p
JOIN (SELECT CRASH_ID, count(*) n FROM charges GROUP BY 1) c ON p.CRASH_ID = c.CRASH_ID
JOIN (SELECT CRASH_ID, count(*) n FROM units GROUP BY 1) u ON u.CRASH_ID = p.CRASH_ID
"""


@reads("damages", "units")
def damage_unit_pairs(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Each damage note with the number of unit rows of its crash (>= 1)."""
    per_crash = per_key_counts(units, ["CRASH_ID"], "unit_rows")
    return skew_join(damages, per_crash, "CRASH_ID").select("CRASH_ID", "DAMAGED_PROPERTY", "unit_rows")


DAMAGE_UNIT_PAIRS_SQL = """
SELECT d.CRASH_ID, d.DAMAGED_PROPERTY, u.unit_rows
FROM damages d JOIN (SELECT CRASH_ID, count(*) AS unit_rows FROM units GROUP BY 1) u ON d.CRASH_ID = u.CRASH_ID
"""

_DAMAGE_PROFILE_COLUMNS = ["VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID"]


@reads("damages", "units")
def damage_insurance_profile(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Value frequencies of both damage scales and insurance type over the
    damage-unit pairs: unit values counted per crash, times damage rows."""
    long = units.select(
        "CRASH_ID",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in _DAMAGE_PROFILE_COLUMNS])
        ).alias("cv"),
    ).select("CRASH_ID", F.col("cv.c").alias("column_name"), F.col("cv.v").alias("value"))
    unit_values = per_key_counts(long, ["CRASH_ID", "column_name", "value"], "_u")
    notes = per_key_counts(damages, ["CRASH_ID"], "_d")
    return (
        unit_values.join(notes, "CRASH_ID")
        .groupBy("column_name", "value")
        .agg(F.sum(F.col("_u") * F.col("_d")).cast("bigint").alias("pair_count"))
    )


DAMAGE_INSURANCE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, u.{c} AS value, count(*) AS pair_count "
    f"FROM damages d JOIN units u ON d.CRASH_ID = u.CRASH_ID GROUP BY u.{c}"
    for c in _DAMAGE_PROFILE_COLUMNS
)


@reads("damages", "units")
def no_damage_wordings(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Pairs per exact property note starting with NO DAMAGE or NONE."""
    notes = damages.where(
        L.is_true(F.col("DAMAGED_PROPERTY").startswith("NO DAMAGE") | F.col("DAMAGED_PROPERTY").startswith("NONE"))
    )
    per_note = per_key_counts(notes, ["CRASH_ID", "DAMAGED_PROPERTY"], "_d")
    per_crash_units = per_key_counts(units, ["CRASH_ID"], "_u")
    return (
        per_note.join(per_crash_units, "CRASH_ID")
        .groupBy("DAMAGED_PROPERTY")
        .agg(F.sum(F.col("_d") * F.col("_u")).cast("bigint").alias("pair_count"))
    )


NO_DAMAGE_WORDINGS_SQL = """
SELECT d.DAMAGED_PROPERTY, count(*) AS pair_count
FROM damages d JOIN units u ON d.CRASH_ID = u.CRASH_ID
WHERE starts_with(d.DAMAGED_PROPERTY, 'NO DAMAGE') OR starts_with(d.DAMAGED_PROPERTY, 'NONE')
GROUP BY d.DAMAGED_PROPERTY
"""


def _plate_states(units: DataFrame) -> DataFrame:
    return units.groupBy("VEH_LIC_STATE_ID").agg(rows().alias("count"))


def _plate_order():
    return by_count_then_label("count", "VEH_LIC_STATE_ID")


@reads("units")
def top_plate_states(units: DataFrame) -> DataFrame:
    """The 25 most frequent plate-state values, junk and NULL included."""
    return top_k(_plate_states(units), 25, _plate_order())


@reads("units")
def invalid_plate_states(units: DataFrame) -> DataFrame:
    """The 25 most frequent plate-state values that are integer-like junk."""
    junk = units.where(L.is_true(L.is_integer_like(F.col("VEH_LIC_STATE_ID"))))
    return top_k(_plate_states(junk), 25, _plate_order())


@reads("units")
def valid_plate_states(units: DataFrame) -> DataFrame:
    """The 25 most frequent plate-state values that are not integer-like."""
    valid = units.where(~L.is_true(L.is_integer_like(F.col("VEH_LIC_STATE_ID"))))
    return top_k(_plate_states(valid), 25, _plate_order())


def _plate_sql(where: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, VEH_LIC_STATE_ID ASC NULLS LAST) AS INTEGER) AS rank,
       VEH_LIC_STATE_ID, count(*) AS count
FROM units {where} GROUP BY VEH_LIC_STATE_ID
ORDER BY count DESC, VEH_LIC_STATE_ID ASC NULLS LAST LIMIT 25
"""


_INTEGER_LIKE = (
    "TRY_CAST(regexp_extract(VEH_LIC_STATE_ID, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) IS NOT NULL"
)
TOP_PLATE_STATES_SQL = _plate_sql("")
INVALID_PLATE_STATES_SQL = _plate_sql(f"WHERE VEH_LIC_STATE_ID IS NOT NULL AND {_INTEGER_LIKE}")
VALID_PLATE_STATES_SQL = _plate_sql(f"WHERE VEH_LIC_STATE_ID IS NULL OR NOT ({_INTEGER_LIKE})")
