"""The eight crash analyses, each as a stored table and an answer.

Semantics follow the established batch job exactly: text compares exactly,
joins pair rows on ``CRASH_ID`` alone (so every person meets every unit of
their crash) and repeated rows count as often as they occur. The ``_stated``
variants in :mod:`crashlens.plans.stated` answer the questions as worded.

Pair and triple counts are computed per crash first and multiplied (see
:mod:`crashlens.operators.counting`); only analysis 7, whose stored table
is the pairs themselves, builds a row-level join, and it salts heavy keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.operators.counting import COPIES, rows, count_if, pair_count, repeated, weighted_pair_counts
from crashlens.operators.ranking import (
    by_count_then_label,
    first_per_group,
    rank_slice,
    ranked,
    top_k,
)
from crashlens.operators.skew import skew_join
from crashlens.sources.tables import reads

# ---------------------------------------------------------------- analysis 1


@reads("primary_person")
def male_persons(persons: DataFrame) -> DataFrame:
    """Every primary person recorded exactly as MALE, all columns."""
    return persons.where(F.col("PRSN_GNDR_ID") == "MALE")


@reads("primary_person")
def male_person_count(persons: DataFrame) -> DataFrame:
    """One row: the number of primary-person rows recorded as MALE."""
    return male_persons.plan(persons).agg(rows().alias("male_person_count"))


MALE_PERSONS_SQL = "SELECT * FROM primary_person WHERE PRSN_GNDR_ID = 'MALE'"
MALE_PERSON_COUNT_SQL = (
    "SELECT count(*) AS male_person_count FROM primary_person WHERE PRSN_GNDR_ID = 'MALE'"
)

# ---------------------------------------------------------------- analysis 2


@reads("units")
def two_wheelers(units: DataFrame) -> DataFrame:
    """Units with a MOTORCYCLE body style or a PEDALCYCLIST description."""
    return units.where(L.is_two_wheeler(F.col("VEH_BODY_STYL_ID"), F.col("UNIT_DESC_ID")))


@reads("units")
def two_wheeler_count(units: DataFrame) -> DataFrame:
    """One row: the number of two-wheeler unit rows."""
    return two_wheelers.plan(units).agg(rows().alias("two_wheeler_count"))


TWO_WHEELERS_SQL = """
SELECT * FROM units
WHERE coalesce(contains(VEH_BODY_STYL_ID, 'MOTORCYCLE'), false)
   OR coalesce(UNIT_DESC_ID = 'PEDALCYCLIST', false)
"""
TWO_WHEELER_COUNT_SQL = f"SELECT count(*) AS two_wheeler_count FROM ({TWO_WHEELERS_SQL})"

# ---------------------------------------------------------------- analysis 3


def _female_states(persons: DataFrame) -> DataFrame:
    return (
        persons.where(F.col("PRSN_GNDR_ID") == "FEMALE")
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(rows().alias("count"))
    )


@reads("primary_person")
def female_state_counts(persons: DataFrame) -> DataFrame:
    """Licence states ranked by female primary-person rows (NULL a state)."""
    return ranked(_female_states(persons), by_count_then_label("count", "DRVR_LIC_STATE_ID"))


@reads("primary_person")
def female_top_state(persons: DataFrame) -> DataFrame:
    """The licence state with most female primary persons, and its count."""
    best = top_k(_female_states(persons), 1, by_count_then_label("count", "DRVR_LIC_STATE_ID"))
    return best.select("DRVR_LIC_STATE_ID", "count")


FEMALE_STATE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, DRVR_LIC_STATE_ID ASC NULLS LAST) AS INTEGER) AS rank,
       DRVR_LIC_STATE_ID, count(*) AS count
FROM primary_person WHERE PRSN_GNDR_ID = 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
"""
FEMALE_TOP_STATE_SQL = f"""
SELECT DRVR_LIC_STATE_ID, count FROM ({FEMALE_STATE_COUNTS_SQL}) WHERE rank = 1
"""

# ---------------------------------------------------------------- analysis 4


def _make_casualties(units: DataFrame) -> DataFrame:
    casualties = F.col("TOT_INJRY_CNT").cast("bigint") + F.col("DEATH_CNT").cast("bigint")
    return (
        units.where(F.col("VEH_MAKE_ID") != "NA")
        .groupBy("VEH_MAKE_ID")
        .agg(F.sum(casualties).alias("total_injuries"))
    )


def make_order():
    return by_count_then_label("total_injuries", "VEH_MAKE_ID")


@reads("units")
def make_casualties_top15(units: DataFrame) -> DataFrame:
    """The 15 makes with most injuries plus deaths (NULL sums rank last)."""
    return top_k(_make_casualties(units), 15, make_order())


@reads("units")
def make_casualties_5_to_15(units: DataFrame) -> DataFrame:
    """Ranks 5 to 15 of make_casualties_top15."""
    return rank_slice(_make_casualties(units), 5, 15, make_order())


MAKE_CASUALTIES_TOP15_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_injuries DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS rank,
         VEH_MAKE_ID, total_injuries
  FROM (SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS total_injuries
        FROM units WHERE VEH_MAKE_ID <> 'NA' GROUP BY VEH_MAKE_ID))
WHERE rank <= 15
"""
MAKE_CASUALTIES_5_TO_15_SQL = f"SELECT * FROM ({MAKE_CASUALTIES_TOP15_SQL}) WHERE rank >= 5"

# ---------------------------------------------------------------- analysis 5


def _style_ethnicity_pairs(persons: DataFrame, units: DataFrame) -> DataFrame:
    people = persons.where(~F.col("PRSN_ETHNICITY_ID").isin(*L.EXCLUDED_ETHNICITIES))
    vehicles = units.where(~F.col("VEH_BODY_STYL_ID").isin(*L.EXCLUDED_BODY_STYLES))
    return weighted_pair_counts(
        people, ["PRSN_ETHNICITY_ID"], vehicles, ["VEH_BODY_STYL_ID"], name="pair_count"
    )


@reads("primary_person", "units")
def known_style_ethnicity_pairs(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person-unit pairs per body style and ethnicity, without unknown or
    unreported values of either."""
    return _style_ethnicity_pairs(persons, units).select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "pair_count")


KNOWN_STYLE_ETHNICITY_PAIRS_SQL = """
SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS pair_count
FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID
WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
  AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
GROUP BY 1, 2
"""


@reads("primary_person", "units")
def top_ethnicity_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per body style, the ethnicity with most person-unit pairs in its crashes."""
    pairs = _style_ethnicity_pairs(persons, units)
    best = first_per_group(pairs, ["VEH_BODY_STYL_ID"], "pair_count", "PRSN_ETHNICITY_ID")
    return best.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


TOP_ETHNICITY_BY_BODY_STYLE_SQL = f"""
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY pair_count DESC, PRSN_ETHNICITY_ID) AS rn
  FROM ({KNOWN_STYLE_ETHNICITY_PAIRS_SQL})) WHERE rn = 1
"""


@reads("primary_person", "units")
def ethnicity_ranks_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Every ethnicity ranked within each body style by person-unit pairs, without unknown values."""
    # A body style has one row for each ethnicity, so its window is small.
    order = Window.partitionBy("VEH_BODY_STYL_ID").orderBy(*by_count_then_label("pair_count", "PRSN_ETHNICITY_ID"))
    return known_style_ethnicity_pairs.plan(persons, units).withColumn("rank", F.row_number().over(order))


ETHNICITY_RANKS_BY_BODY_STYLE_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY pair_count DESC, PRSN_ETHNICITY_ID) AS INTEGER) AS rank
FROM ({KNOWN_STYLE_ETHNICITY_PAIRS_SQL})
"""

# ---------------------------------------------------------------- analysis 6


def _alcohol_zip_pairs(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Kept (unit, person) pairs per ZIP, counted per crash and multiplied.

    A pair is kept when the unit has an alcohol factor or the person tested
    Positive; so a positive person weighs all units of the crash, any other
    person only its alcohol units.
    """
    per_crash = units.groupBy("CRASH_ID").agg(
        rows().alias("_units"),
        count_if(L.has_alcohol_factor(F.col("CONTRIB_FACTR_1_ID"), F.col("CONTRIB_FACTR_2_ID")))
        .alias("_alcohol_units"),
    )
    people = (
        persons.where(F.col("DRVR_ZIP").isNotNull())
        .groupBy("CRASH_ID", "DRVR_ZIP", L.is_true(F.col("PRSN_ALC_RSLT_ID") == "Positive").alias("_pos"))
        .agg(rows().alias("_people"))
    )
    weight = F.when(F.col("_pos"), F.col("_units")).otherwise(F.col("_alcohol_units"))
    return (
        people.join(per_crash, "CRASH_ID")
        .groupBy("DRVR_ZIP")
        .agg(F.sum(F.col("_people") * weight).cast("bigint").alias("count"))
        .where(F.col("count") > 0)
    )


@reads("primary_person", "units")
def alcohol_top_zips(persons: DataFrame, units: DataFrame) -> DataFrame:
    """The five driver ZIPs with most person-unit pairs where alcohol counted."""
    return top_k(_alcohol_zip_pairs(persons, units), 5, by_count_then_label("count", "DRVR_ZIP"))


ALCOHOL_TOP_ZIPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, DRVR_ZIP) AS INTEGER) AS rank, DRVR_ZIP, count
FROM (
  SELECT p.DRVR_ZIP, count(*) AS count
  FROM units u JOIN primary_person p ON u.CRASH_ID = p.CRASH_ID
  WHERE p.DRVR_ZIP IS NOT NULL
    AND (u.CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR u.CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%'
         OR p.PRSN_ALC_RSLT_ID = 'Positive')
  GROUP BY p.DRVR_ZIP)
ORDER BY count DESC, DRVR_ZIP LIMIT 5
"""

# ---------------------------------------------------------------- analysis 7


def insured_heavy_units(units: DataFrame) -> DataFrame:
    """Units heavily damaged by the text rule and liability-insured."""
    return units.where(
        (L.is_heavy_damage_text(F.col("VEH_DMAG_SCL_1_ID")) | L.is_heavy_damage_text(F.col("VEH_DMAG_SCL_2_ID")))
        & L.is_liability_insured(F.col("FIN_RESP_TYPE_ID"))
    )


def no_damage_notes(damages: DataFrame) -> DataFrame:
    """Property notes of exactly NONE or starting with NO DAMAGE."""
    return damages.where(L.says_no_damage(F.col("DAMAGED_PROPERTY")))


def units_with_notes(units: DataFrame, notes: DataFrame, **skew) -> DataFrame:
    """Each unit with each wording of its crash's notes, and the number of notes so worded in ``COPIES``.

    The catch-all crash gathers both units and notes, so its pairs grow with the square of the data.
    Its notes have few wordings, so these rows don't; :func:`repeated` makes the pairs of them.
    """
    wordings = notes.groupBy("CRASH_ID", "DAMAGED_PROPERTY").agg(rows().alias(COPIES))
    unit_cols = [c for c in units.columns if c != "CRASH_ID"]
    return skew_join(units, wordings, "CRASH_ID", **skew).select("CRASH_ID", "DAMAGED_PROPERTY", *unit_cols, COPIES)


def insured_severe_damage_wordings(damages: DataFrame, units: DataFrame, **skew) -> DataFrame:
    """The rows of :func:`insured_severe_damage`, those of equally worded notes as one with their number."""
    return units_with_notes(insured_heavy_units(units), no_damage_notes(damages), **skew)


@reads("damages", "units")
def insured_severe_damage(damages: DataFrame, units: DataFrame, **skew) -> DataFrame:
    """Damage-unit pairs: heavily damaged, liability-insured units in crashes
    whose property note says no damage. CRASH_ID, the note, then units columns."""
    return repeated(insured_severe_damage_wordings(damages, units, **skew))


@reads("damages", "units")
def insured_severe_damage_count(damages: DataFrame, units: DataFrame) -> DataFrame:
    """One row: the number of analysis-7 pairs, counted without building them."""
    return pair_count(no_damage_notes(damages), insured_heavy_units(units)).select(
        F.col("pair_count").alias("insured_severe_damage_count")
    )


@reads("damages", "units")
def insured_severe_damage_evidence(damages: DataFrame, units: DataFrame) -> DataFrame:
    """The damage, insurance and property values behind each analysis-7 row."""
    evidence = ["CRASH_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID"]
    return insured_severe_damage.plan(damages, units.select(*evidence)).select(*evidence, "DAMAGED_PROPERTY")


_A7_WHERE = """
  ((u.VEH_DMAG_SCL_1_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_1_ID NOT IN ('NA', 'NO DAMAGE'))
   OR (u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4' AND u.VEH_DMAG_SCL_2_ID NOT IN ('NA', 'NO DAMAGE')))
  AND (d.DAMAGED_PROPERTY = 'NONE' OR d.DAMAGED_PROPERTY LIKE 'NO DAMAGE%')
  AND u.FIN_RESP_TYPE_ID LIKE '%LIABILITY INSURANCE POLICY%'
"""
INSURED_SEVERE_DAMAGE_SQL = f"""
SELECT d.CRASH_ID, d.DAMAGED_PROPERTY, u.* EXCLUDE (CRASH_ID)
FROM damages d JOIN units u ON d.CRASH_ID = u.CRASH_ID
WHERE {_A7_WHERE}
"""
INSURED_SEVERE_DAMAGE_COUNT_SQL = f"""
SELECT count(*) AS insured_severe_damage_count
FROM damages d JOIN units u ON d.CRASH_ID = u.CRASH_ID WHERE {_A7_WHERE}
"""
INSURED_SEVERE_DAMAGE_EVIDENCE_SQL = f"""
SELECT d.CRASH_ID, u.VEH_DMAG_SCL_1_ID, u.VEH_DMAG_SCL_2_ID, u.FIN_RESP_TYPE_ID, d.DAMAGED_PROPERTY
FROM damages d JOIN units u ON d.CRASH_ID = u.CRASH_ID WHERE {_A7_WHERE}
"""

# ---------------------------------------------------------------- analysis 8


def _color_counts(units: DataFrame) -> DataFrame:
    return units.groupBy("VEH_COLOR_ID").agg(rows().alias("count"))


@reads("units")
def top_colors(units: DataFrame) -> DataFrame:
    """The ten most frequent vehicle colours, NULL and 'NA' left out."""
    counts = _color_counts(units).where(F.col("VEH_COLOR_ID") != "NA")
    return top_k(counts, 10, by_count_then_label("count", "VEH_COLOR_ID"))


@reads("units")
def top_colors_raw(units: DataFrame) -> DataFrame:
    """The ten most frequent vehicle colour values, NULL and 'NA' included."""
    return top_k(_color_counts(units), 10, by_count_then_label("count", "VEH_COLOR_ID"))


TOP_COLORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, VEH_COLOR_ID) AS INTEGER) AS rank,
       VEH_COLOR_ID, count(*) AS count
FROM units WHERE VEH_COLOR_ID <> 'NA' GROUP BY VEH_COLOR_ID
ORDER BY count DESC, VEH_COLOR_ID LIMIT 10
"""
TOP_COLORS_RAW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS LAST) AS INTEGER) AS rank,
       VEH_COLOR_ID, count(*) AS count
FROM units GROUP BY VEH_COLOR_ID
ORDER BY count DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10
"""


@reads("charges")
def speeding_charges(charges: DataFrame) -> DataFrame:
    """Every charge whose text contains SPEED (case-sensitive)."""
    return charges.where(L.mentions_speed(F.col("CHARGE")))


@reads("primary_person")
def licensed_drivers(persons: DataFrame) -> DataFrame:
    """Primary persons with a regular or commercial driver licence."""
    return persons.where(L.is_licensed(F.col("DRVR_LIC_TYPE_ID")))


SPEEDING_CHARGES_SQL = "SELECT * FROM charges WHERE contains(CHARGE, 'SPEED')"
LICENSED_DRIVERS_SQL = (
    "SELECT * FROM primary_person WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')"
)


def speeding_triples_per_make(
    persons: DataFrame,
    charges: DataFrame,
    units: DataFrame,
    colour_test: bool = True,
    state_test: str | None = "valid",
) -> DataFrame:
    """(VEH_MAKE_ID, count) of (licensed person, speeding charge, unit) triples.

    Per crash, P licensed persons and C speeding charges give each kept unit
    the weight P * C; units are first counted per (crash, make). Colours are
    the ten of top_colors, applied as a broadcast semi join of ten rows.
    ``state_test`` is ``"valid"`` (not NULL, not integer-like),
    ``"not_null"`` or ``None``.
    """
    per_crash_people = (
        licensed_drivers.plan(persons).groupBy("CRASH_ID").agg(rows().alias("_p"))
    )
    per_crash_charges = (
        speeding_charges.plan(charges).groupBy("CRASH_ID").agg(rows().alias("_c"))
    )
    kept = units
    if colour_test:
        colours = top_colors.plan(units).select("VEH_COLOR_ID")
        kept = kept.join(F.broadcast(colours), "VEH_COLOR_ID", "left_semi")
    if state_test == "valid":
        kept = kept.where(L.is_valid_plate_state(F.col("VEH_LIC_STATE_ID")))
    elif state_test == "not_null":
        kept = kept.where(F.col("VEH_LIC_STATE_ID").isNotNull())
    elif state_test is not None:
        raise ValueError(f"unknown state test {state_test!r}")
    per_crash_units = kept.groupBy("CRASH_ID", "VEH_MAKE_ID").agg(rows().alias("_u"))
    return (
        per_crash_people.join(per_crash_charges, "CRASH_ID")
        .join(per_crash_units, "CRASH_ID")
        .groupBy("VEH_MAKE_ID")
        .agg(F.sum(F.col("_p") * F.col("_c") * F.col("_u")).cast("bigint").alias("count"))
    )


def speeding_order():
    return by_count_then_label("count", "VEH_MAKE_ID")


@reads("primary_person", "charges", "units")
def speeding_make_counts(persons: DataFrame, charges: DataFrame, units: DataFrame) -> DataFrame:
    """Makes ranked by speeding-crash triples with licensed drivers, top-ten
    colours and valid plate states; NULL and 'NA' makes included."""
    return ranked(speeding_triples_per_make(persons, charges, units), speeding_order())


@reads("primary_person", "charges", "units")
def speeding_top_makes(persons: DataFrame, charges: DataFrame, units: DataFrame) -> DataFrame:
    """The first five rows of speeding_make_counts."""
    return top_k(speeding_triples_per_make(persons, charges, units), 5, speeding_order())


@reads("primary_person", "charges", "units")
def speeding_top_makes_unfiltered(
    persons: DataFrame, charges: DataFrame, units: DataFrame
) -> DataFrame:
    """Top five makes by speeding triples, with no colour or plate-state test."""
    triples = speeding_triples_per_make(persons, charges, units, colour_test=False, state_test=None)
    return top_k(triples, 5, speeding_order())


@reads("primary_person", "charges", "units")
def speeding_top_makes_any_state(
    persons: DataFrame, charges: DataFrame, units: DataFrame
) -> DataFrame:
    """Top five makes as in analysis 8, keeping numeric plate states."""
    triples = speeding_triples_per_make(persons, charges, units, state_test="not_null")
    return top_k(triples, 5, speeding_order())


def _speeding_sql(unit_filter: str, limit: str) -> str:
    return f"""
WITH colours AS (
  SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID LIMIT 10),
counts AS (
  SELECT u.VEH_MAKE_ID, count(*) AS count
  FROM primary_person p
  JOIN charges c ON p.CRASH_ID = c.CRASH_ID
  JOIN units u ON u.CRASH_ID = p.CRASH_ID
  WHERE p.DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
    AND contains(c.CHARGE, 'SPEED') {unit_filter}
  GROUP BY u.VEH_MAKE_ID)
SELECT CAST(row_number() OVER (ORDER BY count DESC, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS rank,
       VEH_MAKE_ID, count
FROM counts ORDER BY count DESC, VEH_MAKE_ID ASC NULLS LAST {limit}
"""


_INTEGER_LIKE_SQL = (
    "TRY_CAST(regexp_extract(u.VEH_LIC_STATE_ID, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) IS NOT NULL"
)
_COLOUR_SQL = "AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)"
SPEEDING_MAKE_COUNTS_SQL = _speeding_sql(
    f"{_COLOUR_SQL} AND u.VEH_LIC_STATE_ID IS NOT NULL AND NOT ({_INTEGER_LIKE_SQL})", ""
)
SPEEDING_TOP_MAKES_SQL = _speeding_sql(
    f"{_COLOUR_SQL} AND u.VEH_LIC_STATE_ID IS NOT NULL AND NOT ({_INTEGER_LIKE_SQL})", "LIMIT 5"
)
SPEEDING_TOP_MAKES_UNFILTERED_SQL = _speeding_sql("", "LIMIT 5")
SPEEDING_TOP_MAKES_ANY_STATE_SQL = _speeding_sql(
    f"{_COLOUR_SQL} AND u.VEH_LIC_STATE_ID IS NOT NULL", "LIMIT 5"
)
