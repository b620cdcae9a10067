"""The eight analyses answered as their questions are worded.

The batch analyses count rows and pairs where the questions ask about
crashes; these variants count distinct crashes, match a person to their
own unit, treat a missing count as zero and rank plate states by offences.
Everything is built from per-crash sets and counts, so the catch-all crash
never becomes one large join group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.operators.counting import per_key_counts, rows, weighted_pair_counts
from crashlens.operators.ranking import by_count_then_label, first_per_group, rank_slice, ranked, top_k
from crashlens.plans import analyses as A
from crashlens.sources.tables import reads


def _crash_ids(frame: DataFrame) -> DataFrame:
    return frame.select("CRASH_ID").distinct()


@reads("primary_person")
def male_fatal_crash_count_stated(persons: DataFrame) -> DataFrame:
    """One row: distinct crashes with a MALE primary person whose DEATH_CNT > 0."""
    killed = persons.where((F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") > 0))
    return _crash_ids(killed).agg(rows().alias("crash_count"))


MALE_FATAL_CRASH_COUNT_STATED_SQL = """
SELECT count(DISTINCT CRASH_ID) AS crash_count FROM primary_person
WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 0
"""


@reads("units", "charges")
def two_wheelers_booked_stated(units: DataFrame, charges: DataFrame) -> DataFrame:
    """One row: two-wheeler unit rows whose crash has at least one charge."""
    per_crash = per_key_counts(A.two_wheelers.plan(units), ["CRASH_ID"], "_n")
    booked = per_crash.join(_crash_ids(charges), "CRASH_ID", "left_semi")
    return booked.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("two_wheeler_count"))


TWO_WHEELERS_BOOKED_STATED_SQL = f"""
SELECT count(*) AS two_wheeler_count FROM ({A.TWO_WHEELERS_SQL}) t
WHERE CRASH_ID IN (SELECT CRASH_ID FROM charges)
"""


@reads("primary_person")
def female_crash_state_stated(persons: DataFrame) -> DataFrame:
    """Licence states ranked by distinct crashes with a FEMALE primary person."""
    female = persons.where(
        (F.col("PRSN_GNDR_ID") == "FEMALE") & (F.col("DRVR_LIC_STATE_ID") != "NA")
    )
    counts = (
        female.select("DRVR_LIC_STATE_ID", "CRASH_ID")
        .distinct()
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(rows().alias("crash_count"))
    )
    return ranked(counts, by_count_then_label("crash_count", "DRVR_LIC_STATE_ID"))


FEMALE_CRASH_STATE_STATED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(DISTINCT CRASH_ID) DESC, DRVR_LIC_STATE_ID) AS INTEGER) AS rank,
       DRVR_LIC_STATE_ID, count(DISTINCT CRASH_ID) AS crash_count
FROM primary_person
WHERE PRSN_GNDR_ID = 'FEMALE' AND DRVR_LIC_STATE_ID <> 'NA'
GROUP BY DRVR_LIC_STATE_ID
"""


@reads("units")
def make_casualties_stated(units: DataFrame) -> DataFrame:
    """Makes ranked 5th to 15th by injuries plus deaths, NULL counts as 0."""
    casualties = F.coalesce(F.col("TOT_INJRY_CNT"), F.lit(0)).cast("bigint") + F.coalesce(
        F.col("DEATH_CNT"), F.lit(0)
    ).cast("bigint")
    totals = (
        units.where(F.col("VEH_MAKE_ID") != "NA")
        .groupBy("VEH_MAKE_ID")
        .agg(F.sum(casualties).alias("total_injuries"))
    )
    return rank_slice(totals, 5, 15, A.make_order())


MAKE_CASUALTIES_STATED_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_injuries DESC, VEH_MAKE_ID) AS INTEGER) AS rank,
         VEH_MAKE_ID, total_injuries
  FROM (SELECT VEH_MAKE_ID,
               CAST(sum(coalesce(TOT_INJRY_CNT, 0) + coalesce(DEATH_CNT, 0)) AS BIGINT) AS total_injuries
        FROM units WHERE VEH_MAKE_ID <> 'NA' GROUP BY VEH_MAKE_ID))
WHERE rank BETWEEN 5 AND 15
"""


@reads("primary_person", "units")
def top_ethnicity_by_body_style_matched(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per body style, the top ethnicity among persons of that very unit."""
    people = persons.where(~F.col("PRSN_ETHNICITY_ID").isin(*L.EXCLUDED_ETHNICITIES))
    vehicles = units.where(~F.col("VEH_BODY_STYL_ID").isin(*L.EXCLUDED_BODY_STYLES))
    pairs = weighted_pair_counts(
        people,
        ["PRSN_ETHNICITY_ID"],
        vehicles,
        ["VEH_BODY_STYL_ID"],
        key=["CRASH_ID", "UNIT_NBR"],
        name="pair_count",
    )
    return first_per_group(pairs, ["VEH_BODY_STYL_ID"], "pair_count", "PRSN_ETHNICITY_ID")


TOP_ETHNICITY_BY_BODY_STYLE_MATCHED_SQL = """
WITH pairs AS (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS pair_count
  FROM primary_person p JOIN units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
  WHERE u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED', 'OTHER  (EXPLAIN IN NARRATIVE)')
    AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
  GROUP BY 1, 2)
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, pair_count FROM (
  SELECT *, row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY pair_count DESC, PRSN_ETHNICITY_ID) AS rn
  FROM pairs) WHERE rn = 1
"""


@reads("primary_person", "units")
def alcohol_crash_zips_stated(persons: DataFrame, units: DataFrame) -> DataFrame:
    """The five driver ZIPs with most distinct crashes with an alcohol factor."""
    alcohol_crashes = _crash_ids(
        units.where(L.has_alcohol_factor(F.col("CONTRIB_FACTR_1_ID"), F.col("CONTRIB_FACTR_2_ID")))
    )
    zip_crashes = (
        persons.where(F.col("DRVR_ZIP").isNotNull()).select("DRVR_ZIP", "CRASH_ID").distinct()
    )
    counts = (
        zip_crashes.join(alcohol_crashes, "CRASH_ID", "left_semi")
        .groupBy("DRVR_ZIP")
        .agg(rows().alias("crash_count"))
    )
    return top_k(counts, 5, by_count_then_label("crash_count", "DRVR_ZIP"))


ALCOHOL_CRASH_ZIPS_STATED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY crash_count DESC, DRVR_ZIP) AS INTEGER) AS rank, DRVR_ZIP, crash_count
FROM (
  SELECT DRVR_ZIP, count(DISTINCT CRASH_ID) AS crash_count FROM primary_person
  WHERE DRVR_ZIP IS NOT NULL AND CRASH_ID IN (
    SELECT CRASH_ID FROM units
    WHERE contains(CONTRIB_FACTR_1_ID, 'ALCOHOL') OR contains(CONTRIB_FACTR_2_ID, 'ALCOHOL'))
  GROUP BY DRVR_ZIP)
ORDER BY crash_count DESC, DRVR_ZIP LIMIT 5
"""


@reads("damages", "units")
def insured_severe_damage_crashes_stated(damages: DataFrame, units: DataFrame) -> DataFrame:
    """One row: distinct crashes with an insured unit damaged above level 4 and
    a property note saying no damage (levels parsed as numbers)."""
    heavy = L.has_damage_level_above(F.col("VEH_DMAG_SCL_1_ID"), F.col("VEH_DMAG_SCL_2_ID"), 4)
    insured = units.where(heavy & L.is_liability_insured(F.col("FIN_RESP_TYPE_ID")))
    notes = damages.where(L.says_no_damage(F.col("DAMAGED_PROPERTY")))
    both = _crash_ids(insured).join(_crash_ids(notes), "CRASH_ID")
    return both.agg(rows().alias("crash_count"))


INSURED_SEVERE_DAMAGE_CRASHES_STATED_SQL = """
SELECT count(*) AS crash_count FROM (
  SELECT CRASH_ID FROM units
  WHERE (TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '^DAMAGED ([0-9]+)', 1) AS INTEGER) > 4
      OR TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '^DAMAGED ([0-9]+)', 1) AS INTEGER) > 4)
    AND contains(FIN_RESP_TYPE_ID, 'LIABILITY INSURANCE POLICY')
  INTERSECT
  SELECT CRASH_ID FROM damages WHERE DAMAGED_PROPERTY = 'NONE' OR starts_with(DAMAGED_PROPERTY, 'NO DAMAGE'))
"""


def offence_states(charges: DataFrame, units: DataFrame, k: int = 25) -> DataFrame:
    """The k valid plate states with most charges in crashes they appear in.

    A state's offences are the charges rows of every crash having a units
    row with that state; counted as (state, crash) pairs times charges per
    crash, so no unit-charge join is built.
    """
    valid = units.where(
        L.is_valid_plate_state(F.col("VEH_LIC_STATE_ID")) & (F.col("VEH_LIC_STATE_ID") != "NA")
    )
    state_crashes = valid.select("VEH_LIC_STATE_ID", "CRASH_ID").distinct()
    per_crash_charges = per_key_counts(charges, ["CRASH_ID"], "_c")
    offences = (
        state_crashes.join(per_crash_charges, "CRASH_ID")
        .groupBy("VEH_LIC_STATE_ID")
        .agg(F.sum("_c").cast("bigint").alias("offences"))
    )
    return top_k(offences, k, by_count_then_label("offences", "VEH_LIC_STATE_ID"))


@reads("primary_person", "charges", "units")
def speeding_top_makes_stated(
    persons: DataFrame, charges: DataFrame, units: DataFrame
) -> DataFrame:
    """Top five makes by units in speeding crashes with a licensed driver,
    a top-ten colour and one of the 25 plate states with most offences."""
    states = offence_states(charges, units).select("VEH_LIC_STATE_ID")
    colours = A.top_colors.plan(units).select("VEH_COLOR_ID")
    speeding = _crash_ids(A.speeding_charges.plan(charges))
    licensed = _crash_ids(A.licensed_drivers.plan(persons))
    kept = (
        units.where(F.col("VEH_MAKE_ID") != "NA")
        .join(F.broadcast(colours), "VEH_COLOR_ID", "left_semi")
        .join(F.broadcast(states), "VEH_LIC_STATE_ID", "left_semi")
    )
    per_crash = per_key_counts(kept, ["CRASH_ID", "VEH_MAKE_ID"], "_u")
    counts = (
        per_crash.join(speeding, "CRASH_ID", "left_semi")
        .join(licensed, "CRASH_ID", "left_semi")
        .groupBy("VEH_MAKE_ID")
        .agg(F.sum("_u").cast("bigint").alias("unit_count"))
    )
    return top_k(counts, 5, by_count_then_label("unit_count", "VEH_MAKE_ID"))


SPEEDING_TOP_MAKES_STATED_SQL = """
WITH states AS (
  SELECT s.VEH_LIC_STATE_ID, count(*) AS offences
  FROM (SELECT DISTINCT VEH_LIC_STATE_ID, CRASH_ID FROM units
        WHERE VEH_LIC_STATE_ID IS NOT NULL AND VEH_LIC_STATE_ID <> 'NA'
          AND TRY_CAST(regexp_extract(VEH_LIC_STATE_ID, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) IS NULL) s
  JOIN charges c ON c.CRASH_ID = s.CRASH_ID
  GROUP BY s.VEH_LIC_STATE_ID ORDER BY offences DESC, s.VEH_LIC_STATE_ID LIMIT 25),
colours AS (
  SELECT VEH_COLOR_ID FROM units WHERE VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY count(*) DESC, VEH_COLOR_ID LIMIT 10),
counts AS (
  SELECT VEH_MAKE_ID, count(*) AS unit_count FROM units
  WHERE VEH_MAKE_ID <> 'NA'
    AND VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
    AND VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
    AND CRASH_ID IN (SELECT CRASH_ID FROM charges WHERE contains(CHARGE, 'SPEED'))
    AND CRASH_ID IN (SELECT CRASH_ID FROM primary_person
                     WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.'))
  GROUP BY VEH_MAKE_ID)
SELECT CAST(row_number() OVER (ORDER BY unit_count DESC, VEH_MAKE_ID) AS INTEGER) AS rank, VEH_MAKE_ID, unit_count
FROM counts ORDER BY unit_count DESC, VEH_MAKE_ID LIMIT 5
"""
