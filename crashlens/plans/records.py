"""Tables that other work builds on: report history, person facts, vehicles, public records.

Each is one row per thing (a report version, a person, a vehicle), however often the feed
repeats or corrects it, and is written as a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.operators.counting import count_if, rows
from crashlens.operators.dedup import CRASH_REPORT_ORDER, current_reports, distinct_rows
from crashlens.plans.crash_views import current_reports_sql
from crashlens.session import shared_dir
from crashlens.sources.sinks import written_as_table
from crashlens.sources.tables import reads


@written_as_table
@reads("crashes")
def crash_report_history(crashes: DataFrame) -> DataFrame:
    """Every version of each crash report and the time span in which it was the current one.

    A version is a distinct combination of report time, severity and narrative. Versions are numbered from 1
    in that order; each ends when the next one begins, and the last one is current.
    """
    versions = crashes.select("CRASH_ID", *CRASH_REPORT_ORDER).distinct()
    in_order = Window.partitionBy("CRASH_ID").orderBy(*CRASH_REPORT_ORDER)
    return versions.select(
        "CRASH_ID",
        F.row_number().over(in_order).alias("version"),
        "CRASH_SEV_ID",
        "NARRATIVE",
        F.col("RPT_TS").alias("valid_from"),
        F.lead("RPT_TS").over(in_order).alias("valid_to"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"),
    )


CRASH_REPORT_HISTORY_SQL = """
SELECT CRASH_ID, CAST(row_number() OVER w AS INTEGER) AS version, CRASH_SEV_ID, NARRATIVE,
       timezone('UTC', RPT_TS) AS valid_from, timezone('UTC', lead(RPT_TS) OVER w) AS valid_to,
       lead(true) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT CRASH_ID, RPT_TS, CRASH_SEV_ID, NARRATIVE FROM crashes)
WINDOW w AS (PARTITION BY CRASH_ID ORDER BY RPT_TS NULLS FIRST, CRASH_SEV_ID NULLS FIRST, NARRATIVE NULLS FIRST)
"""


@written_as_table
@reads("primary_person", "units", "charges", "crashes")
def person_crash_facts(persons: DataFrame, units: DataFrame, charges: DataFrame, crashes: DataFrame) -> DataFrame:
    """One row per distinct person row, with their own unit, their own charges and the crash's current report.

    Make and body style are known only if exactly one distinct unit row has the person's unit number. Units and
    charges are counted per person before they are joined, so no person is lost or multiplied.
    """
    reports = current_reports(crashes.select("CRASH_ID", *CRASH_REPORT_ORDER, "CRASH_TS", "CNTY_NAME"))
    only = rows() == 1
    own_unit = distinct_rows(units).groupBy("CRASH_ID", "UNIT_NBR").agg(
        rows().alias("unit_rows"),
        F.when(only, F.max("VEH_MAKE_ID")).alias("VEH_MAKE_ID"),
        F.when(only, F.max("VEH_BODY_STYL_ID")).alias("VEH_BODY_STYL_ID"),
    )
    own_charges = distinct_rows(charges).groupBy("CRASH_ID", "UNIT_NBR", "PRSN_NBR").agg(
        rows().alias("charge_rows"), count_if(L.mentions_speed(F.col("CHARGE"))).alias("speeding_charge_rows")
    )
    facts = (
        distinct_rows(persons)
        .select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_GNDR_ID", "PRSN_AGE", "PRSN_INJRY_SEV_ID")
        .join(own_charges, ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"], "left")
        .join(own_unit, ["CRASH_ID", "UNIT_NBR"], "left")
        .join(reports.select("CRASH_ID", "CRASH_TS", "CRASH_SEV_ID", "CNTY_NAME"), "CRASH_ID", "left")
        .fillna(0, ["unit_rows", "charge_rows", "speeding_charge_rows"])
    )
    return facts.select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_GNDR_ID", "PRSN_AGE", "PRSN_INJRY_SEV_ID", "CRASH_TS", "CRASH_SEV_ID",
        "CNTY_NAME", "unit_rows", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "charge_rows", "speeding_charge_rows",
    )


PERSON_CRASH_FACTS_SQL = f"""
WITH cur AS ({current_reports_sql("CRASH_TS", "CNTY_NAME")}),
u AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n, max(VEH_MAKE_ID) AS make, max(VEH_BODY_STYL_ID) AS style
      FROM (SELECT DISTINCT * FROM units) GROUP BY 1, 2),
c AS (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, count(*) AS n, count_if(contains(CHARGE, 'SPEED')) AS speeding
      FROM (SELECT DISTINCT * FROM charges) GROUP BY 1, 2, 3)
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.PRSN_GNDR_ID, p.PRSN_AGE, p.PRSN_INJRY_SEV_ID,
       cur.CRASH_TS, cur.CRASH_SEV_ID, cur.CNTY_NAME, coalesce(u.n, 0) AS unit_rows,
       CASE WHEN u.n = 1 THEN u.make END AS VEH_MAKE_ID, CASE WHEN u.n = 1 THEN u.style END AS VEH_BODY_STYL_ID,
       coalesce(c.n, 0) AS charge_rows, coalesce(c.speeding, 0) AS speeding_charge_rows
FROM (SELECT DISTINCT * FROM primary_person) p LEFT JOIN cur ON cur.CRASH_ID = p.CRASH_ID
LEFT JOIN u ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
LEFT JOIN c ON c.CRASH_ID = p.CRASH_ID AND c.UNIT_NBR = p.UNIT_NBR AND c.PRSN_NBR = p.PRSN_NBR
"""


def _detail(text: str) -> Column:
    """A vehicle detail without case, surrounding white space and values that say nothing."""
    value = F.upper(L.strip_space(F.col(text)))
    return F.when(~value.isin("", "NA", "UNKNOWN"), value)


@written_as_table
@reads("units", "crashes")
def vehicle_register(units: DataFrame, crashes: DataFrame) -> DataFrame:
    """One row per vehicle (VIN) with its make, model, colour and model year.

    A detail comes from the latest crash whose row has one, each detail on its own; of several values at that time
    the greatest is taken. Rows without a crash time are older than any other. ``conflicts`` names the
    details for which the vehicle's rows hold more than one value.
    """
    shared_dir(units.sparkSession)
    reports = current_reports(crashes.select("CRASH_ID", *CRASH_REPORT_ORDER, "CRASH_TS"))
    # Stored first, so that Spark can split the rows of a crash id with many units.
    dated = reports.where(F.col("CRASH_TS").isNotNull()).select("CRASH_ID", "CRASH_TS").checkpoint()
    details = {
        "color": _detail("VEH_COLOR_ID"),
        "make": _detail("VEH_MAKE_ID"),
        "model": _detail("VEH_MOD_ID"),
        "model_year": F.when(F.col("VEH_MOD_YEAR") >= 1900, F.col("VEH_MOD_YEAR")),
    }
    seen = units.where(F.col("VIN").isNotNull()).select("VIN", "CRASH_ID", *[d.alias(name) for name, d in details.items()])
    seen = seen.join(dated, "CRASH_ID", "left")
    latest = [F.max(F.when(F.col(d).isNotNull(), F.struct("CRASH_TS", d)))[d].alias(d) for d in details]
    differing = [F.when(F.min(d) != F.max(d), F.lit(d)) for d in details]
    found = seen.groupBy("VIN").agg(
        *latest, F.array_compact(F.array(*differing)).alias("conflicts"), F.max("CRASH_TS").alias("last_crash_ts")
    )
    return found.select("VIN", "make", "model", "color", "model_year", "conflicts", "last_crash_ts")


def _detail_sql(column: str) -> str:
    value = f"upper(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'))"
    return f"CASE WHEN {value} NOT IN ('', 'NA', 'UNKNOWN') THEN {value} END"


VEHICLE_REGISTER_SQL = f"""
WITH cur AS ({current_reports_sql("CRASH_TS")}),
seen AS (SELECT VIN, CRASH_TS, {_detail_sql("VEH_MAKE_ID")} AS make, {_detail_sql("VEH_MOD_ID")} AS model,
                {_detail_sql("VEH_COLOR_ID")} AS color, CASE WHEN VEH_MOD_YEAR >= 1900 THEN VEH_MOD_YEAR END AS model_year
         FROM units LEFT JOIN cur USING (CRASH_ID) WHERE VIN IS NOT NULL),
settled AS (SELECT VIN, {", ".join(
    f"first({d} ORDER BY {d} IS NULL, CRASH_TS DESC NULLS LAST, {d} DESC NULLS LAST) AS {d}, count(DISTINCT {d}) AS {d}_n"
    for d in ("make", "model", "color", "model_year"))}, max(CRASH_TS) AS last_crash_ts FROM seen GROUP BY VIN)
SELECT VIN, make, model, color, model_year, list_filter([CASE WHEN color_n > 1 THEN 'color' END,
       CASE WHEN make_n > 1 THEN 'make' END, CASE WHEN model_n > 1 THEN 'model' END,
       CASE WHEN model_year_n > 1 THEN 'model_year' END], lambda x: x IS NOT NULL) AS conflicts, last_crash_ts
FROM settled
"""


@written_as_table
@reads("primary_person")
def public_person_release(persons: DataFrame, least: int = 5) -> DataFrame:
    """Person records that can be made public, without identifiers.

    Age is given in steps of ten years up to 90, the ZIP code by its first three digits; gender and ethnicity lose
    case and surrounding white space. A person is released if at least ``least`` distinct person rows, their own
    included, share all four values; the injury level stays as it is.
    """
    shared_dir(persons.sparkSession)
    age = F.col("PRSN_AGE")
    coarse = F.struct(
        F.when(age >= 1, F.least(F.floor(age / 10) * 10, F.lit(90))).cast("int").alias("age_from"),
        F.substring(L.zip5(F.col("DRVR_ZIP")), 1, 3).alias("zip3"),
        F.upper(L.strip_space(F.col("PRSN_GNDR_ID"))).alias("gender"),
        F.upper(L.strip_space(F.col("PRSN_ETHNICITY_ID"))).alias("ethnicity"),
    )
    people = distinct_rows(persons).select(coarse.alias("shown"), F.col("PRSN_INJRY_SEV_ID").alias("injury"))
    common = people.groupBy("shown").agg(rows().alias("n")).where(F.col("n") >= least).select("shown").checkpoint()
    return people.join(common, "shown", "left_semi").select("shown.*", "injury")


PUBLIC_PERSON_RELEASE_SQL = """
WITH p AS (
  SELECT CAST(CASE WHEN PRSN_AGE >= 1 THEN least(PRSN_AGE // 10 * 10, 90) END AS INTEGER) AS age_from,
         CASE WHEN regexp_full_match(trimmed, '[0-9]{5}(-[0-9]{4})?') THEN substr(trimmed, 1, 3) END AS zip3,
         upper(regexp_replace(PRSN_GNDR_ID, '^\\s+|\\s+$', '', 'g')) AS gender,
         upper(regexp_replace(PRSN_ETHNICITY_ID, '^\\s+|\\s+$', '', 'g')) AS ethnicity, PRSN_INJRY_SEV_ID AS injury
  FROM (SELECT *, regexp_replace(DRVR_ZIP, '^\\s+|\\s+$', '', 'g') AS trimmed FROM (SELECT DISTINCT * FROM primary_person)))
SELECT age_from, zip3, gender, ethnicity, injury
FROM (SELECT *, count(*) OVER (PARTITION BY age_from, zip3, gender, ethnicity) AS n FROM p) WHERE n >= 5
"""
