"""Crash-level views: current reports, summaries, trends and linkage.

A crash can be reported several times; the current report is the latest
(see :func:`crashlens.operators.dedup.current_reports`). Views that need
both the report and child-table counts join the two per crash, after the
child rows have been counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.operators.counting import count_if, rows
from crashlens.operators.dedup import current_reports
from crashlens.sources.tables import reads


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


@reads("crashes")
def crash_latest_reports(crashes: DataFrame) -> DataFrame:
    """One row per crash id: its current report, all columns."""
    return current_reports(crashes)


# Crash columns with both timestamps as plain UTC date-times.
CRASH_COLUMNS_UTC_SQL = (
    "CRASH_ID, timezone('UTC', CRASH_TS) AS CRASH_TS, timezone('UTC', RPT_TS) AS RPT_TS, CRASH_SEV_ID, "
    "CNTY_NAME, CITY_NAME, RPT_STREET_NAME, LATITUDE, LONGITUDE, NARRATIVE"
)

def current_reports_sql(*ties: str) -> str:
    """SQL for the current report of every crash; ``ties`` decide between rows of one time, severity and narrative."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ("RPT_TS", "CRASH_SEV_ID", "NARRATIVE", *ties))
    return f"""
SELECT {CRASH_COLUMNS_UTC_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY CRASH_ID ORDER BY {order}) AS rn FROM crashes) WHERE rn = 1
"""


CRASH_LATEST_REPORTS_SQL = current_reports_sql(
    "CRASH_TS", "CNTY_NAME", "CITY_NAME", "RPT_STREET_NAME", "LATITUDE", "LONGITUDE"
)


def _summary(crashes, units, persons, charges, damages) -> DataFrame:
    """Report fields and child counts per crash; 0 where a crash has no child rows.

    The child tables are counted together in one hash aggregate over a narrow
    union, and only its one row per crash meets the current reports.
    """
    none = F.lit(None).cast("int")

    def narrow(frame: DataFrame, kind: str, injuries: Column = none, deaths: Column = none) -> DataFrame:
        return frame.select("CRASH_ID", F.lit(kind).alias("_kind"), injuries.alias("_inj"), deaths.alias("_dead"))

    stacked = (
        narrow(units, "unit", F.col("TOT_INJRY_CNT"), F.col("DEATH_CNT"))
        .unionByName(narrow(persons, "person"))
        .unionByName(narrow(charges, "charge"))
        .unionByName(narrow(damages, "damage"))
    )
    counts = [count_if(F.col("_kind") == kind).alias(f"{kind}_rows") for kind in ("unit", "person", "charge", "damage")]
    children = stacked.groupBy("CRASH_ID").agg(*counts, F.sum("_inj").alias("injuries"), F.sum("_dead").alias("deaths"))
    measures = [c for c in children.columns if c != "CRASH_ID"]
    current = current_reports(crashes).select("CRASH_ID", "CRASH_TS", "CRASH_SEV_ID", "CNTY_NAME")
    return current.join(children, "CRASH_ID", "left").select(
        *current.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in measures]
    )


@reads("crashes", "units", "primary_person", "charges", "damages")
def crash_summary_view(crashes, units, persons, charges, damages) -> DataFrame:
    """One row per crash: current report fields and child-table counts."""
    return _summary(crashes, units, persons, charges, damages)


def crash_summary(spark, root: str, out: str | None = None) -> DataFrame:
    """Write the crash summary as a Parquet table and return it, read back.

    ``out`` defaults to a fresh folder below the shared working folder.
    """
    from crashlens.session import scratch_path
    from crashlens.sources.sinks import write_table

    path = out or scratch_path(spark, "crash_summary")
    write_table(crash_summary_view(spark, root), path)
    return spark.read.parquet(path)


CRASH_SUMMARY_SQL = f"""
WITH cur AS ({CRASH_LATEST_REPORTS_SQL}),
u AS (SELECT CRASH_ID, count(*) n, sum(TOT_INJRY_CNT) inj, sum(DEATH_CNT) dead FROM units GROUP BY 1),
p AS (SELECT CRASH_ID, count(*) n FROM primary_person GROUP BY 1),
c AS (SELECT CRASH_ID, count(*) n FROM charges GROUP BY 1),
d AS (SELECT CRASH_ID, count(*) n FROM damages GROUP BY 1)
SELECT cur.CRASH_ID, cur.CRASH_TS, cur.CRASH_SEV_ID, cur.CNTY_NAME,
       coalesce(u.n, 0) AS unit_rows, coalesce(p.n, 0) AS person_rows,
       coalesce(c.n, 0) AS charge_rows, coalesce(d.n, 0) AS damage_rows,
       CAST(coalesce(u.inj, 0) AS BIGINT) AS injuries, CAST(coalesce(u.dead, 0) AS BIGINT) AS deaths
FROM cur LEFT JOIN u ON u.CRASH_ID = cur.CRASH_ID LEFT JOIN p ON p.CRASH_ID = cur.CRASH_ID
LEFT JOIN c ON c.CRASH_ID = cur.CRASH_ID LEFT JOIN d ON d.CRASH_ID = cur.CRASH_ID
"""


@reads("crashes")
def monthly_crash_severity_trend(crashes: DataFrame) -> DataFrame:
    """Distinct crashes per UTC calendar month and current severity."""
    current = current_reports(crashes).where(F.col("CRASH_TS").isNotNull())
    return current.groupBy(
        F.trunc(utc_date(F.col("CRASH_TS")), "month").alias("month"), "CRASH_SEV_ID"
    ).agg(rows().alias("crash_count"))


MONTHLY_CRASH_SEVERITY_TREND_SQL = f"""
SELECT CAST(date_trunc('month', CAST(CRASH_TS AS DATE)) AS DATE) AS month,
       CRASH_SEV_ID, count(*) AS crash_count
FROM ({CRASH_LATEST_REPORTS_SQL}) WHERE CRASH_TS IS NOT NULL GROUP BY 1, 2
"""


@reads("crashes")
def county_severity_rollup(crashes: DataFrame) -> DataFrame:
    """Crash counts by county and severity, county subtotals and a total."""
    current = current_reports(crashes)
    grouped = current.rollup("CNTY_NAME", "CRASH_SEV_ID").agg(
        rows().alias("crash_count"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "county_severity").otherwise("county")
    finer = grouped.where(F.col("_gid") < 3).select(level.alias("level"), "CNTY_NAME", "CRASH_SEV_ID", "crash_count")
    # A rollup of no rows has no total; a global aggregate always has one.
    none = F.lit(None).cast("string")
    total = current.agg(rows().alias("crash_count"))
    return finer.unionByName(
        total.select(F.lit("all").alias("level"), none.alias("CNTY_NAME"), none.alias("CRASH_SEV_ID"), "crash_count")
    )


COUNTY_SEVERITY_ROLLUP_SQL = f"""
WITH cur AS ({CRASH_LATEST_REPORTS_SQL})
SELECT 'county_severity' AS level, CNTY_NAME, CRASH_SEV_ID, count(*) AS crash_count FROM cur GROUP BY 2, 3
UNION ALL SELECT 'county', CNTY_NAME, NULL, count(*) FROM cur GROUP BY 2
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM cur
"""


@reads("crashes")
def report_delay_profile(crashes: DataFrame) -> DataFrame:
    """Rows and distinct crashes per report-delay bucket (in whole days)."""
    delay = F.floor(
        (F.unix_micros("RPT_TS") - F.unix_micros("CRASH_TS")) / F.lit(86_400_000_000)
    )
    bucket = (
        F.when(F.col("RPT_TS").isNull() | F.col("CRASH_TS").isNull(), "unknown")
        .when(delay < 0, "<0")
        .when(delay == 0, "0")
        .when(delay == 1, "1")
        .when(delay <= 6, "2-6")
        .when(delay <= 29, "7-29")
        .otherwise("30+")
    )
    return (
        crashes.select(bucket.alias("bucket"), "CRASH_ID")
        .groupBy("bucket")
        .agg(rows().alias("row_count"), F.countDistinct("CRASH_ID").alias("crash_count"))
    )


REPORT_DELAY_PROFILE_SQL = """
SELECT bucket, count(*) AS row_count, count(DISTINCT CRASH_ID) AS crash_count FROM (
  SELECT CRASH_ID, CASE
    WHEN RPT_TS IS NULL OR CRASH_TS IS NULL THEN 'unknown'
    WHEN d < 0 THEN '<0' WHEN d = 0 THEN '0' WHEN d = 1 THEN '1'
    WHEN d <= 6 THEN '2-6' WHEN d <= 29 THEN '7-29' ELSE '30+' END AS bucket
  FROM (SELECT *, floor((epoch_us(RPT_TS) - epoch_us(CRASH_TS)) / 86400000000) AS d FROM crashes))
GROUP BY bucket
"""


@reads("units")
def crash_unit_count_histogram(units: DataFrame) -> DataFrame:
    """How many crash ids have each number of unit rows."""
    per_crash = units.groupBy("CRASH_ID").agg(rows().alias("unit_rows"))
    return per_crash.groupBy("unit_rows").agg(rows().alias("crash_count"))


CRASH_UNIT_COUNT_HISTOGRAM_SQL = """
SELECT unit_rows, count(*) AS crash_count
FROM (SELECT CRASH_ID, count(*) AS unit_rows FROM units GROUP BY 1) GROUP BY 1
"""


@reads("charges")
def charge_text_counts(charges: DataFrame) -> DataFrame:
    """Rows and distinct crashes per charge text, ignoring case and spacing."""
    return (
        charges.select(L.squash_upper(F.col("CHARGE")).alias("charge"), "CRASH_ID")
        .groupBy("charge")
        .agg(rows().alias("row_count"), F.countDistinct("CRASH_ID").alias("crash_count"))
    )


CHARGE_TEXT_COUNTS_SQL = """
SELECT charge, count(*) AS row_count, count(DISTINCT CRASH_ID) AS crash_count FROM (
  SELECT upper(regexp_replace(regexp_replace(CHARGE, '\\s+', ' ', 'g'), '^\\s+|\\s+$', '', 'g')) AS charge, CRASH_ID
  FROM charges) GROUP BY charge
"""


@reads("primary_person")
def driver_zip_counts(persons: DataFrame) -> DataFrame:
    """Persons and distinct crashes per five-digit driver ZIP (NULL a group)."""
    return (
        persons.select(L.zip5(F.col("DRVR_ZIP")).alias("zip5"), "CRASH_ID")
        .groupBy("zip5")
        .agg(rows().alias("person_rows"), F.countDistinct("CRASH_ID").alias("crash_count"))
    )


DRIVER_ZIP_COUNTS_SQL = """
SELECT zip5, count(*) AS person_rows, count(DISTINCT CRASH_ID) AS crash_count FROM (
  SELECT CASE WHEN regexp_full_match(z, '[0-9]{5}(-[0-9]{4})?') THEN substr(z, 1, 5) END AS zip5, CRASH_ID
  FROM (SELECT regexp_replace(DRVR_ZIP, '^\\s+|\\s+$', '', 'g') AS z, CRASH_ID FROM primary_person))
GROUP BY zip5
"""


@reads("units")
def repeat_vehicle_crashes(units: DataFrame) -> DataFrame:
    """VINs found in at least two distinct crashes, with that number."""
    return (
        units.where(F.col("VIN").isNotNull())
        .select("VIN", "CRASH_ID")
        .distinct()
        .groupBy("VIN")
        .agg(rows().alias("crash_count"))
        .where(F.col("crash_count") >= 2)
    )


REPEAT_VEHICLE_CRASHES_SQL = """
SELECT VIN, count(DISTINCT CRASH_ID) AS crash_count FROM units
WHERE VIN IS NOT NULL GROUP BY VIN HAVING count(DISTINCT CRASH_ID) >= 2
"""


@reads("units", "primary_person")
def death_count_reconciliation(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes whose unit death counts and person death counts disagree."""
    stacked = units.select(
        "CRASH_ID", F.col("DEATH_CNT").alias("_u"), F.lit(None).cast("int").alias("_p")
    ).unionByName(
        persons.select("CRASH_ID", F.lit(None).cast("int").alias("_u"), F.col("DEATH_CNT").alias("_p"))
    )
    sums = stacked.groupBy("CRASH_ID").agg(
        F.coalesce(F.sum("_u"), F.lit(0)).cast("bigint").alias("unit_deaths"),
        F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("person_deaths"),
    )
    return sums.where(F.col("unit_deaths") != F.col("person_deaths"))


DEATH_COUNT_RECONCILIATION_SQL = """
SELECT CRASH_ID, CAST(coalesce(sum(u), 0) AS BIGINT) AS unit_deaths, CAST(coalesce(sum(p), 0) AS BIGINT) AS person_deaths
FROM (SELECT CRASH_ID, DEATH_CNT AS u, NULL::INT AS p FROM units
      UNION ALL SELECT CRASH_ID, NULL::INT, DEATH_CNT FROM primary_person)
GROUP BY CRASH_ID HAVING coalesce(sum(u), 0) <> coalesce(sum(p), 0)
"""


@reads("endorsements", "restrictions")
def license_endorsement_restriction_profile(
    endorsements: DataFrame, restrictions: DataFrame
) -> DataFrame:
    """Rows and distinct crashes per endorsement and per restriction value."""

    def profile(frame: DataFrame, table: str, column: str) -> DataFrame:
        return (
            frame.groupBy(F.col(column).alias("value"))
            .agg(rows().alias("row_count"), F.countDistinct("CRASH_ID").alias("crash_count"))
            .select(F.lit(table).alias("table_name"), "value", "row_count", "crash_count")
        )

    return profile(endorsements, "endorsements", "DRVR_LIC_ENDORS_ID").unionByName(
        profile(restrictions, "restrictions", "DRVR_LIC_RESTRIC_ID")
    )


LICENSE_ENDORSEMENT_RESTRICTION_PROFILE_SQL = """
SELECT 'endorsements' AS table_name, DRVR_LIC_ENDORS_ID AS value, count(*) AS row_count,
       count(DISTINCT CRASH_ID) AS crash_count FROM endorsements GROUP BY 2
UNION ALL
SELECT 'restrictions', DRVR_LIC_RESTRIC_ID, count(*), count(DISTINCT CRASH_ID) FROM restrictions GROUP BY 2
"""


@reads("crashes")
def approx_distinct_crashes_by_county(crashes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct crashes per county (1% rsd)."""
    return crashes.groupBy("CNTY_NAME").agg(
        F.approx_count_distinct("CRASH_ID", rsd).cast("double").alias("est_crashes")
    )


@reads("units")
def approx_distinct_vins_by_make(units: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct VINs per make (1% rsd)."""
    return units.groupBy("VEH_MAKE_ID").agg(
        F.approx_count_distinct("VIN", rsd).cast("double").alias("est_vehicles")
    )


@reads("primary_person")
def approx_age_quantiles_by_state(persons: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate age quartiles per licence state (rank error 1/accuracy)."""
    q = F.percentile_approx("PRSN_AGE", [0.25, 0.5, 0.75], accuracy)
    return (
        persons.where(F.col("PRSN_AGE").isNotNull())
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(q.alias("_q"))
        .select(
            "DRVR_LIC_STATE_ID",
            F.col("_q")[0].cast("int").alias("age_p25"),
            F.col("_q")[1].cast("int").alias("age_p50"),
            F.col("_q")[2].cast("int").alias("age_p75"),
        )
    )


@reads("units")
def vehicle_linkage_components(units: DataFrame) -> DataFrame:
    """Clusters of crashes linked, directly or through others, by shared VINs.

    One row per crash with a VIN: CRASH_ID and component_id, the smallest
    CRASH_ID of its cluster. Each VIN links its crashes to its smallest
    crash (a star), never all pairs, and the clusters are the connected
    components of those links.
    """
    from crashlens.operators.graph import connected_components, star_edges

    with_vin = units.where(F.col("VIN").isNotNull())
    nodes = with_vin.select(F.col("CRASH_ID").alias("id")).distinct()
    edges = star_edges(with_vin, "CRASH_ID", "VIN")
    components = connected_components(nodes, edges)
    return components.select(F.col("id").alias("CRASH_ID"), F.col("component").alias("component_id"))


VEHICLE_LINKAGE_COMPONENTS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT a.CRASH_ID AS s, b.CRASH_ID AS d FROM units a JOIN units b ON a.VIN = b.VIN),
reach(node, comp) AS (
  SELECT DISTINCT CRASH_ID, CRASH_ID FROM units WHERE VIN IS NOT NULL
  UNION
  SELECT links.d, reach.comp FROM reach JOIN links ON reach.node = links.s)
SELECT node AS CRASH_ID, min(comp) AS component_id FROM reach GROUP BY node
"""


FACTOR_COLUMNS = ["CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID"]


@reads("units")
def contributing_factor_counts(units: DataFrame) -> DataFrame:
    """How often each contributing factor is cited, and in how many crashes.

    The three factor columns of every units row are read as slots; one row
    per exact non-NULL factor text: mention_count (slots holding it, repeats
    included) and crash_count (distinct CRASH_ID citing it).
    """
    slots = units.select(
        "CRASH_ID", F.explode(F.array(*[F.col(c) for c in FACTOR_COLUMNS])).alias("factor")
    ).where(F.col("factor").isNotNull())
    return slots.groupBy("factor").agg(
        rows().alias("mention_count"), F.countDistinct("CRASH_ID").alias("crash_count")
    )


CONTRIBUTING_FACTOR_COUNTS_SQL = f"""
SELECT factor, count(*) AS mention_count, count(DISTINCT CRASH_ID) AS crash_count FROM (
  {" UNION ALL ".join(f"SELECT CRASH_ID, {c} AS factor FROM units" for c in FACTOR_COLUMNS)})
WHERE factor IS NOT NULL GROUP BY factor
"""


@reads("crashes")
def county_fatality_rates(crashes: DataFrame) -> DataFrame:
    """Per county (NULL a group): crashes, fatal crashes and the fatal share,
    from each crash's current report."""
    current = current_reports(crashes)
    return (
        current.groupBy("CNTY_NAME")
        .agg(rows().alias("crash_count"), count_if(F.col("CRASH_SEV_ID") == "KILLED").alias("fatal_count"))
        .withColumn("fatal_share", F.col("fatal_count") / F.col("crash_count"))
    )


COUNTY_FATALITY_RATES_SQL = f"""
SELECT CNTY_NAME, count(*) AS crash_count, count_if(CRASH_SEV_ID = 'KILLED') AS fatal_count,
       count_if(CRASH_SEV_ID = 'KILLED') / count(*) AS fatal_share
FROM ({CRASH_LATEST_REPORTS_SQL}) GROUP BY CNTY_NAME
"""


@reads("crashes")
def crash_time_profile(crashes: DataFrame) -> DataFrame:
    """Distinct crashes per UTC weekday (1 Monday to 7 Sunday) and hour of
    day, from each crash's current report; crashes without a time are left out."""
    current = current_reports(crashes).where(F.col("CRASH_TS").isNotNull())
    micros_in_day = F.pmod(F.unix_micros("CRASH_TS"), F.lit(86_400_000_000))
    return current.groupBy(
        (F.weekday(utc_date(F.col("CRASH_TS"))) + 1).alias("iso_weekday"),
        F.floor(micros_in_day / F.lit(3_600_000_000)).cast("int").alias("hour"),
    ).agg(rows().alias("crash_count"))


CRASH_TIME_PROFILE_SQL = f"""
SELECT CAST(isodow(CRASH_TS) AS INTEGER) AS iso_weekday, CAST(hour(CRASH_TS) AS INTEGER) AS hour,
       count(*) AS crash_count
FROM ({CRASH_LATEST_REPORTS_SQL}) WHERE CRASH_TS IS NOT NULL GROUP BY 1, 2
"""
