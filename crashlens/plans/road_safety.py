"""Where, when and why severe crashes happen: yearly figures, streets, contributing factors, forecasts."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.operators.counting import count_if, rows
from crashlens.operators.dedup import CRASH_REPORT_ORDER, current_reports, latest_per_key
from crashlens.operators.ranking import by_count_then_label, ranked
from crashlens.plans.crash_views import FACTOR_COLUMNS, current_reports_sql, utc_date
from crashlens.session import shared_dir
from crashlens.sources.sinks import written_as_table
from crashlens.sources.tables import reads

#: Severities of crashes that killed or seriously injured someone.
SEVERE = ("KILLED", "SUSPECTED SERIOUS INJURY")


def is_severe(severity: Column) -> Column:
    return L.is_true(severity.isin(*SEVERE))


def factor_slots(units: DataFrame) -> DataFrame:
    """(CRASH_ID, factor) for each of the three factor columns of every unit, NULL factors included."""
    return units.select("CRASH_ID", F.explode(F.array(*FACTOR_COLUMNS)).alias("factor"))


@reads("crashes", "units")
def factor_severity_risk(crashes: DataFrame, units: DataFrame) -> DataFrame:
    """How much likelier a crash is to be severe when a contributing factor is cited.

    Covers crashes with a report and a unit, each once however often it cites a factor. ``risk_ratio`` divides the
    severe share of crashes citing the factor by that of all others; it is NULL if no other crash is severe.
    """
    shared_dir(crashes.sparkSession)
    latest = latest_per_key(crashes.select("CRASH_ID", "RPT_TS", "CRASH_SEV_ID"), ["CRASH_ID"], ["RPT_TS", "CRASH_SEV_ID"])
    severe = latest.select("CRASH_ID", is_severe(F.col("CRASH_SEV_ID")).alias("severe"))
    # One more entry per crash counts all of them along with the factors.
    cited = F.explode(F.array(F.struct(F.lit(True).alias("all"), F.lit(None).cast("string").alias("factor")), *[
        F.struct(F.lit(False).alias("all"), F.col(c).alias("factor")) for c in FACTOR_COLUMNS
    ]))
    entries = units.select("CRASH_ID", cited.alias("cited")).where("cited.all OR cited.factor IS NOT NULL").distinct()
    counts = entries.join(severe, "CRASH_ID").groupBy("cited.all", "cited.factor").agg(
        rows().alias("crash_count"), count_if(F.col("severe")).alias("severe_count")
    ).checkpoint()
    total = counts.where("all").select(F.struct("crash_count", "severe_count")).scalar()
    share = F.col("severe_count") / F.col("crash_count")
    others = F.col("total.crash_count") - F.col("crash_count")
    others_severe = F.col("total.severe_count") - F.col("severe_count")
    ratio = F.when((others > 0) & (others_severe > 0), share / (others_severe / F.nullif(others, F.lit(0))))
    found = counts.where("NOT all").withColumn("total", total)
    return found.select("factor", "crash_count", "severe_count", share.alias("severe_share"), ratio.alias("risk_ratio"))


FACTOR_SEVERITY_RISK_SQL = f"""
WITH cur AS ({current_reports_sql()}),
covered AS (SELECT CRASH_ID, coalesce(CRASH_SEV_ID IN ('KILLED', 'SUSPECTED SERIOUS INJURY'), false) AS severe
            FROM cur WHERE CRASH_ID IN (SELECT CRASH_ID FROM units)),
cited AS ({" UNION ".join(f"SELECT CRASH_ID, {c} AS factor FROM units WHERE {c} IS NOT NULL" for c in FACTOR_COLUMNS)}),
f AS (SELECT factor, count(*) AS n, count_if(severe) AS k FROM cited JOIN covered USING (CRASH_ID) GROUP BY factor),
t AS (SELECT count(*) AS n, count_if(severe) AS k FROM covered)
SELECT factor, f.n AS crash_count, f.k AS severe_count, f.k / f.n AS severe_share,
       CASE WHEN t.n > f.n AND t.k > f.k THEN (f.k / f.n) / ((t.k - f.k) / (t.n - f.n)) END AS risk_ratio
FROM f, t
"""


@reads("units")
def factor_association_rules(units: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Which contributing factors are cited together, as rules from some factors to another.

    A set of factors counts if at least ``least_share`` of the crashes with factors have all of them; each factor
    of a set is once the ``consequent`` of the others. ``lift`` tells how much more often than by chance.
    """
    shared_dir(units.sparkSession)
    named = factor_slots(units).where(~F.col("factor").isin("NA", "NONE"))
    # The feed has a fixed list of factors, so one crash's set stays small.
    baskets = named.groupBy("CRASH_ID").agg(F.collect_set("factor").alias("items")).select("items").checkpoint()
    crashes = baskets.count()
    # Half a crash less, as the share is multiplied by the number of crashes and rounded up.
    least = max(math.ceil(round(least_share * crashes, 6)), 1) - 0.5
    sets = FPGrowth(minSupport=min(least / max(crashes, 1), 1.0), minConfidence=0.0).fit(baskets).freqItemsets if crashes else None
    if sets is None:
        sets = baskets.select("items", F.lit(0).cast("bigint").alias("freq"))
    sets = sets.select(F.sort_array("items").alias("items"), "freq").checkpoint()
    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("crash_count"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    given = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("given"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("alone"))
    confidence = F.col("crash_count") / F.col("given")
    return rules.join(given, "antecedent").join(alone, "consequent").select(
        "antecedent", "consequent", "crash_count", confidence.alias("confidence"), (confidence / (F.col("alone") / crashes)).alias("lift")
    )


@written_as_table
@reads("crashes", "units", "charges")
def annual_safety_report(crashes: DataFrame, units: DataFrame, charges: DataFrame) -> DataFrame:
    """Each county's crashes, deaths, alcohol and speeding crashes per year, and the change from the year before.

    Crashes count once, by their current report and its UTC year; those without a time are left out, and so are
    repeated unit rows. A year without crashes counts as 0 for the change, which the first year of the report doesn't have.
    """
    shared_dir(crashes.sparkSession)
    current = current_reports(crashes.select("CRASH_ID", *CRASH_REPORT_ORDER, "CRASH_TS", "CNTY_NAME")).where("CRASH_TS IS NOT NULL")
    alcohol = L.has_alcohol_factor(F.col("CONTRIB_FACTR_1_ID"), F.col("CONTRIB_FACTR_2_ID"))
    per_crash = units.distinct().groupBy("CRASH_ID").agg(
        F.max(alcohol).alias("alcohol"), F.sum(F.greatest("DEATH_CNT", F.lit(0))).alias("deaths")
    )
    speeding = charges.where(L.mentions_speed(F.col("CHARGE"))).select("CRASH_ID", F.lit(True).alias("speeding")).distinct()
    joined = current.join(per_crash, "CRASH_ID", "left").join(speeding, "CRASH_ID", "left")
    counts = joined.groupBy("CNTY_NAME", F.year(utc_date(F.col("CRASH_TS"))).alias("year")).agg(
        rows().alias("crash_count"),
        count_if(F.col("CRASH_SEV_ID") == "KILLED").alias("fatal_crashes"),
        count_if(F.col("alcohol")).alias("alcohol_crashes"),
        count_if(F.col("speeding")).alias("speeding_crashes"),
        F.coalesce(F.sum("deaths"), F.lit(0)).alias("deaths"),
    ).checkpoint()
    years = Window.partitionBy("CNTY_NAME").orderBy("year")
    before = F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("crash_count").over(years)).otherwise(0)
    change = F.when(F.col("year") > counts.agg(F.min("year")).scalar(), F.col("crash_count") - before)
    return counts.withColumn("crash_change", change)


ANNUAL_SAFETY_REPORT_SQL = f"""
WITH cur AS ({current_reports_sql("CRASH_TS", "CNTY_NAME")}),
u AS (SELECT CRASH_ID, sum(greatest(coalesce(DEATH_CNT, 0), 0)) AS deaths,
             max(coalesce(contains(CONTRIB_FACTR_1_ID, 'ALCOHOL'), false) OR coalesce(contains(CONTRIB_FACTR_2_ID, 'ALCOHOL'), false)) AS alcohol
      FROM (SELECT DISTINCT * FROM units) GROUP BY 1),
y AS (SELECT CNTY_NAME, CAST(year(CRASH_TS) AS INTEGER) AS year, count(*) AS crash_count,
             count_if(coalesce(CRASH_SEV_ID = 'KILLED', false)) AS fatal_crashes, count_if(coalesce(u.alcohol, false)) AS alcohol_crashes,
             count_if(CRASH_ID IN (SELECT CRASH_ID FROM charges WHERE contains(CHARGE, 'SPEED'))) AS speeding_crashes,
             CAST(coalesce(sum(u.deaths), 0) AS BIGINT) AS deaths
      FROM cur LEFT JOIN u USING (CRASH_ID) WHERE CRASH_TS IS NOT NULL GROUP BY 1, 2)
SELECT y.*, CASE WHEN y.year > (SELECT min(year) FROM y) THEN y.crash_count - coalesce(b.crash_count, 0) END AS crash_change
FROM y LEFT JOIN y b ON b.CNTY_NAME IS NOT DISTINCT FROM y.CNTY_NAME AND b.year = y.year - 1
"""


def street_name(text: Column) -> Column:
    """Upper case, single spaces, and no house number in front."""
    return F.regexp_replace(L.squash_upper(text), "^[0-9]+ ", "")


@reads("crashes")
def high_injury_streets(crashes: DataFrame, share: float = 0.5) -> DataFrame:
    """The fewest streets that together have ``share`` of all severe crashes, worst first.

    Equal street names in different counties are different streets. Crashes without street or county are left out.
    """
    shared_dir(crashes.sparkSession)
    current = current_reports(crashes.select("CRASH_ID", *CRASH_REPORT_ORDER, "CNTY_NAME", "RPT_STREET_NAME"))
    placed = current.select("CNTY_NAME", street_name(F.col("RPT_STREET_NAME")).alias("street"), is_severe(F.col("CRASH_SEV_ID")).alias("severe"))
    streets = placed.where("CNTY_NAME IS NOT NULL AND street != ''").groupBy("CNTY_NAME", "street").agg(
        rows().alias("crash_count"), count_if(F.col("severe")).alias("severe_count")
    ).where("severe_count > 0").checkpoint()
    # Streets with equally many severe crashes add up by multiplication. n different counts need n * n / 2 crashes, so they
    # are few enough for one task and a broadcast.
    worse = Window.orderBy(F.desc("severe_count")).rowsBetween(Window.unboundedPreceding, -1)
    levels = streets.groupBy("severe_count").agg(rows().alias("streets"), F.sum("severe_count").alias("crashes"))
    levels = levels.select(
        "severe_count",
        F.coalesce(F.sum("streets").over(worse), F.lit(0)).alias("streets_before"),
        F.coalesce(F.sum("crashes").over(worse), F.lit(0)).alias("crashes_before"),
        F.sum("crashes").over(Window.partitionBy()).alias("total"),
    ).where(F.col("crashes_before") < share * F.col("total")).checkpoint()
    chosen = streets.join(F.broadcast(levels), "severe_count")
    numbered = ranked(chosen, by_count_then_label("severe_count", "CNTY_NAME", "street"))
    so_far = F.col("crashes_before") + (F.col("rank") - F.col("streets_before")) * F.col("severe_count")
    needed = so_far - F.col("severe_count") < share * F.col("total")
    return numbered.where(needed).select(
        "rank", "CNTY_NAME", "street", "crash_count", "severe_count", (so_far / F.col("total")).alias("cumulative_share")
    )


HIGH_INJURY_STREETS_SQL = f"""
WITH cur AS ({current_reports_sql("CNTY_NAME", "RPT_STREET_NAME")}),
named AS (SELECT CNTY_NAME, coalesce(CRASH_SEV_ID IN ('KILLED', 'SUSPECTED SERIOUS INJURY'), false) AS severe,
                 regexp_replace(upper(regexp_replace(regexp_replace(RPT_STREET_NAME, '\\s+', ' ', 'g'), '^\\s+|\\s+$', '', 'g')), '^[0-9]+ ', '') AS street
          FROM cur),
s AS (SELECT CNTY_NAME, street, count(*) AS crash_count, count_if(severe) AS severe_count
      FROM named WHERE CNTY_NAME IS NOT NULL AND street <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER w AS rank, sum(severe_count) OVER w AS so_far, sum(severe_count) OVER () AS total
      FROM s WINDOW w AS (ORDER BY severe_count DESC, CNTY_NAME, street ROWS UNBOUNDED PRECEDING))
SELECT CAST(rank AS INTEGER) AS rank, CNTY_NAME, street, crash_count, severe_count, so_far / total AS cumulative_share
FROM r WHERE total > 0 AND 2 * (so_far - severe_count) < total
"""


@reads("crashes")
def county_crash_forecast(crashes: DataFrame, months: int = 12, memory: float = 24.0) -> DataFrame:
    """Expected crashes per county for each of the ``months`` after the last one with a crash.

    A county's monthly counts are divided by how busy each calendar month is in all counties together. A
    straight line through them, in which a month weighs half as much as one ``memory`` months later, is carried on at a
    slope that fades, and multiplied by the calendar month's share again. ``low`` and ``high`` hold nine in
    ten months if counts keep straying from the line as they did. Crashes without county or time are left out.
    """
    shared_dir(crashes.sparkSession)
    current = current_reports(crashes.select("CRASH_ID", *CRASH_REPORT_ORDER, "CRASH_TS", "CNTY_NAME"))
    month = F.trunc(utc_date(F.col("CRASH_TS")), "month")
    counts = current.where("CRASH_TS IS NOT NULL AND CNTY_NAME IS NOT NULL").groupBy("CNTY_NAME", month.alias("month")).agg(rows().alias("n")).checkpoint()

    span = counts.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    every = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"), "last")
    known = counts.groupBy("month").agg(F.sum("n").alias("n"))
    yearly = every.join(known, "month", "left").groupBy(F.month("month").alias("season")).agg(F.avg(F.coalesce("n", F.lit(0))).alias("mean"))
    # At most twelve rows. Half a crash more keeps a calendar month without crashes usable.
    seasons = yearly.select("season", ((F.col("mean") + 0.5) / (F.avg("mean").over(Window.partitionBy()) + 0.5)).alias("busy"))

    counties = counts.select("CNTY_NAME").distinct().withColumn("span", span.select(F.struct("first", "last")).scalar())
    series = counties.select("CNTY_NAME", "span.last", F.explode(F.sequence("span.first", "span.last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    series = series.join(counts, ["CNTY_NAME", "month"], "left").join(F.broadcast(seasons), F.month("month") == F.col("season"))
    age = F.months_between("last", "month")
    weight, level = F.pow(F.lit(0.5), age / memory), F.coalesce("n", F.lit(0)) / F.col("busy")
    series = series.select("CNTY_NAME", "last", (-age).alias("t"), weight.alias("w"), level.alias("y"))
    sums = {name: F.sum(F.expr(text)).alias(name) for name, text in {"w": "w", "wt": "w * t", "wtt": "w * t * t", "wy": "w * y", "wty": "w * t * y", "wyy": "w * y * y"}.items()}
    lines = series.groupBy("CNTY_NAME", "last").agg(*sums.values())
    slope = F.expr("coalesce((w * wty - wt * wy) / nullif(w * wtt - wt * wt, 0), 0)")
    lines = lines.withColumn("slope", slope).withColumn("level", F.expr("(wy - slope * wt) / w"))
    lines = lines.withColumn("spread", F.expr("sqrt(greatest((wyy - level * wy - slope * wty) / w, level, 0.25))"))

    ahead = lines.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(months))))
    ahead = ahead.withColumn("month", F.add_months("last", F.col("step"))).join(F.broadcast(seasons), F.month("month") == F.col("season"))
    # The slope loses a tenth of what is left each month.
    reached = F.col("level") + F.col("slope") * (1 - F.pow(F.lit(0.9), F.col("step"))) * 9
    expected, margin = F.greatest(reached, F.lit(0.0)) * F.col("busy"), 1.645 * F.col("spread") * F.col("busy")
    return ahead.select(
        "CNTY_NAME", "month", expected.alias("expected_crashes"), F.greatest(expected - margin, F.lit(0.0)).alias("low"), (expected + margin).alias("high")
    )
