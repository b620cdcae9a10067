"""Crashes and their neighbours: secondary crashes, and counties filled in from the nearest crash.

Positions become points in space, in km from the centre of the earth, and space is divided into cubes. Two
places that are close have close coordinates wherever they lie, so poles and the date line need no special
case. Neighbours are found by joining on cubes, never by comparing all crashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.dedup import CRASH_REPORT_ORDER, current_reports
from crashlens.plans.crash_views import current_reports_sql
from crashlens.session import shared_dir
from crashlens.sources.sinks import saved
from crashlens.sources.tables import reads

EARTH_RADIUS_KM = 6371.0
#: Distances within a millimetre of each other are equal.
SAME_KM = 1e-6
AXES = ("x", "y", "z")
#: Added to coordinates so that none is negative; half of the edge of a cube around the earth.
SHIFT_KM = 8192
#: Cubes are searched from 4096 km down to 62.5 m; each is divided into 4 x 4 x 4. The numbers of the smallest have 18 bits.
LEVELS, CUBE_KM, CUBE_BITS = 9, 0.0625, 18


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance between two places given in degrees."""
    half_lat, half_lon = F.radians((other_lat - lat) / 2), F.radians((other_lon - lon) / 2)
    part = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(part), F.lit(1.0)))


def distance_km_sql(one: str, other: str) -> str:
    """The same for two table aliases with LATITUDE and LONGITUDE."""
    return (
        f"2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(({other}.LATITUDE - {one}.LATITUDE) / 2)), 2) + "
        f"cos(radians({one}.LATITUDE)) * cos(radians({other}.LATITUDE)) * pow(sin(radians(({other}.LONGITUDE - {one}.LONGITUDE) / 2)), 2))))"
    )


def in_space(lat: Column, lon: Column) -> dict[str, Column]:
    """The three coordinates of a place in km, none of them negative."""
    phi, theta = F.radians(lat), F.radians(lon)
    unit = (F.cos(phi) * F.cos(theta), F.cos(phi) * F.sin(theta), F.sin(phi))
    return {axis: value * EARTH_RADIUS_KM + SHIFT_KM for axis, value in zip(AXES, unit, strict=True)}


@reads("crashes")
def secondary_crashes(crashes: DataFrame, hours: float = 2, km: float = 3.2) -> DataFrame:
    """For every crash with time and place, how many crashes happened shortly before it nearby, and the last of them.

    A crash precedes another if it is earlier by at most ``hours`` and at most ``km`` away. Of the preceding crashes
    with the latest time, ``primary_crash_id`` is the smallest id. Places that are NULL or (0, 0) are left out.
    """
    current = current_reports(crashes.select("CRASH_ID", *CRASH_REPORT_ORDER, "CRASH_TS", "LATITUDE", "LONGITUDE"))
    placed = current.where("CRASH_TS IS NOT NULL AND LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0 AND LONGITUDE = 0)")
    placed = placed.select("CRASH_ID", F.unix_micros("CRASH_TS").alias("at"), "LATITUDE", "LONGITUDE").withColumns(
        in_space(F.col("LATITUDE"), F.col("LONGITUDE"))
    )
    window, edge = int(hours * 3_600_000_000), 2 * km

    later = placed.withColumns({axis: F.floor(F.col(axis) / edge) for axis in AXES}).withColumn("slot", F.floor(F.col("at") / (2 * window)))
    # An earlier crash is entered in all cubes and time slots that it can reach, a later one only in its own.
    reach = {axis: F.explode(F.sequence(F.floor((F.col(axis) - km) / edge), F.floor((F.col(axis) + km) / edge))) for axis in AXES}
    earlier = placed
    for axis, cubes in reach.items():
        earlier = earlier.withColumn(axis, cubes)
    slots = F.sequence(F.floor(F.col("at") / (2 * window)), F.floor((F.col("at") + window) / (2 * window)))
    earlier = earlier.withColumn("slot", F.explode(slots))

    a, b = earlier.alias("a"), later.alias("b")
    near = distance_km(F.col("b.LATITUDE"), F.col("b.LONGITUDE"), F.col("a.LATITUDE"), F.col("a.LONGITUDE")) <= km
    before = (F.col("a.at") < F.col("b.at")) & (F.col("b.at") - F.col("a.at") <= window)
    met = b.join(a, [*(F.col(f"a.{c}") == F.col(f"b.{c}") for c in (*AXES, "slot")), before, near], "left")
    last = F.max(F.struct(F.col("a.at").alias("at"), (-F.col("a.CRASH_ID")).alias("id")))
    return met.groupBy(F.col("b.CRASH_ID").alias("CRASH_ID")).agg(
        F.count("a.CRASH_ID").alias("earlier_crashes"), (-last["id"]).alias("primary_crash_id")
    )


SECONDARY_CRASHES_SQL = f"""
WITH placed AS (SELECT * FROM ({current_reports_sql("CRASH_TS", "LATITUDE", "LONGITUDE")})
  WHERE CRASH_TS IS NOT NULL AND LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL AND NOT (LATITUDE = 0 AND LONGITUDE = 0))
SELECT b.CRASH_ID, count(a.CRASH_ID) AS earlier_crashes,
       first(a.CRASH_ID ORDER BY a.CRASH_TS DESC NULLS LAST, a.CRASH_ID) AS primary_crash_id
FROM placed b LEFT JOIN placed a ON a.CRASH_TS < b.CRASH_TS AND a.CRASH_TS >= b.CRASH_TS - INTERVAL 2 HOUR
  AND {distance_km_sql("b", "a")} <= 3.2
GROUP BY b.CRASH_ID
"""


def cube(level: int) -> Column:
    """The number of the cube that holds a point, from the point's smallest cubes."""
    parts = [F.shiftright(f"c{axis}", 2 * level) for axis in AXES]
    return F.shiftleft(parts[0], 2 * CUBE_BITS) + F.shiftleft(parts[1], CUBE_BITS) + parts[2]


def nearest_points(places: DataFrame, points: DataFrame) -> DataFrame:
    """(id, point, km): for each of ``places`` the nearest of ``points``; of equally near ones the smallest id.

    Both have ``id``, ``LATITUDE`` and ``LONGITUDE``. The search begins with the largest cubes and
    goes on with those parts of a cube that can hold the nearest point: a cube is out if it is farther away than a point known
    from another one. So each place looks at a few cubes a level, however many points there are.
    """
    def located(frame: DataFrame) -> DataFrame:
        return frame.withColumns(in_space(F.col("LATITUDE"), F.col("LONGITUDE")))

    # Of points in one place only the smallest id can be chosen.
    points = located(points.groupBy("LATITUDE", "LONGITUDE").agg(F.min("id").alias("point")))
    points = points.withColumns({f"c{axis}": F.floor(F.col(axis) / CUBE_KM) for axis in AXES}).checkpoint()
    searched = located(places).select("id", "LATITUDE", "LONGITUDE", *AXES, F.lit(0).cast("bigint").alias("cube"))
    for level in reversed(range(LEVELS)):
        edge = CUBE_KM * 4**level
        cubes = points.groupBy(cube(level + 1).alias("cube"), cube(level).alias("part")).agg(
            F.min(F.struct(*AXES)).alias("some"), *[F.floor(F.min(axis) / edge).alias(f"low_{axis}") for axis in AXES]
        )
        # The earth's surface has at most some ten thousand cubes of 256 km.
        cubes = F.broadcast(cubes) if edge >= 256 else cubes
        outside = [F.greatest(F.col(f"low_{a}") * edge - F.col(a), F.col(a) - (F.col(f"low_{a}") + 1) * edge, F.lit(0.0)) for a in AXES]
        to_some = [F.col(a) - F.col(f"some.{a}") for a in AXES]
        least, known = (F.sqrt(sum((d * d for d in gaps), F.lit(0.0))) for gaps in (outside, to_some))
        parts = searched.join(cubes, "cube").select("id", "LATITUDE", "LONGITUDE", *AXES, F.col("part").alias("cube"), least.alias("least"), known.alias("known"))
        parts = parts.withColumn("known", F.min("known").over(Window.partitionBy("id")))
        searched = parts.where(F.col("least") <= F.col("known") + 2 * SAME_KM).drop("least", "known")
    held = points.select(cube(0).alias("cube"), "point", F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon"))
    km = distance_km(F.col("LATITUDE"), F.col("LONGITUDE"), F.col("lat"), F.col("lon"))
    near = searched.join(held, "cube").select("id", "point", km.alias("km"))
    near = near.withColumn("smallest", F.min("km").over(Window.partitionBy("id"))).where(F.col("km") <= F.col("smallest") + SAME_KM)
    chosen = near.groupBy("id").agg(F.min(F.struct("point", "km")).alias("best"))
    return chosen.select("id", "best.point", "best.km")


@reads("crashes")
def reports_with_county(crashes: DataFrame) -> DataFrame:
    """The current crash reports; one without a county gets that of the nearest crash that reports one.

    ``county_source`` is reported, nearest or unknown, and ``distance_km`` tells how far away a filled-in county
    comes from. Places outside the valid degrees, or at (0, 0), can neither give nor get a county.
    """
    shared_dir(crashes.sparkSession)
    first = ["CRASH_ID", "CNTY_NAME", "LATITUDE", "LONGITUDE"]
    current = current_reports(crashes.select(*first, *[c for c in crashes.columns if c not in first])).select(*crashes.columns).checkpoint()
    located = current.where("LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180 AND NOT (LATITUDE = 0 AND LONGITUDE = 0)")
    located = located.select(F.col("CRASH_ID").alias("id"), "LATITUDE", "LONGITUDE", "CNTY_NAME")
    found = nearest_points(located.where("CNTY_NAME IS NULL"), located.where("CNTY_NAME IS NOT NULL"))
    counties = located.select(F.col("id").alias("point"), F.col("CNTY_NAME").alias("near_county"))
    found = found.join(counties, "point").select(F.col("id").alias("CRASH_ID"), "near_county", F.col("km").alias("distance_km"))
    source = F.when(F.col("CNTY_NAME").isNotNull(), "reported").when(F.col("near_county").isNotNull(), "nearest").otherwise("unknown")
    return (
        current.join(found, "CRASH_ID", "left")
        .withColumn("county_source", source)
        .withColumn("CNTY_NAME", F.coalesce("CNTY_NAME", "near_county"))
        .select(*crashes.columns, "county_source", "distance_km")
    )


def crash_county_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write :func:`reports_with_county` as a table; return where each crash's county comes from."""
    repaired = saved(reports_with_county(spark, root), "reports_with_county", out)
    return repaired.select("CRASH_ID", "CNTY_NAME", "county_source", "distance_km")


CRASH_COUNTY_REPAIR_SQL = f"""
WITH cur AS ({current_reports_sql("CNTY_NAME", "LATITUDE", "LONGITUDE")}),
located AS (SELECT * FROM cur WHERE LATITUDE BETWEEN -90 AND 90 AND LONGITUDE BETWEEN -180 AND 180
            AND NOT (LATITUDE = 0 AND LONGITUDE = 0)),
pairs AS (SELECT t.CRASH_ID, r.CRASH_ID AS other, r.CNTY_NAME AS county, {distance_km_sql("t", "r")} AS km
          FROM located t JOIN located r ON t.CNTY_NAME IS NULL AND r.CNTY_NAME IS NOT NULL),
nearest AS (SELECT CRASH_ID, arg_min(county, other) AS county, arg_min(km, other) AS km
            FROM (SELECT *, min(km) OVER (PARTITION BY CRASH_ID) AS smallest FROM pairs)
            WHERE km <= smallest + 0.000001 GROUP BY CRASH_ID)
SELECT cur.CRASH_ID, coalesce(cur.CNTY_NAME, nearest.county) AS CNTY_NAME,
       CASE WHEN cur.CNTY_NAME IS NOT NULL THEN 'reported' WHEN nearest.county IS NOT NULL THEN 'nearest'
            ELSE 'unknown' END AS county_source, nearest.km AS distance_km
FROM cur LEFT JOIN nearest ON nearest.CRASH_ID = cur.CRASH_ID
"""
