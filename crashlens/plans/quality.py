"""Data-quality jobs: schemas, profiles, orphans, validation and de-duplication.

Profiles scan each table once: per-column statistics come from one
aggregate (or one unpivot and two aggregates where exact distinct counts
are needed), never from a job per column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crashlens.functions import labels as L
from crashlens.operators.counting import count_if, rows
from crashlens.operators.dedup import distinct_rows
from crashlens.sources.tables import CHILD_TABLES, COLUMN_TYPES, CRASH_TABLES, CrashTables, reads


def _bundle(frames) -> dict[str, DataFrame]:
    return dict(zip(CRASH_TABLES, frames))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


@reads(*CRASH_TABLES)
def table_schemas(*frames: DataFrame) -> DataFrame:
    """Columns and Spark simple types of the seven tables, in stored order."""
    tables = _bundle(frames)
    spark = frames[0].sparkSession
    listing = [
        (table, position, field.name, field.dataType.simpleString())
        for table, frame in tables.items()
        for position, field in enumerate(frame.schema.fields, start=1)
    ]
    return spark.createDataFrame(
        listing, "table_name string, position int, column_name string, data_type string"
    )


TABLE_SCHEMAS_SQL = """
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'DOUBLE' THEN 'double' ELSE 'timestamp' END AS data_type
FROM information_schema.columns
WHERE table_name IN ('crashes', 'units', 'primary_person', 'charges', 'damages', 'endorsements', 'restrictions')
"""


def _long_values(frame: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, v): every value of every column as text.

    Timestamps are written as microseconds: local times repeat when clocks go back.
    """
    exact = {c: F.unix_micros(c) if kind == "timestamp" else F.col(c) for c, kind in frame.dtypes}
    cells = F.array(*[F.struct(F.lit(c).alias("c"), v.cast("string").alias("v")) for c, v in exact.items()])
    return frame.select(F.explode(cells).alias("cv")).select(
        F.lit(table).alias("table_name"), F.col("cv.c").alias("column_name"), F.col("cv.v").alias("v")
    )


def column_profile(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values for every column.

    Values of all tables are unpivoted to text (an injective rendering per
    type) into one stream, counted per (table, column, value) with a
    map-side combine, then summarised per column: two shuffles in all.
    """
    long = _union_all([_long_values(frame, table) for table, frame in frames.items()])
    per_value = long.groupBy("table_name", "column_name", "v").agg(rows().alias("n"))
    return per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("v").alias("distinct_count"),
    )


def approximate_column_profile(frames: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """As :func:`column_profile`, with HyperLogLog++ distinct counts.

    One aggregate per table and no shuffle of distinct values, for very
    large tables where an estimate within a few ``rsd`` is enough.
    """
    parts = []
    for table, frame in frames.items():
        stats = [F.count(F.lit(1)).alias("_rows")]
        for c in frame.columns:
            stats += [F.count(c).alias(f"{c}__filled"), F.approx_count_distinct(c, rsd).alias(f"{c}__distinct")]
        one_row = frame.agg(*stats)
        cells = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col("_rows").alias("row_count"),
                    (F.col("_rows") - F.col(f"{c}__filled")).alias("null_count"),
                    F.col(f"{c}__distinct").alias("distinct_count"),
                )
                for c in frame.columns
            ]
        )
        parts.append(one_row.select(F.explode(cells).alias("s")).select(F.lit(table).alias("table_name"), "s.*"))
    return _union_all(parts)


@reads(*CRASH_TABLES)
def column_null_profile(*frames: DataFrame, exact: bool = True) -> DataFrame:
    """Per column of every table: rows, NULLs and distinct values.

    ``exact=False`` estimates the distinct counts (see
    :func:`approximate_column_profile`).
    """
    if not exact:
        return approximate_column_profile(_bundle(frames))
    return column_profile(_bundle(frames))


def column_null_profile_sql(tables: Mapping[str, list[str]]) -> str:
    """DuckDB SQL for column_null_profile, given each table's column names."""
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count FROM {t}"
        for t, cols in tables.items()
        for c in cols
    )


def _string_columns(frame: DataFrame) -> list[str]:
    return [f.name for f in frame.schema.fields if isinstance(f.dataType, StringType)]


def sentinel_profile(frame: DataFrame, table: str) -> DataFrame:
    """NULL, sentinel, padded and not-upper-case counts per text column."""
    stats = []
    for c in _string_columns(frame):
        v = F.col(c)
        stats.append(
            F.struct(
                F.lit(c).alias("column_name"),
                count_if(v.isNull()).alias("null_count"),
                count_if(F.upper(L.strip_space(v)).isin(*L.SENTINELS)).alias("sentinel_count"),
                count_if(v.rlike(r"^\s|\s$")).alias("padded_count"),
                count_if(v != F.upper(v)).alias("lower_case_count"),
            )
        )
    one_row = frame.agg(F.array(*stats).alias("s"))
    return one_row.select(F.explode("s").alias("s")).select(
        F.lit(table).alias("table_name"), "s.*"
    )


SENTINEL_VALUE_REPORT_SQL_TABLES = {
    t: [c for c, kind in COLUMN_TYPES[t] if kind == "string"] for t in ("units", "primary_person")
}


@reads("units", "primary_person")
def sentinel_value_report(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Sentinel and formatting counts in every text column of units and persons."""
    return sentinel_profile(units, "units").unionByName(sentinel_profile(persons, "primary_person"))


def sentinel_value_report_sql(tables: Mapping[str, list[str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS null_count, "
        f"count_if(upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) IN ('NA', 'UNKNOWN', 'NOT REPORTED')) AS sentinel_count, "
        f"count_if(regexp_matches({c}, '^\\s|\\s$')) AS padded_count, "
        f"count_if({c} <> upper({c})) AS lower_case_count FROM {t}"
        for t, cols in tables.items()
        for c in cols
    )


@reads(*CRASH_TABLES)
def orphan_child_rows(*frames: DataFrame) -> DataFrame:
    """Child rows per (table, crash id) whose crash id has no crash report.

    Reports and child rows are counted per crash by one aggregate: a task holds a few
    counts for each of its crashes and neither sorts nor joins tables.
    """
    tables = _bundle(frames)
    # A NULL crash id belongs to no report.
    tables["crashes"] = tables["crashes"].where(F.col("CRASH_ID").isNotNull())
    ids = _union_all([tables[t].select("CRASH_ID", F.lit(t).alias("table_name")) for t in CRASH_TABLES])
    counts = ids.groupBy("CRASH_ID").agg(*[count_if(F.col("table_name") == t).alias(t) for t in CRASH_TABLES])
    per_table = [F.struct(F.lit(t).alias("table_name"), F.col(t).alias("orphan_rows")) for t in CHILD_TABLES]
    orphans = counts.where(F.col("crashes") == 0).select("CRASH_ID", F.inline(F.array(*per_table)))
    return orphans.where(F.col("orphan_rows") > 0).select("table_name", "CRASH_ID", "orphan_rows")


ORPHAN_CHILD_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CRASH_ID, count(*) AS orphan_rows FROM {t} "
    f"WHERE CRASH_ID NOT IN (SELECT CRASH_ID FROM crashes) GROUP BY CRASH_ID"
    for t in CHILD_TABLES
)


def _reasons(rules: list[tuple[str, Column]]) -> Column:
    """Sorted names of the rules whose condition is true (NULL: not broken)."""
    flagged = F.array(*[F.when(L.is_true(cond), F.lit(name)) for name, cond in rules])
    return F.array_sort(F.array_compact(flagged))


def unit_rules() -> list[tuple[str, Column]]:
    return [
        ("negative_count", (F.col("TOT_INJRY_CNT") < 0) | (F.col("DEATH_CNT") < 0)),
        ("numeric_plate_state", F.col("VEH_LIC_STATE_ID").rlike(r"^\s*[+-]?[0-9]+\s*$")),
        ("bad_model_year", F.col("VEH_MOD_YEAR") < 1900),
    ]


def person_rules() -> list[tuple[str, Column]]:
    return [
        ("bad_age", (F.col("PRSN_AGE") < 1) | (F.col("PRSN_AGE") > 110)),
        ("bad_zip", ~F.col("DRVR_ZIP").rlike(r"^[0-9]{5}(-[0-9]{4})?\z")),
        ("unknown_gender", ~F.col("PRSN_GNDR_ID").isin("MALE", "FEMALE", "UNKNOWN", "NA")),
    ]


def split_by_rules(
    frame: DataFrame, rules: list[tuple[str, Column]]
) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, broken rows with a ``reasons`` array)."""
    tagged = frame.withColumn("reasons", _reasons(rules))
    broken = tagged.where(F.size("reasons") > 0)
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    return clean, broken


def _quarantine_job(
    spark: SparkSession,
    frame: DataFrame,
    rules: list[tuple[str, Column]],
    keys: list[str],
    name: str,
    out: str | None,
) -> DataFrame:
    from crashlens.session import scratch_path
    from crashlens.sources.sinks import write_table

    base = (out or scratch_path(spark, name)).rstrip("/")
    clean, broken = split_by_rules(frame, rules)
    write_table(clean, f"{base}/clean")
    write_table(broken, f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine").select(*keys, "reasons")


@reads("units")
def unit_rule_breaks(units: DataFrame) -> DataFrame:
    """Units breaking a basic rule: CRASH_ID, UNIT_NBR, VIN and reasons."""
    return split_by_rules(units, unit_rules())[1].select("CRASH_ID", "UNIT_NBR", "VIN", "reasons")


@reads("primary_person")
def person_rule_breaks(persons: DataFrame) -> DataFrame:
    """Persons breaking a basic rule: CRASH_ID, UNIT_NBR, PRSN_NBR and reasons."""
    return split_by_rules(persons, person_rules())[1].select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "reasons"
    )


def unit_validation_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write clean units and quarantined units (with reasons); return the latter."""
    units = CrashTables(spark, root)["units"]
    return _quarantine_job(spark, units, unit_rules(), ["CRASH_ID", "UNIT_NBR", "VIN"], "unit_validation", out)


def person_validation_quarantine(
    spark: SparkSession, root: str, out: str | None = None
) -> DataFrame:
    """Write clean persons and quarantined persons (with reasons); return the latter."""
    persons = CrashTables(spark, root)["primary_person"]
    return _quarantine_job(
        spark, persons, person_rules(), ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"], "person_validation", out
    )


UNIT_VALIDATION_QUARANTINE_SQL = """
SELECT CRASH_ID, UNIT_NBR, VIN, reasons FROM (
  SELECT CRASH_ID, UNIT_NBR, VIN, list_sort(list_filter([
      CASE WHEN VEH_MOD_YEAR < 1900 THEN 'bad_model_year' END,
      CASE WHEN TOT_INJRY_CNT < 0 OR DEATH_CNT < 0 THEN 'negative_count' END,
      CASE WHEN regexp_matches(VEH_LIC_STATE_ID, '^\\s*[+-]?[0-9]+\\s*$') THEN 'numeric_plate_state' END],
      lambda x: x IS NOT NULL)) AS reasons FROM units)
WHERE len(reasons) > 0
"""
PERSON_VALIDATION_QUARANTINE_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, reasons FROM (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, list_sort(list_filter([
      CASE WHEN PRSN_AGE < 1 OR PRSN_AGE > 110 THEN 'bad_age' END,
      CASE WHEN NOT regexp_full_match(DRVR_ZIP, '[0-9]{5}(-[0-9]{4})?') THEN 'bad_zip' END,
      CASE WHEN PRSN_GNDR_ID NOT IN ('MALE', 'FEMALE', 'UNKNOWN', 'NA') THEN 'unknown_gender' END],
      lambda x: x IS NOT NULL)) AS reasons FROM primary_person)
WHERE len(reasons) > 0
"""


def exact_duplicate_removal(
    spark: SparkSession, root: str, out: str | None = None, parallelism: int = 4
) -> DataFrame:
    """Write a de-duplicated copy of each table; return rows in and out per table.

    Each copy is ``distinct()``: one shuffle keyed on the whole row, combined
    map-side, so repeats collapse before they travel. Up to ``parallelism``
    copies are written at once, as concurrent Spark jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    from crashlens.session import scratch_path
    from crashlens.sources.sinks import write_table

    base = (out or scratch_path(spark, "deduplicated")).rstrip("/")
    tables = CrashTables(spark, root)
    frames = {table: tables[table] for table in CRASH_TABLES}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        copies = [
            pool.submit(write_table, distinct_rows(frame), f"{base}/{table}") for table, frame in frames.items()
        ]
        for copy in copies:
            copy.result()
    tallies = []
    for table, frame in frames.items():
        name = F.lit(table).alias("table_name")
        tallies.append(frame.select(name, F.lit(1).alias("i"), F.lit(0).alias("o")))
        copy = spark.read.parquet(f"{base}/{table}")
        tallies.append(copy.select(name, F.lit(0).alias("i"), F.lit(1).alias("o")))
    return _union_all(tallies).groupBy("table_name").agg(
        F.sum("i").cast("bigint").alias("rows_in"), F.sum("o").cast("bigint").alias("rows_out")
    )


EXACT_DUPLICATE_REMOVAL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_in, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_out"
    for t in CRASH_TABLES
)


COLUMN_NULL_PROFILE_SQL = column_null_profile_sql(
    {t: [c for c, _ in COLUMN_TYPES[t]] for t in CRASH_TABLES}
)
SENTINEL_VALUE_REPORT_SQL = sentinel_value_report_sql(SENTINEL_VALUE_REPORT_SQL_TABLES)
