"""Loading the seven extracts into clean tables that refer to each other.

Rows that can't stay are told apart by why: repeats of an equal row, reports that a later one
replaces, rows whose crash has no report, and rows whose unit doesn't exist. Every row that was read is accounted for.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.counting import count_if
from crashlens.operators.dedup import current_reports, distinct_rows
from crashlens.operators.skew import heavy_keys
from crashlens.session import scratch_path
from crashlens.sources.sinks import saved
from crashlens.sources.tables import CRASH_TABLES, CrashTables

#: Tables whose rows belong to a crash only.
CRASH_CHILDREN = ("units", "damages")
#: Tables whose rows belong to a unit.
UNIT_TABLES = ("primary_person", "charges", "endorsements", "restrictions")
UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]


def unmatched_keys(rows: DataFrame, parents: DataFrame, key: list[str]) -> DataFrame:
    """Keys of ``rows`` that no parent has, each once. A key with a NULL has no parent.

    One aggregate over both sides, which neither sorts nor joins them.
    """
    known = parents.select(*key).dropna().withColumn("_parent", F.lit(True))
    keys = rows.select(*key).withColumn("_parent", F.lit(False)).unionByName(known)
    return keys.groupBy(*key).agg(F.max("_parent").alias("_parent")).where(~F.col("_parent")).drop("_parent")


def lacking_keys(rows: DataFrame, clean: dict[str, DataFrame], key: list[str]) -> DataFrame:
    """Keys of ``rows`` that can't stay, each once, with the ``reason``.

    That is no_crash, or no_unit where ``key`` names a unit. ``clean`` has the clean parent tables. Clean units
    all have a crash, so only keys without such a unit are looked up among the crashes.
    """
    if key != UNIT_KEY:
        return unmatched_keys(rows, clean["crashes"], key).withColumn("reason", F.lit("no_crash"))
    known = clean["crashes"].select("CRASH_ID").withColumn("_crash", F.lit(True))
    keys = unmatched_keys(rows, clean["units"], key).join(known, "CRASH_ID", "left")
    no_crash = F.col("_crash").isNull() & F.col("CRASH_ID").isNotNull()
    return keys.select(*key, F.when(no_crash, F.lit("no_crash")).otherwise(F.lit("no_unit")).alias("reason"))


def judged_rows(rows: DataFrame, lacking: DataFrame, heavy: DataFrame, key: list[str]) -> DataFrame:
    """Every distinct row of a child table once, with the ``reason`` why it can't stay, or NULL.

    A catch-all crash can hold a tenth of all rows. Repeats are found among rows dealt out by all
    their columns, and the rows of such a crash are dealt to several tasks to meet their reason.
    ``lacking`` has each key once for every ``_bucket`` of its crash.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = distinct_rows(rows.repartition(partitions, *rows.columns)).join(F.broadcast(heavy), "CRASH_ID", "left")
    salt = F.pmod(F.xxhash64(*rows.columns), F.coalesce(F.col("_buckets"), F.lit(1))).cast("int")
    distinct = distinct.select(*rows.columns, salt.alias("_salt"))
    reasons = lacking.select(*[F.col(c).alias(f"_{c}") for c in key], "_bucket", "reason")
    # Keys may be NULL, and such rows have a reason as well.
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key], F.col("_salt") == F.col("_bucket"))
    return distinct.join(reasons, same, "left").select(*rows.columns, "reason")


def load_feed(spark: SparkSession, tables: CrashTables, out: str) -> DataFrame:
    """Write clean tables to ``out/clean`` and rows without a parent to ``out/quarantine``; account for all rows.

    Quarantined rows have their ``reason``. The result has a row per table with the rows read, those set aside by
    reason and those that stay. Loading the clean tables again sets nothing aside.
    """
    out = out.rstrip("/")
    rows_in = {name: tables[name].count() for name in CRASH_TABLES}
    tallies = []

    def tally(rows: DataFrame, table: str, outcome: Column) -> None:
        tallies.append(rows.select(F.lit(table).alias("table_name"), outcome.alias("outcome")))

    crashes = tables["crashes"]
    tally(distinct_rows(crashes), "crashes", F.lit("distinct"))
    clean = {"crashes": saved(current_reports(crashes).select(*crashes.columns), "crashes", f"{out}/clean/crashes")}
    tally(clean["crashes"], "crashes", F.lit("rows_out"))

    # Tables with the same parents are compared with them together, and before their rows are read: Spark then
    # knows how few keys lack a parent and sends these to the rows, which needn't be dealt out and sorted for that.
    for names, key in ((CRASH_CHILDREN, ["CRASH_ID"]), (UNIT_TABLES, UNIT_KEY)):
        keys = reduce(DataFrame.unionByName, [tables[name].select(*key) for name in names])
        share = ceil(sum(rows_in[name] for name in names) / int(spark.conf.get("spark.sql.shuffle.partitions")))
        heavy = saved(heavy_keys(keys, "CRASH_ID", share), "heavy_crashes")
        lacking = lacking_keys(keys, clean, key).join(F.broadcast(heavy), "CRASH_ID", "left")
        buckets = F.sequence(F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)
        lacking = saved(lacking.select(*key, "reason", F.explode(buckets).alias("_bucket")), "lacking_keys")
        for name in names:
            judged = judged_rows(tables[name], lacking, heavy, key).persist(StorageLevel.DISK_ONLY)
            stays = judged.where(F.col("reason").isNull()).select(*tables[name].columns)
            clean[name] = saved(stays, name, f"{out}/clean/{name}")
            tally(clean[name], name, F.lit("rows_out"))
            quarantined = saved(judged.where(F.col("reason").isNotNull()), name, f"{out}/quarantine/{name}")
            tally(quarantined, name, F.col("reason"))
            judged.unpersist()

    outcomes = ["distinct", "no_crash", "no_unit", "rows_out"]
    counts = reduce(DataFrame.unionByName, tallies).groupBy("table_name")
    counts = counts.agg(*[count_if(F.col("outcome") == o).alias(o) for o in outcomes])
    replaced = F.when(F.col("table_name") == "crashes", F.col("distinct") - F.col("rows_out")).otherwise(F.lit(0))
    counts = counts.withColumn("superseded", replaced)
    repeats = F.col("rows_in") - F.col("superseded") - F.col("no_crash") - F.col("no_unit") - F.col("rows_out")
    every = spark.createDataFrame(list(rows_in.items()), "table_name string, rows_in bigint")
    found = every.join(counts, "table_name", "left").fillna(0).withColumn("repeats", repeats)
    return found.select("table_name", "rows_in", "repeats", "superseded", "no_crash", "no_unit", "rows_out")


def crash_feed_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the tables in ``root`` into clean ones below ``out``; return the account of rows per table."""
    return load_feed(spark, CrashTables(spark, root), out or scratch_path(spark, "feed_load"))


def _account_sql(table: str) -> str:
    crash = "CRASH_ID IN (SELECT CRASH_ID FROM crashes)"
    unit = "(CRASH_ID, UNIT_NBR) IN (SELECT (CRASH_ID, UNIT_NBR) FROM units)" if table in UNIT_TABLES else "true"
    kept = "row_number() OVER (PARTITION BY CRASH_ID) = 1" if table == "crashes" else "true"
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_in, (SELECT count(*) FROM {table}) - count(*) AS repeats,
       count_if(NOT kept) AS superseded, count_if(NOT crash) AS no_crash, count_if(crash AND NOT unit) AS no_unit,
       count_if(kept AND crash AND unit) AS rows_out
FROM (SELECT {crash} AS crash, {unit} AS unit, {kept} AS kept FROM (SELECT DISTINCT * FROM {table}))
"""


CRASH_FEED_LOAD_SQL = " UNION ALL ".join(_account_sql(table) for table in CRASH_TABLES)
