"""The batch report: run the eight analyses, store each table, report answers.

Output layout below ``out``::

    <table>/attempt-<id>/...      one folder per write attempt of a table
    report/attempt-<id>/...       the answer report, written last

An attempt is complete when Spark's committer has published its
``_SUCCESS`` marker, and its name holds a digest of the input files' paths,
sizes and times. A run keeps every table whose latest complete attempt was
made from the same files and writes a fresh attempt for every other one. So a
job stopped at any point and started again resumes, and one started again
after its input has changed replaces the old results. Readers take the latest
complete attempt; earlier and incomplete ones are never read and never
deleted by the job.

The answers are derived from the stored tables as read back, not by
running the analyses again. Read tables with :func:`stored_table`: analysis 7's
is stored with equally worded notes as one row and their number in ``_copies``.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.counting import COPIES, repeated, rows
from crashlens.operators.ranking import ranked
from crashlens.plans import analyses as A
from crashlens.sources.sinks import complete_attempt, input_version, latest_attempt, write_current
from crashlens.sources.tables import CrashTables

REPORT_INPUTS = ("primary_person", "units", "charges", "damages")

# Stored table name -> (analysis plan, tables it reads), in run order.
STORED_TABLES: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "male_persons": (A.male_persons.plan, ("primary_person",)),
    "two_wheelers": (A.two_wheelers.plan, ("units",)),
    "female_state_counts": (A.female_state_counts.plan, ("primary_person",)),
    "make_casualties_top15": (A.make_casualties_top15.plan, ("units",)),
    "top_ethnicity_by_body_style": (A.top_ethnicity_by_body_style.plan, ("primary_person", "units")),
    "alcohol_top_zips": (A.alcohol_top_zips.plan, ("primary_person", "units")),
    "insured_severe_damage": (A.insured_severe_damage_wordings, ("damages", "units")),
    "speeding_make_counts": (A.speeding_make_counts.plan, ("primary_person", "charges", "units")),
}

def stored_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Read the latest complete copy of stored table ``name`` (or of ``report``)."""
    path = latest_attempt(spark, f"{out.rstrip('/')}/{name}")
    if path is None:
        raise FileNotFoundError(f"no complete copy of {name} below {out}")
    table = spark.read.parquet(path)
    return repeated(table) if COPIES in table.columns else table


def _answer(frame: DataFrame, analysis: str, rank, label, value) -> DataFrame:
    return frame.select(
        F.lit(analysis).alias("analysis"),
        rank.cast("int").alias("rank"),
        label.cast("string").alias("label"),
        value.cast("string").alias("value"),
    )


def answers(stored: Callable[[str], DataFrame]) -> DataFrame:
    """The report rows, derived from the stored tables.

    One row per answer: scalar answers have rank 1 and label ``count``;
    ranked answers keep their rank, with the ranked label and its measure;
    analysis 5 gives each body style (label) its top ethnicity (value),
    ranked by body style.
    """
    one = F.lit(1)
    count_label = F.lit("count")
    parts = [
        _answer(stored("male_persons").agg(rows().alias("n")), "male_person_count", one, count_label, F.col("n")),
        _answer(stored("two_wheelers").agg(rows().alias("n")), "two_wheeler_count", one, count_label, F.col("n")),
        _answer(
            stored("female_state_counts").where(F.col("rank") == 1),
            "female_top_state",
            F.col("rank"),
            F.col("DRVR_LIC_STATE_ID"),
            F.col("count"),
        ),
        _answer(
            stored("make_casualties_top15").where(F.col("rank") >= 5),
            "make_casualties_5_to_15",
            F.col("rank"),
            F.col("VEH_MAKE_ID"),
            F.col("total_injuries"),
        ),
        _answer(
            ranked(stored("top_ethnicity_by_body_style"), [F.col("VEH_BODY_STYL_ID").asc_nulls_last()]),
            "top_ethnicity_by_body_style",
            F.col("rank"),
            F.col("VEH_BODY_STYL_ID"),
            F.col("PRSN_ETHNICITY_ID"),
        ),
        _answer(stored("alcohol_top_zips"), "alcohol_top_zips", F.col("rank"), F.col("DRVR_ZIP"), F.col("count")),
        _answer(
            stored("insured_severe_damage").agg(rows().alias("n")),
            "insured_severe_damage_count",
            one,
            count_label,
            F.col("n"),
        ),
        _answer(
            stored("speeding_make_counts").where(F.col("rank") <= 5),
            "speeding_top_makes",
            F.col("rank"),
            F.col("VEH_MAKE_ID"),
            F.col("count"),
        ),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def run_report(
    spark: SparkSession,
    tables: CrashTables,
    out: str,
    on_table_written: Callable[[str], None] | None = None,
    cache_inputs: bool = False,
    parallelism: int = 1,
) -> DataFrame:
    """Run the batch report into ``out``, resuming a stopped run; return the report.

    ``on_table_written`` is called with each table name after its attempt
    is published (for progress reporting). ``cache_inputs`` keeps the four
    input tables in memory and on local disk for the run, which pays off
    for slow sources such as CSV; from Parquet each analysis reading only
    its own columns is usually cheaper than caching every column.
    ``parallelism`` > 1 writes that many stored tables at once, as
    concurrent Spark jobs sharing the cluster.
    """
    out = out.rstrip("/")
    inputs = {name: tables[name] for name in REPORT_INPUTS}
    versions = {name: input_version(frame) for name, frame in inputs.items()}
    if cache_inputs:
        inputs = {name: frame.persist(StorageLevel.MEMORY_AND_DISK) for name, frame in inputs.items()}

    def store(name: str) -> str:
        plan, reads = STORED_TABLES[name]
        version = "-".join(versions[r] for r in reads)
        write_current(spark, lambda: plan(*(inputs[r] for r in reads)), f"{out}/{name}", version)
        return name

    try:
        if parallelism <= 1:
            for name in STORED_TABLES:
                store(name)
                if on_table_written is not None:
                    on_table_written(name)
        else:
            with ThreadPoolExecutor(max_workers=parallelism) as pool:
                for done in as_completed([pool.submit(store, name) for name in STORED_TABLES]):
                    name = done.result()
                    if on_table_written is not None:
                        on_table_written(name)
    finally:
        if cache_inputs:
            for frame in inputs.values():
                frame.unpersist()
    version = "-".join(versions[r] for r in REPORT_INPUTS)
    write_current(
        spark, lambda: answers(lambda name: stored_table(spark, out, name)), f"{out}/report", version, single_file=True
    )
    return stored_table(spark, out, "report")


def crash_report_batch(
    spark: SparkSession, root: str, out: str | None = None, parallelism: int = 4
) -> DataFrame:
    """Run the eight analyses over the tables in ``root``; return the report.

    Up to ``parallelism`` stored tables are written at once.
    """
    from crashlens.session import scratch_path

    out = out or scratch_path(spark, "crash_report")
    return run_report(spark, CrashTables(spark, root), out, parallelism=parallelism)


def crash_report_restart(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The batch report, resumed into ``out`` if an earlier run stopped.

    Identical to :func:`crash_report_batch`; named for the restart use:
    call it again with the same ``out`` after a stop.
    """
    return crash_report_batch(spark, root, out)


def report_sql() -> str:
    """DuckDB SQL for the report, from the analyses' own SQL."""
    return f"""
SELECT 'male_person_count' AS analysis, 1 AS rank, 'count' AS label, CAST(male_person_count AS VARCHAR) AS value
FROM ({A.MALE_PERSON_COUNT_SQL})
UNION ALL SELECT 'two_wheeler_count', 1, 'count', CAST(two_wheeler_count AS VARCHAR) FROM ({A.TWO_WHEELER_COUNT_SQL})
UNION ALL SELECT 'female_top_state', 1, DRVR_LIC_STATE_ID, CAST(count AS VARCHAR) FROM ({A.FEMALE_TOP_STATE_SQL})
UNION ALL SELECT 'make_casualties_5_to_15', rank, VEH_MAKE_ID, CAST(total_injuries AS VARCHAR)
FROM ({A.MAKE_CASUALTIES_5_TO_15_SQL})
UNION ALL SELECT 'top_ethnicity_by_body_style',
  CAST(row_number() OVER (ORDER BY VEH_BODY_STYL_ID) AS INTEGER), VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID
FROM ({A.TOP_ETHNICITY_BY_BODY_STYLE_SQL})
UNION ALL SELECT 'alcohol_top_zips', rank, DRVR_ZIP, CAST(count AS VARCHAR) FROM ({A.ALCOHOL_TOP_ZIPS_SQL})
UNION ALL SELECT 'insured_severe_damage_count', 1, 'count', CAST(insured_severe_damage_count AS VARCHAR)
FROM ({A.INSURED_SEVERE_DAMAGE_COUNT_SQL})
UNION ALL SELECT 'speeding_top_makes', rank, VEH_MAKE_ID, CAST(count AS VARCHAR) FROM ({A.SPEEDING_TOP_MAKES_SQL})
"""


CRASH_REPORT_SQL = report_sql()
