"""Structured Streaming jobs over the crash feed.

Every job reads extract files as they land in a folder, keeps its progress
in a checkpoint folder, and can be stopped and started again at any point.
Running counts live in Spark's streaming state. Spark may replay the last
micro-batch after a stop, so outputs are either written by Spark's own file
sink, which publishes each micro-batch once, or hold rows that may be
repeated: latest reports, and counts that only grow.

Jobs start with an ``availableNow`` trigger by default (process what has
arrived, then stop), which suits scheduled runs; pass ``trigger`` to run
continuously instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions import labels as L
from crashlens.plans.crash_views import utc_date
from crashlens.plans.upsert import merge_report_batch
from crashlens.sources.sinks import append_rows, appended_rows
from crashlens.sources.tables import ddl

LATE_AFTER_SECONDS = 30 * 86_400


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the Parquet extract files of ``table`` landing in ``folder``."""
    reader = spark.readStream.schema(ddl(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# ------------------------------------------------------------ latest report


def start_crash_upsert(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge streaming crash reports into the current crash table at ``target``.

    Each query writes under its own id, so several may feed one table at the
    same time. Read it with :func:`crashlens.plans.upsert.current_crash_table`.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Spark keeps this id in the checkpoint, so it outlives restarts.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        merge_report_batch(target, batch, writer=query)

    stream = read_stream(spark, source, "crashes", files_per_batch)
    return _start(stream.writeStream.foreachBatch(merge), checkpoint, trigger)


# ------------------------------------------------------------ daily counts


def start_daily_crash_counts(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running count of distinct crashes per UTC crash day.

    Each (day, crash) is kept once in the streaming de-duplication state, so
    repeats and corrections count once and a report counts however late it
    arrives. Every micro-batch appends the new counts of the days that it changed.
    """
    counts = (
        read_stream(spark, source, "crashes", files_per_batch)
        .where(F.col("CRASH_TS").isNotNull())
        .select(utc_date(F.col("CRASH_TS")).alias("crash_date"), "CRASH_ID")
        .dropDuplicates(["crash_date", "CRASH_ID"])
        .groupBy("crash_date")
        .agg(F.count(F.lit(1)).alias("crash_count"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_rows(batch.repartition(1), out)

    return _start(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint, trigger)


def daily_crash_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest count of every day, which is its largest."""
    counts = appended_rows(spark, out, "crash_date date, crash_count bigint")
    return counts.groupBy("crash_date").agg(F.max("crash_count").alias("crash_count"))


# ------------------------------------------------------------ late reports


def is_late(crash_ts: str = "CRASH_TS", report_ts: str = "RPT_TS") -> F.Column:
    """Reported more than 30 days after the crash (both times known)."""
    gap = F.unix_micros(report_ts) - F.unix_micros(crash_ts)
    return L.is_true(gap > F.lit(LATE_AFTER_SECONDS * 1_000_000))


def start_late_report_routing(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Route late reports to the quarantine ``out/late=true`` and all others to ``out/late=false``.

    One query reads each report once and Spark's file sink records every
    micro-batch it has published below ``out``, so every input row lands in
    exactly one of the two, once. Read them with :func:`routed_rows`.
    Use a new ``out`` with a new checkpoint: the sink skips micro-batches whose
    numbers it has recorded.
    """
    routed = read_stream(spark, source, "crashes", files_per_batch).withColumn("late", is_late())
    return _start(routed.writeStream.format("parquet").partitionBy("late").option("path", out), checkpoint, trigger)


def routed_rows(spark: SparkSession, out: str, late: bool) -> DataFrame:
    """The reports routed so far: the quarantine, or the on-time rest."""
    rows = appended_rows(spark, out, f"{ddl('crashes')}, late boolean")
    return rows.where(F.col("late") == late).drop("late")


# ------------------------------------------------------------ speeding makes

SPEEDING_SCHEMA = "CRASH_ID bigint, kind string, VEH_MAKE_ID string, n bigint"


def start_speeding_make_counts(
    spark: SparkSession,
    sources: dict[str, str],
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep per-crash counts of licensed persons, speeding charges and units
    per make while all three tables stream in.

    The three streams are unioned into one narrow stream, whose counts per
    crash Spark keeps in its streaming state. Every micro-batch appends the
    new counts of the crashes that it changed; the per-make triple counts
    follow from them at any time (see :func:`speeding_make_running_counts`).
    """
    persons = read_stream(spark, sources["primary_person"], "primary_person", files_per_batch)
    charges = read_stream(spark, sources["charges"], "charges", files_per_batch)
    units = read_stream(spark, sources["units"], "units", files_per_batch)
    no_make = F.lit(None).cast("string")
    narrow = (
        persons.where(L.is_licensed(F.col("DRVR_LIC_TYPE_ID")))
        .select("CRASH_ID", F.lit("person").alias("kind"), no_make.alias("VEH_MAKE_ID"))
        .unionByName(
            charges.where(L.mentions_speed(F.col("CHARGE"))).select(
                "CRASH_ID", F.lit("charge").alias("kind"), no_make.alias("VEH_MAKE_ID")
            )
        )
        .unionByName(units.select("CRASH_ID", F.lit("unit").alias("kind"), "VEH_MAKE_ID"))
    )
    counts = narrow.groupBy("CRASH_ID", "kind", "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_rows(batch, out)

    return _start(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint, trigger)


def speeding_make_running_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per-make triple counts from the latest, that is largest, per-crash counts."""
    counts = appended_rows(spark, out, SPEEDING_SCHEMA)
    state = counts.groupBy("CRASH_ID", "kind", "VEH_MAKE_ID").agg(F.max("n").alias("n"))
    kind = F.col("kind")
    persons = state.where(kind == "person").select("CRASH_ID", F.col("n").alias("_p"))
    charges = state.where(kind == "charge").select("CRASH_ID", F.col("n").alias("_c"))
    units = state.where(kind == "unit").select("CRASH_ID", "VEH_MAKE_ID", F.col("n").alias("_u"))
    return (
        persons.join(charges, "CRASH_ID")
        .join(units, "CRASH_ID")
        .groupBy("VEH_MAKE_ID")
        .agg(F.sum(F.col("_p") * F.col("_c") * F.col("_u")).cast("bigint").alias("count"))
    )


def await_all(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for availableNow queries to finish; re-raise a query's failure."""
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))

