"""A current crash table kept by merging report batches, latest report wins.

Merging a batch appends its latest report per crash to an ordinary Parquet
table; reading keeps the latest report of each crash over all batches. That
aggregate is associative, commutative and idempotent, so the result is the
same for any split of the reports into batches, in any order, and merging a
batch again, whole or in part, changes nothing. A merge therefore costs the
batch and not the table, and needs no record of what was merged before.

The table is partitioned by writer, because Spark jobs that append to one
folder at the same time disturb each other. Jobs that never run at the same
time may share a writer's name.

Every merge adds files. To start afresh with one report per crash, merge
``current_crash_table`` of the old folder into a new one.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.dedup import current_reports
from crashlens.sources.sinks import append_rows, appended_rows
from crashlens.sources.tables import ddl


def merge_report_batch(target: str, batch: DataFrame, writer: str = "batches") -> None:
    """Merge a batch of crash reports into the table at ``target``."""
    append_rows(current_reports(batch), f"{target.rstrip('/')}/writer={quote(writer, safe='')}")


def current_crash_table(spark: SparkSession, target: str) -> DataFrame:
    """The current report of every crash merged so far; empty before the first merge."""
    return current_reports(appended_rows(spark, target, ddl("crashes")))
