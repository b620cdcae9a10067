"""Equi-joins that stay balanced when one key holds a large share of rows.

The feed files unmatched records under one catch-all crash id, so a plain
hash join sends all of that crash's rows to one task. ``skew_join`` splits
every key that has more rows than an even share of the shuffle partitions:
its rows are spread over as many salt buckets as it has shares, and the small
side's rows of those keys are copied into every bucket. Fewer keys than there
are partitions can have more than an even share, so the list of heavy keys is
always small enough to broadcast, whatever the size of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_keys(frame: DataFrame, key: str, rows_per_task: int | None = None) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows and their salt-bucket count.

    By default that is an even share: all rows over ``spark.sql.shuffle.partitions``.
    """
    counts = frame.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    if rows_per_task is None:
        partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        share = frame.agg(F.ceil(F.count(F.lit(1)) / F.lit(partitions))).scalar()
    else:
        share = F.lit(rows_per_task)
    heavy = counts.withColumn("_share", share).where(F.col("_rows") > F.col("_share"))
    return heavy.select(key, F.ceil(F.col("_rows") / F.col("_share")).cast("int").alias("_buckets"))


def salted(frame: DataFrame, key: str, heavy: DataFrame) -> DataFrame:
    """``frame`` with a ``_salt`` column that spreads the rows of heavy keys.

    A salt follows from the row and its number among equal rows alone, so a
    retried task rebuilds the same buckets and equal rows are spread as well.
    """
    light = frame.join(heavy, key, "left_anti").withColumn("_salt", F.lit(0))
    repeated = frame.join(heavy, key).groupBy(*frame.columns, "_buckets").agg(F.count(F.lit(1)).alias("_copies"))
    numbered = repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    salt = F.pmod(F.xxhash64(*frame.columns, "_copy"), F.col("_buckets")).cast("int")
    return light.unionByName(numbered.select(*frame.columns, salt.alias("_salt")))


def skew_join(
    large: DataFrame, small: DataFrame, key: str, how: str = "inner", rows_per_task: int | None = None
) -> DataFrame:
    """``large.join(small, key, how)`` with the heaviest keys of ``large`` salted.

    ``how`` is ``inner`` or ``left_semi``/``left_anti`` (rows of ``large``).
    The result has the columns and rows of the plain join.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    heavy = F.broadcast(heavy_keys(large, key, rows_per_task))
    last = F.coalesce(F.col("_buckets"), F.lit(1)) - 1
    copied = small.join(heavy, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), last))).drop("_buckets")
    return salted(large, key, heavy).join(copied, [key, "_salt"], how).drop("_salt")
