"""Value counts and join sizes computed without building the join.

A join on ``CRASH_ID`` alone is many-to-many: a crash with p persons and u
units yields p * u pairs, and the feed's catch-all crash alone can hold a
tenth of all units. Everything that only *counts* pairs therefore counts
per crash on each side first (map-side combined) and multiplies the
counts, which is exact (eager aggregation) and bounds every task by the
number of distinct keys instead of the number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Column of tables that hold equal rows once: how many rows each one stands for.
COPIES = "_copies"


def rows() -> Column:
    """count(*) as an aggregate expression."""
    return F.count(F.lit(1))


def repeated(frame: DataFrame) -> DataFrame:
    """Every row as often as its column ``COPIES`` says (once if that is NULL), without that column."""
    copies = F.coalesce(F.col(COPIES), F.lit(1).cast("bigint"))
    return frame.withColumn(COPIES, F.explode(F.sequence(F.lit(1).cast("bigint"), copies))).drop(COPIES)


def value_counts(
    frame: DataFrame,
    columns: Sequence[str],
    count_name: str = "count",
    name_col: str = "column_name",
    value_col: str = "value",
) -> DataFrame:
    """One row per (column, exact value) with its row count, NULL a value.

    The columns are unpivoted and counted in a single scan and one shuffle,
    instead of one aggregate per column.
    """
    long = frame.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))
                    for c in columns
                ]
            )
        ).alias("cv")
    )
    return long.groupBy(
        F.col("cv.c").alias(name_col), F.col("cv.v").alias(value_col)
    ).agg(rows().alias(count_name))


def per_key_counts(frame: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows per key combination, combined map-side."""
    return frame.groupBy(*keys).agg(rows().alias(name))


def pair_count(left: DataFrame, right: DataFrame, key: str = "CRASH_ID") -> DataFrame:
    """The number of (left row, right row) pairs with equal ``key``, as one row."""
    l = per_key_counts(left, [key], "_l")
    r = per_key_counts(right, [key], "_r")
    return l.join(r, key).agg(
        F.coalesce(F.sum(F.col("_l") * F.col("_r")), F.lit(0)).cast("bigint").alias("pair_count")
    )


def triple_count(
    first: DataFrame, second: DataFrame, third: DataFrame, key: str = "CRASH_ID"
) -> DataFrame:
    """The number of triples with one ``key`` across three tables, as one row."""
    a = per_key_counts(first, [key], "_a")
    b = per_key_counts(second, [key], "_b")
    c = per_key_counts(third, [key], "_c")
    return (
        a.join(b, key)
        .join(c, key)
        .agg(
            F.coalesce(F.sum(F.col("_a") * F.col("_b") * F.col("_c")), F.lit(0))
            .cast("bigint")
            .alias("pair_count")
        )
    )


def weighted_pair_counts(
    left: DataFrame,
    left_group: Sequence[str],
    right: DataFrame,
    right_group: Sequence[str],
    key: str | Sequence[str] = "CRASH_ID",
    name: str = "pair_count",
) -> DataFrame:
    """Pairs per (left_group, right_group) over the ``key`` join, not built.

    Counts left rows per (key, left_group) and right rows per
    (key, right_group), joins the two per-key tables and sums products.
    ``key`` is one column or several.
    """
    keys = [key] if isinstance(key, str) else list(key)
    l = per_key_counts(left, [*keys, *left_group], "_l")
    r = per_key_counts(right, [*keys, *right_group], "_r")
    return (
        l.join(r, keys)
        .groupBy(*left_group, *right_group)
        .agg(F.sum(F.col("_l") * F.col("_r")).cast("bigint").alias(name))
    )


def count_if(condition: Column) -> Column:
    """Rows where ``condition`` is true (NULL counts as false)."""
    return F.count(F.when(condition, F.lit(1)))
