"""Ordering, top-k and rank columns.

Ties are always broken on the label so that results are deterministic:
measure descending, then label ascending with NULL last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.pandas import option_context
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_count_then_label(measure: str, *labels: str) -> list[Column]:
    """Measure descending (NULL last), then each label ascending (NULL last)."""
    return [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in labels]


def top_k(frame: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first k rows under ``order`` with a 1-based ``rank`` in front.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    own k best, then one merge of k rows per task), so nothing but k rows
    ever meets in one place; the rank window then runs over those k rows.
    """
    best = frame.orderBy(*order).limit(k)
    return _with_rank(best, order, rank)


def rank_slice(
    frame: DataFrame, first: int, last: int, order: Sequence[Column], rank: str = "rank"
) -> DataFrame:
    """Rows ranked ``first`` to ``last`` (1-based, inclusive) under ``order``."""
    return top_k(frame, last, order, rank).where(F.col(rank) >= first)


def ranked(frame: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Every row with a 1-based rank under ``order``, computed in parallel.

    Spark sorts the rows into ranges and counts each range once to number them
    all, so no task ever holds more than its range. ``order`` must be a total
    order (end with a unique label) for ranks to be deterministic.
    """
    with option_context("compute.default_index_type", "distributed-sequence"):
        numbered = frame.orderBy(*order).pandas_api().to_spark(index_col="_position")
    return numbered.select((F.col("_position") + 1).cast("int").alias(rank), *frame.columns)


def _with_rank(frame: DataFrame, order: Sequence[Column], rank: str) -> DataFrame:
    window = Window.orderBy(*order)
    numbered = frame.withColumn(rank, F.row_number().over(window).cast("int"))
    return numbered.select(rank, *[c for c in frame.columns])


def first_per_group(
    frame: DataFrame, group: Sequence[str], measure: str, label: str
) -> DataFrame:
    """Per group, the label with the largest measure, ties to the smallest label.

    Done as one aggregate of ``min(struct(-measure, label))`` rather than a
    window, so it is combined map-side like any other aggregate and no group
    is ever sorted whole.
    """
    best = F.min(F.struct((-F.col(measure)).alias("neg"), F.col(label).alias("label")))
    return (
        frame.groupBy(*group)
        .agg(best.alias("_best"))
        .select(
            *group,
            F.col("_best.label").alias(label),
            (-F.col("_best.neg")).alias(measure),
        )
    )
