"""De-duplication and latest-version-wins merges.

``latest_per_key`` keeps, per key, the row that is greatest under an
ordering of a few columns, with every remaining column as a final
tie-break. It is a single ``max(struct)`` aggregate: associative,
commutative and idempotent, so Spark combines it map-side, a hot key costs
one row per task before the shuffle, and merging a batch twice or in any
order gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(frame: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the one greatest by ``order`` (NULL lowest).

    Rows tying on ``order`` are decided by the remaining columns, so the
    result never depends on arrival order. Output columns keep the input
    order.
    """
    keys = list(key)
    rest = [c for c in frame.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in [*order, *rest]])
    best = frame.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(
        *[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in frame.columns]
    )


def distinct_rows(frame: DataFrame) -> DataFrame:
    """Every distinct row once; NULL equals NULL, text compares exactly."""
    return frame.distinct()


CRASH_REPORT_ORDER = ("RPT_TS", "CRASH_SEV_ID", "NARRATIVE")


def current_reports(crashes: DataFrame) -> DataFrame:
    """The current report per crash: latest RPT_TS, then greatest severity
    text, then greatest narrative; NULL is older than any value."""
    return latest_per_key(crashes, ["CRASH_ID"], CRASH_REPORT_ORDER)
