"""Plan properties: lazy building, no Python rows, no pair explosions,
and results that do not depend on the number of partitions."""

from __future__ import annotations

import pytest

from crashlens.plans import analyses, crash_views, exploration, quality, stated
from crashlens.sources.tables import CrashTables
from tests.oracle import rows_of_spark

LAZY = [
    getattr(module, name)
    for module in (analyses, stated, exploration, crash_views, quality)
    for name in dir(module)
    if hasattr(getattr(module, name), "plan") and hasattr(getattr(module, name), "tables")
    and name not in ("vehicle_linkage_components", "table_schemas")
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("query", LAZY, ids=[q.__name__ for q in LAZY])
def test_building_starts_no_job_and_plan_stays_in_the_jvm(spark, sf0001, query):
    """Once the tables are open, building a query runs nothing."""
    tracker = spark.sparkContext.statusTracker()
    bundle = CrashTables(spark, sf0001)
    frames = [bundle[name] for name in query.tables]
    for frame in frames:
        frame.schema
    group = f"build-{query.__name__}"
    spark.sparkContext.setJobGroup(group, "building only")
    try:
        frame = query.plan(*frames)
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert tracker.getJobIdsForGroup(group) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    for word in FORBIDDEN:
        assert word not in plan, word


@pytest.mark.parametrize(
    "query",
    [
        analyses.speeding_make_counts,
        analyses.top_ethnicity_by_body_style,
        analyses.female_state_counts,
        stated.speeding_top_makes_stated,
        crash_views.crash_summary_view,
        quality.column_null_profile,
    ],
    ids=lambda q: q.__name__,
)
def test_results_do_not_depend_on_partition_count(spark, sf0001, query):
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        results.append(rows_of_spark(query(spark, sf0001)))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
