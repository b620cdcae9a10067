"""Connected components of a large undirected graph, on DataFrames.

Every node starts labelled with its own id. Each round (1) offers every
node the smallest label among its neighbours and (2) jumps each label to
its own label (``label = label(label)``), which halves path lengths and
makes rounds logarithmic in practice rather than linear in the diameter.
Labels only decrease and stay inside their component, so at the fixpoint
every node carries the smallest id of its component.

Hubs (a node linked to a large share of all nodes) make both joins skewed,
so both go through :func:`crashlens.operators.skew.skew_join`. Each round's
labels are checkpointed to the shared checkpoint folder, which cuts the
lineage and keeps recovery after a lost executor to one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.skew import skew_join
from crashlens.session import shared_dir


def star_edges(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member.

    Members sharing a group are connected through that hub, so the
    components are those of the all-pairs graph without emitting pairs.
    """
    pairs = memberships.select(member, group).where(F.col(group).isNotNull()).distinct()
    hubs = pairs.groupBy(group).agg(F.min(member).alias("_hub"))
    return (
        skew_join(pairs, hubs, group)
        .where(F.col(member) != F.col("_hub"))
        .select(F.col(member).alias("src"), F.col("_hub").alias("dst"))
        .distinct()
    )


def connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    max_rounds: int = 64,
    rows_per_task: int | None = None,
) -> DataFrame:
    """(id, component) for every node: the smallest id in its component.

    ``nodes`` has one column ``id``; ``edges`` has ``src`` and ``dst``
    (undirected, ids of nodes). Raises if no fixpoint within ``max_rounds``.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    # Materialised once: every round reads the edges again.
    both_ways = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .checkpoint()
    )
    labels = nodes.select("id", F.col("id").alias("label")).distinct().checkpoint()
    for _ in range(max_rounds):
        offers = (
            skew_join(
                both_ways,
                labels.select(F.col("id").alias("src"), F.col("label").alias("offer")),
                "src",
                rows_per_task=rows_per_task,
            )
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("offer").alias("offer"))
        )
        hooked = labels.join(offers, "id", "left").select(
            "id", F.least("label", F.coalesce("offer", "label")).alias("label")
        ).checkpoint()
        jumped = skew_join(
            hooked.select("id", F.col("label").alias("via")),
            hooked.select(F.col("id").alias("via"), F.col("label").alias("via_label")),
            "via",
            rows_per_task=rows_per_task,
        ).select("id", F.least("via", "via_label").alias("label"))
        fresh = jumped.checkpoint()
        changed = fresh.join(labels.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")
        )
        labels = fresh
        if changed.isEmpty():
            return labels.select("id", F.col("label").alias("component"))
    raise RuntimeError(f"no fixpoint after {max_rounds} rounds")
