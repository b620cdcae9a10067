"""Groups of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (src, dst): the smallest node it leads to.

    Each round renames every node to its smallest neighbour or itself, in the links as well as in the
    result, and drops links within a name. Groups shrink several-fold a round until no link is left.
    Every round is written to the shared folder.
    """
    names, links = None, stored(links.where("src != dst").select("src", "dst").distinct(), "links")
    while names is None or not links.isEmpty():
        both = links.union(links.select("dst", "src"))
        smallest = stored(both.groupBy(F.col("src").alias("id")).agg(F.least("id", F.min("dst")).alias("name")), "names")
        source, target = smallest.toDF("src", "a"), smallest.toDF("dst", "b")
        renamed = links.join(source, "src").join(target, "dst").where("a != b")
        links = stored(renamed.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(), "links")
        if names is None:
            names = smallest.toDF("id", "component")
        else:
            step = smallest.toDF("component", "name")
            names = stored(names.join(step, "component", "left").select("id", F.coalesce("name", "component").alias("component")), "names")
    return names


def with_components(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """``texts`` (key, node, ...) with ``component_id``: the smallest key of the texts that links lead to.

    ``groups`` (id, component) has the linked nodes. A text without a node has its own key. What is known of each
    component and node is stored before it is joined, so that Spark can split those with many rows.
    """
    keys = texts.where("node IS NOT NULL").groupBy("node").agg(F.min("key").alias("own"))
    nodes = keys.join(groups.toDF("node", "component"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    nodes = stored(nodes, "keyed-nodes")
    smallest = stored(nodes.groupBy("component").agg(F.min("own").alias("smallest")), "smallest-keys")
    names = stored(nodes.join(smallest, "component").select("node", "smallest"), "component-keys")
    component = F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("smallest"))
    return texts.join(names, "node", "left").withColumn("component_id", component).drop("smallest")
