"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlight.llm.staging import StagingArea


def connected_components(pairs: DataFrame, staging: StagingArea) -> DataFrame:
    """Return each node's `doc_id` and `component_id`, given edges (`left_id`, `right_id`).

    The `component_id` is the smallest reachable id; these root nodes are omitted from the output.
    Each iteration connects a node's smaller neighbours to their minimum and shortcuts to
    grandparents, until every component is a star (Liu and Tarjan, 2019). The edge count never
    grows, and a high-degree node is only used as the key of a partial aggregate or of a join
    whose skewed partitions Spark can split.
    """
    edges = pairs.filter(F.col("left_id") != F.col("right_id")).select(
        F.greatest("left_id", "right_id").alias("node"),
        F.least("left_id", "right_id").alias("parent"),
    )
    while True:
        min_parents = staging.table(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        grandparents = min_parents.select(
            F.col("node").alias("parent"), F.col("least").alias("grandparent")
        )
        is_min_parent = F.col("parent") == F.col("least")
        src = F.when(is_min_parent, F.col("node")).otherwise(F.col("least"))
        dst = F.coalesce("grandparent", "parent")
        edges = staging.table(
            edges.join(min_parents, "node")
            .join(grandparents, "parent", "left")
            .filter(src != dst)
            .groupBy(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
            )
            .agg(F.bool_or(~is_min_parent | F.isnotnull("grandparent")).alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.select("node", "parent").toDF("doc_id", "component_id")
