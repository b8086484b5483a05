"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwatch.sources.workspace import materialize, materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in an edge list with columns ``a`` and ``b``.

    A component is labelled with its smallest node id. Each iteration merges every node into its
    smallest neighbour, and converged components drop out. If node ids are independent of the graph
    structure, the number of iterations is logarithmic in the length of the longest path. The edges
    of high-degree nodes are partially aggregated before each shuffle.
    """
    levels = []
    while not levels or not edges.isEmpty():
        endpoints_df = edges.withColumn("node", F.explode(F.array("a", "b")))
        labels_df = materialize(
            endpoints_df.groupBy("node").agg(
                F.min(F.least("a", "b")).alias("component")
            )
        )
        levels.append(labels_df)
        relabelled_df = _relabel_nodes(
            _relabel_nodes(edges, "a", labels_df), "b", labels_df
        )
        edges = materialize_to_parquet(
            relabelled_df.filter(F.col("a") != F.col("b")).distinct()
        )
    components_df = levels.pop()
    for level_df in reversed(levels):
        components_df = _relabel_nodes(level_df, "component", components_df)
    return components_df.select("node", "component")


def _relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    mapping_df = labels_df.select(
        F.col("node").alias(column), F.col("component").alias("new")
    )
    joined_df = df.join(mapping_df, column, "left")
    return joined_df.withColumn(column, F.coalesce("new", column)).drop("new")
