"""Distributed connected components for graphs that need not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscore.execution import stored


def connected_components(links: DataFrame, within: str | None = None) -> DataFrame:
    """Map each linked non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` is an edge list with two non-null bigint columns. Each iteration hooks every node to
    its smallest neighbour, shortcuts one level of the resulting trees and moves the other edges to
    the parents (Liu and Tarjan, 2019), so even long chains converge quickly. To limit skew,
    high-degree nodes are only aggregated map-side or joined in a way that Spark can split. Each
    iteration is materialised in the shared directory ``within``.
    """
    edges = stored(
        _canonicalize_edges(links.toDF("a", "b").withColumn("moved", F.lit(True))),
        within,
    )
    while not edges.filter("moved").isEmpty():
        parents = stored(
            edges.groupBy("node").agg(F.min("root").alias("parent")), within
        )
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("root", "next"), "root", "left"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        updated_edges = edges_with_parents.select(
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")).alias("a"),
            F.coalesce("next", "root").alias("b"),
            (~is_parent_edge | F.col("next").isNotNull()).alias("moved"),
        )
        edges = stored(_canonicalize_edges(updated_edges), within)
    return edges.drop("moved")


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    return links.filter("a != b").groupBy(*endpoints).agg(F.max("moved").alias("moved"))
