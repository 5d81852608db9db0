"""Connected components by repeated contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mizzle.sources.folders import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each node in a ``node, other`` edge list with the smallest node in its component.

    Each round contracts the graph by replacing every node with the lowest-ranked of itself and its
    neighbours. Every round is checkpointed, and adjacency lists are never collected.
    """
    edges = _deduplicate_edges(raw_edges, "node", "other")
    parents_by_round = []
    while not edges.isEmpty():
        parents = _select_parents(edges, len(parents_by_round))
        parents_by_round.append(parents)
        contracted = edges.join(parents.toDF("low", "from"), "low").join(
            parents.toDF("high", "to"), "high"
        )
        edges = _deduplicate_edges(contracted, "from", "to")
    if not parents_by_round:
        return edges.toDF("node", "component")

    roots = parents_by_round.pop().toDF("node", "root")
    for parents in reversed(parents_by_round):
        joined = parents.join(roots.toDF("parent", "root"), "parent", "left")
        roots = materialize(
            joined.select("node", F.coalesce("root", "parent").alias("root"))
        )
    component_ids = materialize(
        roots.groupBy("root").agg(F.min("node").alias("component"))
    )
    return roots.join(component_ids, "root").select("node", "component")


def _deduplicate_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = F.least(src_col, dst_col).alias("low"), F.greatest(
        src_col, dst_col
    ).alias("high")
    return materialize(
        edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()
    )


def _select_parents(edges: DataFrame, round_number: int) -> DataFrame:
    def rank(node: str) -> Column:
        # Two rounds with the same ordering collapse any star. Re-randomising the ordering then
        # shortens chains geometrically.
        return (
            F.xxhash64(F.lit(round_number // 2), node)
            if round_number >= 2
            else F.col(node)
        )

    min_endpoint = F.when(rank("low") < rank("high"), F.col("low")).otherwise(
        F.col("high")
    )
    candidates = edges.select(
        F.explode(F.array("low", "high")).alias("node"), min_endpoint.alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min_by("offer", rank("offer")).alias("parent"))
    )
