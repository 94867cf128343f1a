"""Connected components by randomized graph contraction.

Each iteration merges every node into the first node of its neighbourhood, using a new pseudorandom
order each time. The graph shrinks by a constant factor per iteration in expectation, so even a long
path takes logarithmically many iterations, and the total work is linear in the number of edges
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillsight.operators.relational.lookup import lookup_join
from tillsight.sources.scratch import Workspace, materialize


def build_star_edges(members: DataFrame, *, node: str, group: str) -> DataFrame:
    """Build an edge between the smallest member of each group and every other member.

    This gives the same connectivity as all pairs with a linear number of edges. Returns the other
    members' rows with the smallest added as ``neighbour`` and the node column renamed to ``node``.
    """
    group_bounds = members.groupBy(group).agg(
        F.min(node).alias("neighbour"), F.max(node).alias("_largest")
    )
    hubs = group_bounds.filter(col("neighbour") != col("_largest")).drop("_largest")
    edges = lookup_join(members, hubs, [group]).withColumnRenamed(node, "node")
    return edges.filter(col("node") != col("neighbour"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in a (``node``, ``neighbour``) edge list with its ``component`` and component ``size``.

    A component is identified by its smallest node. Nodes with no edge to another node are omitted.
    """
    with Workspace(edges.sparkSession) as workspace:
        contractions = []
        edges = workspace.keep(_canonicalize_edges(edges), "links")
        while not contractions or not edges.isEmpty():
            contractions.append(
                workspace.keep(
                    _choose_representatives(edges, step=len(contractions)), "leaders"
                )
            )
            edges = workspace.keep(
                _canonicalize_edges(
                    _relabel_nodes(edges, contractions[-1], "node", "neighbour")
                ),
                "links",
            )

        # Propagate labels in reverse so each large early table is joined only once, against a smaller one.
        labels = contractions.pop()
        for representatives in reversed(contractions):
            labels = workspace.keep(
                _relabel_nodes(representatives, labels, "leader"), "labels"
            )
        components = labels.groupBy("leader").agg(
            F.min("node").alias("component"), count("*").alias("size")
        )
        return materialize(
            lookup_join(labels, components, ["leader"]).drop("leader"), "components"
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "neighbour").alias("node"), greatest(
        "node", "neighbour"
    ).alias("neighbour")
    return edges.filter(col("node") != col("neighbour")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to its representative: the first of itself and its neighbours in this step's order."""

    def build_sort_key(endpoint: str) -> Column:
        # The first step uses natural order, so a star centred on its smallest node contracts immediately.
        priority = xxhash64(endpoint, lit(step)) if step else lit(0)
        return struct(priority.alias("place"), col(endpoint).alias("node"))

    candidate = least(build_sort_key("node"), build_sort_key("neighbour")).alias(
        "offer"
    )
    candidates = edges.select(
        candidate, explode(array("node", "neighbour")).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _relabel_nodes(
    df: DataFrame, representatives: DataFrame, *columns: str
) -> DataFrame:
    """Replace the nodes in ``columns`` with their representatives, leaving unmapped nodes unchanged."""
    relabelled = df
    for column in columns:
        joined = lookup_join(
            relabelled,
            representatives.select("node", "leader").toDF(column, "_new"),
            [column],
        )
        relabelled = joined.withColumn(column, coalesce("_new", column)).drop("_new")
    return relabelled
