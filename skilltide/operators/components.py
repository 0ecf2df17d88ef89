"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The edge count never grows,
a path converges in a logarithmic number of iterations, and a node's neighbours are only aggregated,
never collected. Edges of high-degree nodes are salted to avoid skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.operators.joins import with_group_aggregates
from skilltide.session import checkpoint
from skilltide.sources.scratch import scratch_tables


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for a two-column edge list, where ``root`` is the component's smallest node.

    Roots and isolated nodes have no row of their own.
    """
    oriented_edges = (
        edge_list.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
    )
    with scratch_tables(edge_list.sparkSession) as materialize:
        edges = materialize(oriented_edges.distinct())
        while True:
            symmetric_edges = edges.selectExpr(
                "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
            )
            neighbour_stats = symmetric_edges.groupBy("node").agg(
                F.min("neighbour").alias("smallest"), F.count("*").alias("degree")
            )
            # Converged: if every node with a smaller neighbour has degree 1, all components are stars.
            if neighbour_stats.filter("smallest < node AND degree > 1").isEmpty():
                return checkpoint(edges.toDF("node", "root"))
            edges = materialize(_small_star(_large_star(symmetric_edges)))


def _large_star(symmetric_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_to_larger = _with_smallest_neighbour(symmetric_edges).filter(
        "neighbour > node"
    )
    return edges_to_larger.selectExpr(
        "neighbour AS node", "least(node, smallest) AS neighbour"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        _with_smallest_neighbour(edges)
        .selectExpr(
            "if(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
        )
        .distinct()
    )


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], "neighbour", smallest=F.min("neighbour")
    )
