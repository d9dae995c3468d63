"""Connected components by alternating large-star and small-star passes.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of passes
is logarithmic in the component size, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.joins import salted_join
from fleetgauge.workspace import materialise


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour.

    Nearly all edges of a component converge on one root, so the join is salted to handle the skew.
    """
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("_smallest")
    )
    joined = salted_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("_smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("_smallest"))
    return (
        edges.join(min_neighbours, "node")
        .select(
            F.explode(F.array("node", "root")).alias("node"),
            F.col("_smallest").alias("root"),
        )
        .filter("node != root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node has one root, and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (name, roots, is_root)"
    )
    return (
        endpoints.groupBy("name")
        .agg(F.expr("sum(roots) + max(is_root) AS uses"))
        .filter("uses > 1")
        .isEmpty()
    )


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each connected ``node`` to ``root``, the minimum node in its component. Roots have no row of their own."""
    oriented_edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = materialise(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges
