"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of n nodes
converges in about log n steps, and no step materializes an adjacency list. Joins are salted for
high-degree nodes whose edges do not fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, least

from sanmetrics.operators.skew import ROWS_PER_KEY, salted_join
from sanmetrics.session import checkpoint


def find_connected_components(
    edges: DataFrame, graph_key: Sequence[str], rows_per_key: int = ROWS_PER_KEY
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each row of ``edges`` links a ``node`` to a smaller ``root`` within the graph identified by
    the ``graph_key`` columns.
    """
    node_key = [*graph_key, "node"]
    edges = checkpoint(edges)
    # There are many steps and none adds edges, so cap the task count based on the initial size.
    n_tasks = edges.count() // rows_per_key + 1

    def compute_node_stats(edges_df: DataFrame) -> DataFrame:
        min_node = F.min(least("root", "node")).alias("least")
        return (
            edges_df.groupBy(*node_key)
            .agg(min_node, count("*").alias("n_rows"))
            .coalesce(n_tasks)
        )

    def with_node_stats(edges_df: DataFrame, use_salting: bool) -> DataFrame:
        if use_salting:
            return salted_join(
                edges_df, compute_node_stats(edges_df), node_key, rows_per_key
            )
        return edges_df.join(compute_node_stats(edges_df), node_key).coalesce(n_tasks)

    while True:
        edges = edges.coalesce(n_tasks)
        both_directions = expr(
            "inline(array(struct(node, root), struct(root AS node, node AS root)))"
        )
        symmetric_edges = edges.select(*graph_key, both_directions)
        # Converged once every component is a star: any node with a smaller neighbour has degree 1.
        checks = ("any(n_rows > 1 AND least < node)", f"max(n_rows) > {rows_per_key}")
        needs_iteration, is_skewed = (
            compute_node_stats(symmetric_edges).selectExpr(*checks).first()
        )
        if not needs_iteration:
            return edges
        relinked = _large_star(with_node_stats(symmetric_edges, is_skewed), graph_key)
        edges = checkpoint(_small_star(with_node_stats(relinked, is_skewed), graph_key))


def _large_star(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = edges.where("root > node")
    return larger_neighbours.select(
        *graph_key, col("root").alias("node"), col("least").alias("root")
    )


def _small_star(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    relinked = edges.select(
        *graph_key,
        explode(array("node", "root")).alias("node"),
        col("least").alias("root"),
    )
    return relinked.where("node != root").distinct()
