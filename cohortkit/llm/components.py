"""Connected components by hooking and pointer jumping (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.frames import materialize


def connected_components(
    pairs: DataFrame, checkpoint_dir: str | None = None
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component.

    Root nodes have no row. Each iteration hooks every node to its smallest neighbour, redirects its
    other edges there and halves the paths to the roots, so a chain converges in O(log n) iterations.
    Minima are partially aggregated before the shuffle, and joins on high-degree nodes are plain
    equi-joins whose skew AQE can handle. Each iteration is materialized in ``checkpoint_dir``.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    while True:
        edges = materialize(
            edges.filter("node != root").distinct(), "edges", checkpoint_dir
        )
        nodes = edges.selectExpr(
            "stack(2, node, root, root, NULL) AS (id, parent)"
        ).groupBy("id")
        parents = nodes.agg(
            F.min("parent").alias("parent"), F.count("*").alias("degree")
        )
        parents = materialize(
            parents.filter("parent IS NOT NULL"), "parents", checkpoint_dir
        )
        # Converged once every component is a star: no node with a parent has any other edge.
        if parents.filter("degree > 1").isEmpty():
            return edges
        edges = _contract_edges(edges, parents)


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    node_parents = parents.selectExpr("id AS node", "parent AS node_parent")
    root_parents = parents.selectExpr("id AS root", "parent AS root_parent")
    src = F.expr("if(root = node_parent, node, node_parent)")
    dst = F.coalesce("root_parent", "root")
    return (
        edges.join(node_parents, "node")
        .join(root_parents, "root", "left")
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
    )
