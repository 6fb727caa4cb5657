"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame

from armwise.functions.sql import aliased_columns
from armwise.llm.skew import attach
from armwise.scratch import materialize_lookup_table, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with the minimum node id in its ``component``.

    Each iteration contracts every node into its neighbour with the lowest random rank, so the graph
    shrinks geometrically, even for a long chain. Ranks are hashes, so task retries are deterministic.
    """
    edges = materialize(input_edges.select("a", "b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        # Reuse each seed for two iterations, the number needed to contract a star to a single node.
        mappings.append(
            materialize_lookup_table(
                _find_min_rank_neighbours(edges, seed=len(mappings) // 2)
            )
        )
        relabeled = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        ).where("a <> b")
        edges = materialize(
            relabeled.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    roots = mappings[0].selectExpr("origin AS node", "target AS root")
    for mapping in mappings[1:]:
        roots = _relabel_nodes(roots, "root", mapping)
    roots = materialize(roots)
    components = roots.groupBy("root").agg(
        *aliased_columns(component="min(node)", n="count(*)")
    )
    return attach(roots, components, "root", n_rows="n").select("node", "component")


def _find_min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        f"struct(xxhash64({endpoint}, {seed}) AS rank, {endpoint} AS node)"
        for endpoint in "ab"
    )
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS origin", f"least({a}, {b}) AS lowest"
    )
    return endpoints.groupBy("origin").agg(*aliased_columns(target="min(lowest).node"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    other_columns = [name for name in df.columns if name != column]
    joined = df.join(mapping.withColumnRenamed("origin", column), column, "left")
    return joined.selectExpr(*other_columns, f"coalesce(target, {column}) AS {column}")
