"""Connected components and shortest paths, each in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfline.operators.counting import materialize_and_count
from shelfline.operators.skew import find_hot_keys, many_to_many_join, salted_join
from shelfline.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ID (``group``) of each ``node`` in edges ``(a, b)``, ignoring self-loops.

    The ID is one of the component's nodes. Uses randomised contraction (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020): each iteration merges every node into
    its minimum neighbour under a random ordering, which shrinks any chain by a constant factor.
    Each ordering is used for two iterations, which collapses every star subgraph.
    """
    edges, edge_count = materialize_and_count(edges.filter("a != b").distinct())
    contractions = []
    while edge_count:
        node_mapping = materialize(
            _find_min_neighbours(edges, seed=(len(contractions) + 1) // 2)
        )
        hot_keys = find_hot_keys(
            edges.selectExpr("explode(array(a, b)) AS node"), ["node"], edge_count
        )
        contractions.append((node_mapping, hot_keys))
        for endpoint in ("a", "b"):
            edges = salted_join(
                edges,
                node_mapping.toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                hot=hot_keys,
            )
        contracted = edges.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges, edge_count = materialize_and_count(
            contracted.filter("a != b").distinct(), as_table=True
        )

    components = edges.toDF("node", "group").limit(0)
    for node_mapping, hot_keys in reversed(contractions):
        resolved = salted_join(
            node_mapping, components.toDF("group", "final"), ["group"], "left", hot_keys
        )
        components = resolved.selectExpr("node", "coalesce(final, group) AS group")
    return components


def find_shortest_paths(edges: DataFrame, graph: str) -> DataFrame:
    """Return all-pairs shortest paths ``(upstream, downstream, hops)`` per directed ``graph``.

    Uses path doubling: a shortest path of up to twice ``max_hops`` is either already known, or a
    shortest path of exactly ``max_hops`` followed by a known one.
    """
    direct_paths = edges.select(graph, "upstream", "downstream", lit(1).alias("hops"))
    paths, frontier_size = materialize_and_count(
        direct_paths.filter("upstream != downstream").distinct()
    )
    max_hops = 1
    while frontier_size:
        frontier = paths.filter(f"hops = {max_hops}").selectExpr(
            graph, "upstream", "downstream AS via"
        )
        extended_paths = (
            many_to_many_join(
                frontier, paths.withColumnRenamed("upstream", "via"), [graph, "via"]
            )
            .filter("upstream != downstream")
            .selectExpr(graph, "upstream", "downstream", f"hops + {max_hops} AS hops")
        )
        max_hops *= 2
        by_pair = paths.union(extended_paths).groupBy(graph, "upstream", "downstream")
        shortest_paths = by_pair.agg(F.min("hops").alias("hops"))
        paths, frontier_size = materialize_and_count(
            shortest_paths, f"hops = {max_hops}", as_table=True
        )
    return paths


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours under a seeded random ordering.

    Seed 0 uses the natural node order, so edges that point to a minimum collapse in one iteration.
    """
    rank_template = f"xxhash64({seed}, {{}})" if seed else "0"
    a, b = (
        f"struct({rank_template.format(endpoint)} AS draw, {endpoint} AS node)"
        for endpoint in ("a", "b")
    )
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({a}, {b}) AS lower_end"
    )
    return endpoints.groupBy("node").agg(F.min("lower_end")["node"].alias("group"))
