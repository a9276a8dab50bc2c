"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the minimum of itself and its neighbours, until no edges remain. Iterations
alternate between two orderings. Ordering by id collapses a star or clique at once. Random ordering removes a
constant fraction of the nodes even from a long chain, so the number of iterations is logarithmic in the
graph's size rather than proportional to its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.skew import MAX_BROADCAST_ROWS, lookup_join
from strata.session import checkpoint_and_count, materialize


def _choose_parents(edges: DataFrame, iteration: int) -> DataFrame:
    def build_sort_key(node_col: str) -> str:
        return f"struct({f'xxhash64({iteration}, {node_col})' if iteration % 2 else 0} AS hash, {node_col} AS node)"

    return (
        edges.selectExpr(
            "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
        )
        .groupBy("node")
        .agg(
            F.expr(
                f"min(least({build_sort_key('node')}, {build_sort_key('other')})).node AS parent"
            )
        )
    )


def _replace_with_parents(
    df: DataFrame, column: str, parents: DataFrame, num_nodes: int
) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one. `num_nodes` is the row count of `parents`."""
    lookup = parents.selectExpr(f"node AS {column}", "parent AS _next")
    if num_nodes <= MAX_BROADCAST_ROWS:
        joined = df.join(F.broadcast(lookup), column, "left")
    else:
        joined = lookup_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_next", column)).drop("_next")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    # A checkpoint would retain the planner's size estimate, whose digit count triples with every iteration.
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` linked to another by an edge (`a`, `b`), with its component's `smallest` node and `size`."""
    edges, levels = _simplify_edges(edges), []
    while not (levels and edges.isEmpty()):
        levels.append(checkpoint_and_count(_choose_parents(edges, len(levels))))
        edges = _simplify_edges(
            _replace_with_parents(
                _replace_with_parents(edges, "a", *levels[-1]), "b", *levels[-1]
            )
        )

    roots, num_nodes = levels.pop()
    for parents, _ in reversed(levels):
        roots, num_nodes = checkpoint_and_count(
            _replace_with_parents(parents, "parent", roots, num_nodes)
        )
    components = roots.groupBy("parent").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return lookup_join(roots, components, ["parent"]).drop("parent")
