"""Graph algorithms built from joins and aggregations, without collecting any node's adjacency list.

Iterations checkpoint their state to scratch storage, so losing an executor recomputes one step, not the whole run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, isnull, lit

from starwharf.operators.joins import lookup_join, union_all
from starwharf.sources.scratch import last_use_of, materialize, materialize_and_measure

_ITERATIONS_PER_WRITE = 5


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, component) for edges (a, b). A component's ID is its smallest node, which has no row itself.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so a chain of n nodes converges in about
    log n iterations.
    """
    edges = input_edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges, changed = materialize_and_measure(edges, count("*") > 0)
    while changed:
        with last_use_of(edges):
            edges, changed = materialize_and_measure(
                _small_star(_large_star(edges)), bool_or("moved")
            )
    return edges.selectExpr("high AS node", "low AS component")


def _min_neighbour(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return lookup_join(edges, _min_neighbour(edges, "low"), ["low"]).selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    return (
        lookup_join(edges, _min_neighbour(edges, "high"), ["high"])
        .selectExpr(
            "IF(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low <> lowest AS moved",
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )


def hierarchy_bridge(edges: DataFrame) -> DataFrame:
    """Return the transitive closure of edges (child, parent) as (child, parent, distance), excluding self-pairs.

    `distance` is the shortest path length. Cycles and multiple parents are supported. Each iteration joins the
    longest known paths to all known paths, doubling the distance covered.
    """
    paths = edges.filter("child <> parent").distinct().withColumn("distance", lit(1))
    paths, max_distance = materialize_and_measure(paths, F.max("distance"))
    hop_limit = 1
    while max_distance == hop_limit:
        prefixes = paths.filter(col("distance") == hop_limit).selectExpr(
            "child", "parent AS via"
        )
        suffixes = paths.selectExpr(
            "child AS via", "parent", f"distance + {hop_limit} AS distance"
        )
        extended = prefixes.join(suffixes, "via").filter("child <> parent").drop("via")
        shortest = (
            paths.unionByName(extended)
            .groupBy("child", "parent")
            .agg(F.min("distance").alias("distance"))
        )
        with last_use_of(paths):
            paths, max_distance = materialize_and_measure(shortest, F.max("distance"))
        hop_limit *= 2
    return paths


def roll_up(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Sum the measures over each node and its descendants, and add the maximum descendant `depth`.

    `nodes` has one (node, measures) row per node and `edges` is (child, parent). Each descendant counts once, at
    its shortest distance. Pure subtrees are aggregated with one row per node, regardless of depth. The transitive
    closure is only built for non-tree (`tangled`) nodes: those on a cycle or above a node with multiple parents.
    """
    measures = [name for name in nodes.columns if name != "node"]
    agg_exprs = [
        *(F.sum(name).alias(name) for name in measures),
        F.max("depth").alias("depth"),
    ]
    valid_edges = (
        edges.filter("child <> parent")
        .join(nodes.selectExpr("node AS parent"), "parent", "left_semi")
        .distinct()
    )
    multi_parent_flags = valid_edges.groupBy("child").agg(
        (count("*") > 1).alias("is_shared")
    )
    edges = materialize(
        lookup_join(valid_edges, multi_parent_flags, ["child"], "inner")
    )
    subtrees = _aggregate_subtrees(nodes, edges, measures)

    non_tree_flags = subtrees.selectExpr("node AS parent", "tangled AS into_tangle")
    in_edges = (
        lookup_join(edges, non_tree_flags, ["parent"])
        .filter("into_tangle")
        .join(subtrees, expr("child = node"))
    )
    branches = in_edges.filter("NOT (tangled OR is_shared)").selectExpr(
        "parent AS node", *measures, "depth + 1 AS depth"
    )
    non_tree_nodes = nodes.join(
        subtrees.filter("tangled"), "node", "left_semi"
    ).withColumn("depth", lit(0))
    tree_totals = subtrees.filter("NOT tangled").select(non_tree_nodes.columns)
    subtotals = materialize(
        union_all([non_tree_nodes, branches, tree_totals])
        .groupBy("node")
        .agg(*agg_exprs)
    )
    paths = hierarchy_bridge(
        in_edges.filter("tangled OR is_shared").select("child", "parent")
    )
    descendants = paths.join(subtotals, expr("child = node"))
    contributions = descendants.selectExpr(
        "parent AS node", *measures, "depth + distance AS depth"
    )
    return subtotals.unionByName(contributions).groupBy("node").agg(*agg_exprs)


def _aggregate_subtrees(
    nodes: DataFrame, edges: DataFrame, measures: list[str]
) -> DataFrame:
    """Return (node, measures, depth, tangled), with sums over the whole subtree unless `tangled` is set.

    Uses pointer jumping: each node aggregates descendants less than `stride` hops away and sends the result to
    its ancestor at that distance, doubling the stride. Once the number of receivers stops changing, the
    remaining receivers are on cycles.
    """
    parent_pointers = edges.filter("NOT is_shared").selectExpr(
        "child AS node", "parent AS above"
    )
    co_parents = (
        edges.filter("is_shared")
        .selectExpr("parent AS node", "true AS tangled")
        .distinct()
    )
    state = (
        nodes.join(parent_pointers, "node", "left")
        .join(co_parents, "node", "left")
        .fillna({"tangled": False})
    )
    state = materialize(state.withColumn("depth", lit(0)))
    stride = 1
    receiver_count = None
    previous_count = -1
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    max_exprs = [F.max(name).alias(name) for name in ("depth", "tangled", "receives")]
    while receiver_count not in (0, previous_count):
        current = state.selectExpr(
            "node", *measures, "depth", "tangled", "false AS receives"
        )
        messages = state.filter("above IS NOT NULL").selectExpr(
            "above", *measures, f"depth + {stride}", "tangled", "true"
        )
        next_pointers = lookup_join(
            state.select("node", "above"),
            state.selectExpr("node AS above", "above AS next"),
            ["above"],
        )
        aggregated = current.union(messages).groupBy("node").agg(*sum_exprs, *max_exprs)
        next_state = aggregated.join(
            next_pointers.selectExpr("node", "next AS above"), "node"
        )
        previous_count = receiver_count
        stride = 2 * stride
        with last_use_of(state):
            state, receiver_count = materialize_and_measure(
                next_state, count_if("receives")
            )
    return state.selectExpr(
        "node", *measures, "depth", "tangled OR receives AS tangled"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank as (node, neighbours, score).

    Each node and each undirected edge (a, b, weight) must appear once. Nodes distribute their score in proportion
    to edge weight, and isolated nodes distribute theirs evenly over all nodes. Isolated nodes all have the same
    score, so it is tracked as a scalar and needs no pass over the data.
    """
    directed_edges = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, target)", "weight")
    )
    degrees = directed_edges.groupBy("node").agg(
        count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )
    nodes, node_count, isolated_count = materialize_and_measure(
        nodes.join(degrees, "node", "left"), count("*"), count_if(isnull("neighbours"))
    )
    uniform_score = isolated_score = 1 / max(node_count, 1)
    scores = checkpoint = nodes.select(
        "node", "strength", lit(uniform_score).alias("score")
    )
    for iteration in range(1, iterations + 1):
        isolated_score = uniform_score * (
            1 - damping + damping * isolated_count * isolated_score
        )
        incoming_score = expr("sum(score * weight / strength)")
        scores = (
            lookup_join(directed_edges, scores, ["node"], "inner")
            .groupBy(col("target").alias("node"))
            .agg(
                F.sum("weight").alias("strength"),
                (isolated_score + damping * incoming_score).alias("score"),
            )
        )
        if iteration % _ITERATIONS_PER_WRITE == 0:
            with last_use_of(checkpoint):
                scores = checkpoint = materialize(scores)
    ranked = nodes.select("node", "neighbours").join(
        scores.drop("strength"), "node", "left"
    )
    return ranked.fillna({"neighbours": 0, "score": isolated_score})
