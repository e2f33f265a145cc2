"""Graph algorithms implemented as iterative joins over an edge table with `source` and `target`.

The graph stays distributed. Each pass collects only a few scalars and checkpoints its state to
shared storage, so query plans stay short and a lost executor costs at most one pass. Edges of
high-degree nodes are spread across many tasks to avoid skew.
"""

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, element_at, expr

from aeromart.operators.skew import lookup, make_salted_joiner
from aeromart.sources.scratch import checkpoint_rows, materialize

STEPS_PER_PASS = 4
HISTORY_STEPS = 3 * STEPS_PER_PASS


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`. Isolated nodes need self-loops.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the smallest hash. Reseeding the hash on each pass contracts even a long chain
    in a logarithmic number of passes.
    """
    symmetric = "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    edges = materialize(edges.selectExpr(symmetric).distinct())
    members = edges.selectExpr("source AS node", "source AS leader").distinct()
    for seed in itertools.count():
        if edges.isEmpty():
            break
        hashes = (
            f"struct(xxhash64({seed}, {col}) AS lot, {col} AS node)"
            for col in edges.columns
        )
        leader = expr(f"min(least({', '.join(hashes)})).node AS leader")
        leaders = materialize(edges.groupBy("source").agg(leader))
        members = _relabel_nodes(members, "leader", leaders, spread_by="node")
        edges = _relabel_nodes(edges, "source", leaders, spread_by="target")
        edges = _relabel_nodes(edges, "target", leaders, spread_by="source")
        edges = materialize(edges.filter("source != target").distinct())
    members = materialize(members)
    labels = members.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup(members, labels, ["leader"], spread_by="node").select(
        "node", "component"
    )


def hop_counts(edges: DataFrame, start: object) -> DataFrame:
    """Return the minimum directed `hops` from `start` to each `node`, or null if unreachable."""
    nodes = _nodes(edges)
    self_loops = nodes.selectExpr("node", "node AS target", "0L AS cost")
    links = materialize(
        edges.selectExpr("source AS node", "target", "1L AS cost").union(self_loops)
    )
    join_links = make_salted_joiner(links, ["node"], spread_by="target")
    visited = nodes.filter(F.col("node") == start).selectExpr("node", "0L AS hops")
    for depth in itertools.count(STEPS_PER_PASS, STEPS_PER_PASS):
        for _ in range(STEPS_PER_PASS):
            by_target = join_links(visited).groupBy(F.col("target").alias("node"))
            visited = by_target.agg(expr("min(hops + cost) AS hops"))
        visited = checkpoint_rows(visited)
        if visited.filter(F.col("hops") == depth).isEmpty():
            return nodes.join(visited, "node", "left")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank `rank` of each `node`, given distinct edges with a positive `weight`.

    Dangling nodes distribute their rank uniformly, as teleportation does, so it is enough to solve
    x = (1 - damping) + damping * inflow(x) and normalize x to sum to 1. Each node records its rank
    history in `trail` over a cycle of iterations, which is extrapolated to seed the next cycle.
    The algorithm converges when an iteration changes x by at most `tolerance` times its sum.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = lookup(edges, out_weights, ["source"], spread_by="target").selectExpr(
        "source AS node", "target", f"{damping}D * weight / outflow AS share"
    )
    # Zero-weight self-loops preserve each node and its rank history through the join.
    nodes = _nodes(edges)
    links = materialize(transitions.union(nodes.selectExpr("node", "node", "0D")))
    join_links = make_salted_joiner(links, ["node"], spread_by="target")
    next_rank = f"1 - {damping}D + sum(share * element_at(trail, -1))"
    next_history = expr(
        f"array_append(max(if(share = 0, trail, NULL)), {next_rank}) AS trail"
    )
    target_node = F.col("target").alias("node")

    ranks = nodes.selectExpr("node", "1D AS rank")
    min_delta = float("inf")
    while True:
        history = ranks.selectExpr("node", "array(rank) AS trail")
        for iteration in range(1, HISTORY_STEPS + 1):
            history = join_links(history).groupBy(target_node).agg(next_history)
            if iteration % STEPS_PER_PASS == 0:
                history = checkpoint_rows(history)
        rank_sum, delta, gram = _rank_history_stats(history)
        if delta <= tolerance * rank_sum:
            return history.select(
                "node", (element_at("trail", -1) / rank_sum).alias("rank")
            )
        # Extrapolate only while convergence meets the rate guaranteed by plain power iteration.
        should_extrapolate = delta <= min_delta * damping**HISTORY_STEPS
        min_delta = min(delta, min_delta)
        restart_sql = (
            _extrapolation_sql(gram) if should_extrapolate else "element_at(trail, -1)"
        )
        ranks = history.selectExpr("node", f"{restart_sql} AS rank")


def _rank_history_stats(history: DataFrame) -> tuple[float, float, np.ndarray]:
    """Return the latest rank sum, the last delta's L1 norm, and the Gram matrix of all deltas."""
    size = HISTORY_STEPS
    deltas = f"zip_with(slice(trail, 2, {size}), slice(trail, 1, {size}), (new, old) -> new - old)"
    last_values = "array(element_at(trail, -1), abs(element_at(steps, -1)))"
    products = (
        "flatten(transform(steps, first -> transform(steps, second -> first * second)))"
    )
    terms = history.selectExpr("trail", f"{deltas} AS steps").selectExpr(
        f"posexplode(concat({last_values}, {products})) AS (term, value)"
    )
    sums = np.zeros(2 + size * size)
    for term, value in terms.groupBy("term").sum("value").collect():
        sums[term] = value
    return float(sums[0]), float(sums[1]), sums[2:].reshape(size, size)


def _extrapolation_sql(gram: np.ndarray) -> str:
    """Build reduced rank extrapolation SQL: the residual-minimizing weighted mean of `trail`.

    Restarting from this estimate takes about a third of the iterations of plain power iteration.
    """
    size = len(gram)
    weights = np.linalg.solve(gram / gram.trace() + 1e-14 * np.eye(size), np.ones(size))
    weights /= weights.sum()
    return " + ".join(
        f"{weight:.17e}D * trail[{index}]" for index, weight in enumerate(weights, 1)
    )


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(source, target)) AS node").distinct()


def _relabel_nodes(
    df: DataFrame, column: str, leaders: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in `column` with its leader, leaving unmatched nodes unchanged."""
    joined = lookup(df, leaders.toDF(column, "_to"), [column], spread_by=spread_by)
    return joined.withColumn(column, coalesce("_to", column)).drop("_to")
