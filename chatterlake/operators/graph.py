"""Graph algorithms implemented as iterative joins.

Each iteration replaces the previous checkpoint in shared storage, which truncates the lineage.
"""

import math
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_from,
)

POINTER_JUMPS_PER_ITERATION = 3
STEPS_PER_ITERATION = 12


def find_forest_roots(parents: DataFrame) -> DataFrame:
    """Return each ``node``'s ``root`` and ``depth`` in a forest of ``(node, parent)`` rows. A root is its own parent.

    Uses pointer jumping: each iteration follows the previous iteration's pointers, so the distance covered grows
    geometrically and a million-node chain takes ten iterations. Nodes that have reached their root skip the joins.
    """
    checkpointer = IterationCheckpointer()
    state = checkpointer.materialize(
        parents.selectExpr(
            "node",
            "parent AS root",
            "bigint(node <> parent) AS depth",
            "node = parent AS settled",
        )
    )
    while not (active := state.filter("NOT settled")).isEmpty():
        pointers = state.toDF("root", "next_root", "distance", "next_settled")
        for _ in range(POINTER_JUMPS_PER_ITERATION):
            active = active.join(pointers, "root").selectExpr(
                "node",
                "next_root AS root",
                "depth + distance AS depth",
                "next_settled AS settled",
            )
        state = checkpointer.materialize(
            state.filter("settled").unionByName(active).hint("rebalance")
        )
    return state.drop("settled")


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``, identified by the component's smallest node.

    ``edges`` is undirected, with endpoints ``a`` and ``b``; an isolated node needs a self-loop. Each iteration hooks
    every node to its smallest neighbour and contracts the resulting trees, which at least halves the graph every
    two iterations. Neighbours are only ever aggregated, so high-degree nodes are not a bottleneck.
    """
    levels, checkpointer = [], IterationCheckpointer()
    while not levels or not edges.isEmpty():
        endpoints = edges.selectExpr(
            "explode(array(a, b)) AS node", "least(a, b) AS smaller"
        )
        roots = find_forest_roots(
            endpoints.groupBy("node").agg(F.expr("min(smaller) AS parent"))
        ).drop("depth")
        levels.append(roots)
        contracted = edges.join(roots.toDF("a", "root_a"), "a").join(
            roots.toDF("b", "root_b"), "b"
        )
        root_edges = contracted.selectExpr(
            "least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b"
        )
        edges = checkpointer.materialize(root_edges.filter("a <> b").distinct())

    labels = levels.pop()
    for level_roots in reversed(levels):
        joined = level_roots.join(labels.toDF("root", "merged"), "root", "left")
        labels = joined.selectExpr("node", "coalesce(merged, root) AS root")
    return labels.toDF("node", "component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the output of :func:`label_components` with the ``size`` of each node's component."""
    labels = materialize_from(lambda: label_components(edges))
    sizes = labels.groupBy("component").agg(F.expr("count(*) AS size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each ``node``'s PageRank ``rank`` from one ``(source, target, weight)`` row per directed pair.

    The random walk restarts at a uniformly chosen node with probability ``1 - damping``, and always restarts from a
    dangling node. Because restarts are uniform, the ranks are proportional to the solution of
    ``x = restart + damping * P'x`` for any constant ``restart``. Steps therefore need no global sum, and one
    iteration can chain many of them. Iteration stops when the L1 error of the ranks is within ``tolerance``.
    """
    transitions = materialize(_build_transitions(edges, damping))
    ranks = start_ranks = transitions.filter("passes IS NOT NULL").selectExpr(
        "source", "passes", "1D AS rank", "0D AS previous"
    )
    worst_case_decay = damping**STEPS_PER_ITERATION
    prev_delta = math.inf
    restart = 1 - damping
    # Extrapolation needs the ranks from both before and after an iteration, so keep the last two checkpoints.
    checkpointers = cycle([IterationCheckpointer(), IterationCheckpointer()])
    while True:
        num_nodes, total_rank, propagated_rank, delta = ranks.selectExpr(
            "count(*)", "sum(rank)", "sum(rank * passes)", "sum(abs(rank - previous))"
        ).first()
        if (
            not num_nodes
            or 2 * delta * damping / (1 - damping) <= tolerance * total_rank
        ):
            return ranks.selectExpr(
                "source AS node", f"rank / {total_rank or 1.0!r}D AS rank"
            )
        if delta > 0.8 * worst_case_decay * prev_delta:
            ranks = next(checkpointers).materialize(
                _extrapolate(start_ranks, ranks, worst_case_decay)
            )
        else:
            # Redistributing exactly the mass lost in a step keeps the total rank constant, which converges fastest.
            restart = (total_rank - propagated_rank) / num_nodes
        start_ranks, prev_delta = ranks, delta
        ranks = next(checkpointers).materialize(
            _propagate_ranks(start_ranks, transitions, restart)
        )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the ``share`` of the source node's rank that is propagated along each edge.

    Every node also gets a zero-share self-loop, so nodes without incoming edges stay in the result. ``passes``, the
    node's total outgoing share, is set only on that self-loop.
    """
    nodes = edges.selectExpr("stack(2, source, weight, target, 0L) AS (source, weight)")
    nodes = nodes.groupBy("source").agg(F.expr("sum(weight) AS outgoing"))
    shares = edges.join(nodes, "source").selectExpr(
        "source", "target", f"{damping}D * weight / outgoing AS share", "NULL AS passes"
    )
    self_loops = nodes.selectExpr(
        "source",
        "source AS target",
        "0D AS share",
        f"IF(outgoing > 0, {damping}D, 0D) AS passes",
    )
    return shares.unionByName(self_loops)


def _propagate_ranks(
    ranks: DataFrame, transitions: DataFrame, restart: float
) -> DataFrame:
    """Run one iteration of rank updates. ``previous`` holds each rank from before the final step."""
    target = F.expr("target AS source")
    agg_exprs = [
        F.expr(f"{restart!r}D + sum(rank * share) AS rank"),
        F.expr("max(passes) AS passes"),
        F.expr("max(IF(passes IS NULL, NULL, rank)) AS previous"),
    ]
    for _ in range(STEPS_PER_ITERATION):
        ranks = (
            ranks.select("source", "rank")
            .join(transitions, "source")
            .groupBy(target)
            .agg(*agg_exprs)
        )
    return ranks


def _extrapolate(
    start_ranks: DataFrame, end_ranks: DataFrame, decay: float
) -> DataFrame:
    """Remove the error term that shrinks by a factor of exactly ``decay`` per iteration, as it does in closed cycles.

    This is power extrapolation (Haveliwala, Kamvar, Klein, Manning and Golub, 2003).
    """
    joined = end_ranks.join(
        start_ranks.selectExpr("source", "rank AS earlier"), "source"
    )
    return joined.selectExpr(
        "source", f"(rank - {decay!r}D * earlier) / {1 - decay!r}D AS rank"
    )
