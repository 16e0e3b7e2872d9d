"""PageRank and personalised PageRank on the weighted, undirected graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgraph.algorithms.network import (
    Network,
    to_bidirectional_arcs,
    build_network,
    sending,
    filter_positive_edges,
)
from marketgraph.operators.skew import lookup_join
from marketgraph.sources.scratch import ScratchSpace

DAMPING = 0.85
ITERATIONS = 20
# Iterations between checkpoints. Truncating lineage bounds planning time and failure recovery cost.
CHECKPOINT_INTERVAL = 5


def compute_pagerank(
    edges: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node_id``. Scores sum to 1."""
    scratch = ScratchSpace(edges.sparkSession, "pagerank")
    network = build_network(filter_positive_edges(edges), scratch)
    restart_prob = F.lit(1 / max(network.size, 1))
    return _run_power_iteration(
        network,
        _transition_probabilities(network),
        restart_prob,
        iterations,
        damping,
        scratch,
    )


def compute_personalised_pagerank(
    edges: DataFrame,
    source_id: str | None,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute PageRank with all restarts at ``source_id``, returning only the nodes reached.

    The result is empty if the source node is not in the graph.
    """
    scratch = ScratchSpace(edges.sparkSession, "pagerank")
    network = build_network(filter_positive_edges(edges), scratch)
    source_df = network.nodes.filter(F.col("node_id") == source_id)
    source_row = source_df.first()
    restart_prob = (
        F.col("node").eqNullSafe(source_row.node if source_row else None).cast("double")
    )
    # A zero-probability self-loop ensures the source node receives a message in every iteration.
    self_loop = source_df.select("node", "node", F.lit(0.0))
    return _run_power_iteration(
        network,
        _transition_probabilities(network).union(self_loop),
        restart_prob,
        iterations,
        damping,
        scratch,
    )


def _transition_probabilities(network: Network) -> DataFrame:
    strengths = network.nodes.select(F.col("node").alias("src"), "strength")
    return lookup_join(
        to_bidirectional_arcs(network.links, "weight"), strengths, ["src"]
    ).select("src", "dst", (F.col("weight") / F.col("strength")).alias("chance"))


def _run_power_iteration(
    network: Network,
    transitions: DataFrame,
    restart_prob: Column,
    iterations: int,
    damping: float,
    scratch: ScratchSpace,
) -> DataFrame:
    scores = network.nodes.select("node", restart_prob.alias("score")).filter(
        F.col("score") > 0
    )
    next_score = (1 - damping) * restart_prob + damping * F.sum(
        F.col("score") * F.col("chance")
    )
    with sending(transitions, network.nodes) as send:
        for iteration in range(iterations):
            if iteration and iteration % CHECKPOINT_INTERVAL == 0:
                scores = scratch.save(scores)
            scores = send(scores).groupBy("node").agg(next_score.alias("score"))
        return scratch.finish(
            scores.join(network.nodes, "node").select("node_id", "score")
        )
