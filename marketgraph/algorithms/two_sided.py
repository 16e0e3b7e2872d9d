"""Algorithms that run alternating updates on the bipartite user-product graph.

Both take distinct ``user_id, product_id`` pairs. An ID that appears as both a user and a product
is treated as two separate nodes.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.algorithms.network import SendFn, assign_node_indices, relabel, sending
from marketgraph.operators.skew import lookup_join
from marketgraph.operators.view import filter_nodes_by_type
from marketgraph.schemas import NODE_KEY, PRODUCT, USER
from marketgraph.sources.scratch import ScratchSpace

# Iterations between checkpoints, which truncate lineage and normalise scores.
CHECKPOINT_INTERVAL = 3


class _BipartiteGraph(NamedTuple):
    nodes: DataFrame
    to_products: SendFn
    to_users: SendFn


def compute_hits(pairs: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute Kleinberg's HITS scores, with users as hubs and products as authorities.

    Each side's scores sum to 1. The update is linear, so normalisation is deferred to checkpoints.
    """
    scratch = ScratchSpace(pairs.sparkSession, "hits")

    def sum_scores(messages: DataFrame) -> DataFrame:
        return messages.groupBy("node").agg(F.sum("score").alias("score"))

    def checkpoint_and_normalise(scores: DataFrame) -> DataFrame:
        saved_scores, metrics = scratch.save_measuring(scores, total=F.sum("score"))
        return saved_scores.withColumn(
            "score", F.col("score") / (metrics["total"] or 1.0)
        )

    with _open_bipartite_graph(pairs, scratch) as graph:
        users = filter_nodes_by_type(graph.nodes, USER).select(
            "node", F.lit(1.0).alias("score")
        )
        scores = _run_alternating_updates(
            users,
            graph.to_products,
            graph.to_users,
            sum_scores,
            checkpoint_and_normalise,
            iterations,
        )
    return scratch.finish(graph.nodes.join(scores, "node").select(*NODE_KEY, "score"))


def propagate_labels(pairs: DataFrame, iterations: int = 5) -> DataFrame:
    """Run label propagation seeded with product IDs, breaking ties by the smallest label.

    Alternating sides avoids the oscillation that synchronous updates cause on bipartite graphs.
    """
    scratch = ScratchSpace(pairs.sparkSession, "label-propagation")

    def select_most_frequent_label(messages: DataFrame) -> DataFrame:
        label_counts = messages.groupBy("node", "label").count()
        most_frequent = F.min(F.struct(-F.col("count"), "label"))
        return label_counts.groupBy("node").agg(most_frequent["label"].alias("label"))

    with _open_bipartite_graph(pairs, scratch, "node_id") as graph:
        products = filter_nodes_by_type(graph.nodes, PRODUCT).select(
            "node", F.col("node").alias("label")
        )
        labels = _run_alternating_updates(
            products,
            graph.to_users,
            graph.to_products,
            select_most_frequent_label,
            scratch.save,
            iterations,
        )
    names = graph.nodes.select(
        F.col("node").alias("label"), F.col("node_id").alias("community")
    )
    sizes = labels.groupBy("label").agg(F.count("*").alias("community_size"))
    members = lookup_join(
        graph.nodes.join(labels, "node"), sizes.join(names, "label"), ["label"]
    )
    return scratch.finish(members.select(*NODE_KEY, "community", "community_size"))


def _run_alternating_updates(
    state: DataFrame,
    send_forward: SendFn,
    send_backward: SendFn,
    aggregate: Callable[[DataFrame], DataFrame],
    checkpoint: Callable[[DataFrame], DataFrame],
    iterations: int,
) -> DataFrame:
    """Update each side in turn ``iterations`` times and return the final state of both sides."""
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    for iteration in range(1, iterations):
        state = aggregate(send_backward(aggregate(send_forward(state))))
        if iteration % CHECKPOINT_INTERVAL == 0:
            state = checkpoint(state)
    opposite_state = checkpoint(aggregate(send_forward(state)))
    return opposite_state.unionByName(
        checkpoint(aggregate(send_backward(opposite_state)))
    )


@contextmanager
def _open_bipartite_graph(
    pairs: DataFrame, scratch: ScratchSpace, *order: str
) -> Iterator[_BipartiteGraph]:
    arcs = scratch.save(pairs.select("user_id", "product_id").toDF("src", "dst"))
    endpoints = F.stack(F.lit(2), "src", F.lit(USER), "dst", F.lit(PRODUCT)).alias(
        *NODE_KEY
    )
    degrees = (
        arcs.select(endpoints).groupBy(*NODE_KEY).agg(F.count("*").alias("degree"))
    )
    nodes = scratch.save(assign_node_indices(degrees, *order))
    users = filter_nodes_by_type(nodes, USER)
    products = filter_nodes_by_type(nodes, PRODUCT)
    for endpoint, side_nodes in (("src", users), ("dst", products)):
        arcs = relabel(arcs, side_nodes.select("node_id", "node"), endpoint)
    forward_arcs = scratch.save(arcs)
    backward_arcs = forward_arcs.toDF("dst", "src")
    with sending(forward_arcs, users) as to_products, sending(
        backward_arcs, products
    ) as to_users:
        yield _BipartiteGraph(nodes, to_products, to_users)
