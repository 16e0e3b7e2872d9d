"""Low-dimensional node embeddings that capture neighbourhood similarity."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.algorithms.network import (
    to_bidirectional_arcs,
    bounded_passes,
    build_network,
    make_message_aggregator,
    sending,
    filter_positive_edges,
)
from marketgraph.functions.hashing import noise
from marketgraph.sources.scratch import ScratchSpace


def embed_nodes(
    edges: DataFrame, dimensions: int = 32, steps: int = 6, seed: int = 0
) -> DataFrame:
    """Compute a unit-length ``embedding`` per ``node_id``; dot products give cosine similarity.

    Uses FastRP (Chen et al., 2019): random vectors are repeatedly averaged over neighbours, which
    projects each node's random-walk distribution without materialising it. Walks alternate between
    users and products, so the last two steps are summed to embed both in the same space. There is
    no centralised model, and only one step's messages are on disk at a time.
    """
    scratch = ScratchSpace(edges.sparkSession, "embeddings")
    network = build_network(filter_positive_edges(edges), scratch)
    axes = [f"axis_{index}" for index in range(dimensions)]
    random_columns = {
        axis: noise(f"{seed}/{axis}", "node_id").cast("float") for axis in axes
    }
    ids = network.nodes.select("node", "node_id")
    arcs = to_bidirectional_arcs(
        network.links.withColumn("weight", F.log1p("weight")), "weight"
    )
    aggregate_messages = make_message_aggregator(network.nodes)
    average = partial(_normalised_weighted_sum, axes=axes)
    with bounded_passes(network.nodes), sending(arcs, network.nodes) as send:
        previous = ids.withColumns(random_columns).drop("node_id")
        # Initial vectors are derived from the node ID, so the first step only needs to send IDs.
        vectors = scratch.save(
            aggregate_messages(
                send(ids), lambda df: average(df.withColumns(random_columns))
            )
        )
        for _ in range(steps - 1):
            scratch.discard(previous)
            previous, vectors = vectors, scratch.save(
                aggregate_messages(send(vectors), average)
            )
        last_two_steps = previous.union(vectors).repartition("node")
        embeddings = average(last_two_steps.withColumn("weight", F.lit(1.0)))
        return scratch.finish(
            network.nodes.join(embeddings, "node").select(
                "node_id", F.array(*axes).alias("embedding")
            )
        )


def _normalised_weighted_sum(vectors: DataFrame, axes: list[str]) -> DataFrame:
    """Return the L2-normalised weighted sum of each node's vectors."""
    squared_norm = " + ".join(f"{axis} * {axis}" for axis in axes)
    return (
        vectors.groupBy("node")
        .agg(*(F.expr(f"sum({axis} * weight) AS {axis}") for axis in axes))
        .withColumn("length", F.expr(f"greatest(sqrt({squared_norm}), 1e-300)"))
        .selectExpr("node", *(f"float({axis} / length) AS {axis}" for axis in axes))
    )
