"""Graph utilities for iterative algorithms: indexed nodes and arcs that are shuffled only once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgraph.operators.graph import explode_endpoints
from marketgraph.operators.skew import (
    MIN_SHARD_ROWS,
    Salting,
    lookup_join,
    get_shuffle_partitions,
)
from marketgraph.session import limit_partition_size, settings
from marketgraph.sources.scratch import ScratchSpace

# Joins node state, keyed by ``node``, to each node's outgoing arcs.
SendFn = Callable[[DataFrame], DataFrame]
# Shuffles messages by ``node`` and applies an aggregation whose grouping keys include it.
AggregateFn = Callable[[DataFrame, Callable[[DataFrame], DataFrame]], DataFrame]

_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class Network(NamedTuple):
    """An undirected graph keyed by integer indices, which are much cheaper to join than string IDs.

    ``nodes`` has columns ``node, node_id, degree, strength``. ``links`` has columns
    ``src, dst, weight``, with one row per pair of neighbours.
    """

    nodes: DataFrame
    links: DataFrame
    size: int


def filter_valid_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and edges with a null endpoint."""
    return edges.filter(F.col("src") != F.col("dst"))


def filter_positive_edges(edges: DataFrame) -> DataFrame:
    """Keep valid edges with a positive weight, as required for weighted random walks."""
    return filter_valid_edges(edges).filter(F.col("weight") > 0)


def to_undirected_links(edges: DataFrame) -> DataFrame:
    """Merge valid edges into one undirected link per node pair, summing their weights."""
    return (
        filter_valid_edges(edges)
        .groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    )


def to_bidirectional_arcs(links: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand each link into two arcs, one in each direction."""
    return links.select(
        F.stack(F.lit(2), "src", "dst", "dst", "src").alias("src", "dst"),
        *extra_columns
    )


def assign_node_indices(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add a unique ``node`` index that increases with ``order``. Save the result before use."""
    sorted_df = df.orderBy(*order) if order else df
    return sorted_df.withColumn("node", F.monotonically_increasing_id())


def relabel(links: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the values in ``columns`` using a two-column mapping from old to new labels."""
    for column in columns:
        joined = lookup_join(links, mapping.toDF(column, "_label"), [column])
        links = joined.withColumn(column, F.col("_label")).drop("_label")
    return links


def build_network(
    edges: DataFrame, scratch: ScratchSpace, *order: Column | str
) -> Network:
    """Build an undirected graph without edge types or self-loops, indexing nodes by ``order``."""
    links = scratch.save(to_undirected_links(edges))
    endpoints = explode_endpoints(links, "weight").groupBy("node_id")
    nodes, node_count = scratch.save_counting(
        assign_node_indices(
            endpoints.agg(
                F.count("*").alias("degree"), F.sum("weight").alias("strength")
            ),
            *order
        )
    )
    return Network(
        nodes, relabel(links, nodes.select("node_id", "node"), "src", "dst"), node_count
    )


@contextmanager
def sending(arcs: DataFrame, senders: DataFrame) -> Iterator[SendFn]:
    """Cache the arcs partitioned by ``src`` and yield a function that sends messages along them.

    Each send shuffles only the node state. ``senders`` provides the ``degree`` of each ``node``.
    To limit skew, a hub's arcs are salted into shards and its state is replicated to each shard.
    Lost partitions are recomputed from the saved tables.
    """
    loads = senders.select(F.col("node").alias("src"), F.col("degree").alias("load"))
    salting = Salting.from_loads(loads, "src")
    cached_arcs = (
        salting.scatter(arcs)
        .repartition(get_shuffle_partitions(arcs), *salting.keys)
        .sortWithinPartitions(*salting.keys)
        .persist()
    )

    def send(state: DataFrame) -> DataFrame:
        replicated_state = salting.copy(state.withColumnRenamed("node", "src"))
        return cached_arcs.join(replicated_state, salting.keys).withColumnRenamed(
            "dst", "node"
        )

    try:
        # Spark only knows the partitioning of a cached table once it has been materialised.
        cached_arcs.count()
        yield send
    finally:
        cached_arcs.unpersist()


def count_arcs(nodes: DataFrame) -> int:
    """Count the arcs by summing ``degree`` over all nodes."""
    return nodes.agg(F.sum("degree")).first()[0] or 0


@contextmanager
def bounded_passes(nodes: DataFrame) -> Iterator[None]:
    """Size partitions by total ``degree`` and delete shuffle files once each iteration is saved.

    Otherwise Spark keeps every iteration's shuffle files until the driver runs garbage collection.
    """
    spark = nodes.sparkSession
    with limit_partition_size(spark, count_arcs(nodes)), settings(
        spark, _RELEASE_SHUFFLES
    ):
        yield


def make_message_aggregator(receivers: DataFrame) -> AggregateFn:
    """Return a function that aggregates messages after a single shuffle by ``node``.

    ``receivers`` provides the ``degree`` of each node. Most nodes receive too few messages per task
    to benefit from map-side aggregation. It is used only for hubs, which receive more than half of
    one core's share of the messages and would otherwise cause straggler tasks.
    """
    parallelism = receivers.sparkSession.sparkContext.defaultParallelism
    hub_threshold = max(count_arcs(receivers) / (2 * parallelism), MIN_SHARD_ROWS)
    hubs = [
        row.node
        for row in receivers.filter(F.col("degree") > hub_threshold)
        .select("node")
        .collect()
    ]

    def aggregate_messages(
        messages: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if not hubs:
            return aggregate(messages.repartition("node"))
        is_hub = F.col("node").isin(hubs)
        non_hub_results = aggregate(messages.filter(~is_hub).repartition("node"))
        return non_hub_results.union(aggregate(messages.filter(is_hub)))

    return aggregate_messages
