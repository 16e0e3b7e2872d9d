"""Hierarchical market segmentation using a parallel Louvain method (Blondel et al., 2008)."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.algorithms.network import (
    to_bidirectional_arcs,
    build_network,
    make_message_aggregator,
    relabel,
    sending,
    to_undirected_links,
    filter_positive_edges,
)
from marketgraph.functions.hashing import scramble
from marketgraph.operators.graph import degrees
from marketgraph.operators.skew import lookup_join
from marketgraph.sources.scratch import ScratchSpace

TOLERANCE = 0.0001


def louvain_hierarchy(
    edges: DataFrame, tolerance: float = TOLERANCE, seed: int = 0
) -> DataFrame:
    """Return each node's community at each ``level``. Levels are nested, and 1 is the finest.

    A community is identified by its smallest node ID. ``modularity`` scores the level as a whole.
    Nodes are moved and levels are added until the modularity gain is at most ``tolerance``.
    """
    scratch = ScratchSpace(edges.sparkSession, "louvain")
    network = build_network(filter_positive_edges(edges), scratch, "node_id")
    links, metrics = scratch.save_measuring(network.links, weight=F.sum("weight"))
    volume = 2 * (metrics["weight"] or 1.0)
    # The graph is nearly bipartite, so at level 1 sources and targets move in alternate sweeps.
    move_mask = (
        F.when(F.col("in_degree") > F.col("out_degree"), -1).otherwise(0).cast("long")
    )
    schedule = degrees(filter_positive_edges(edges)).select(
        "node_id", move_mask.alias("turns"), F.lit(1).alias("size")
    )
    nodes = scratch.save(network.nodes.join(schedule, "node_id"))
    members = nodes.select("node_id", "node")
    hierarchy, best_modularity = [], float("-inf")
    for level in count(1):
        assignments = _local_moves(nodes, links, volume, tolerance, scratch)
        nodes, node_metrics = scratch.save_measuring(
            _merged(nodes.join(assignments, "node"), f"{seed}/{level}"),
            squares=F.sum((F.col("strength") / volume) ** 2),
        )
        links, cut_metrics = scratch.save_measuring(
            to_undirected_links(relabel(links, assignments, "src", "dst")),
            weight=F.sum("weight"),
        )
        modularity = (
            1
            - 2 * (cut_metrics["weight"] or 0) / volume
            - (node_metrics["squares"] or 0)
        )
        if modularity <= best_modularity + 1e-9:
            break
        members = scratch.save(relabel(members, assignments, "node"))
        hierarchy.append(
            lookup_join(
                members, nodes.withColumnRenamed("node_id", "first_id"), ["node"]
            ).select(
                "node_id",
                F.lit(level).alias("level"),
                F.col("first_id").alias("community_id"),
                F.col("size").alias("community_size"),
                F.lit(modularity).alias("modularity"),
            )
        )
        if modularity <= best_modularity + tolerance:
            break
        best_modularity = modularity
    return scratch.finish(reduce(DataFrame.union, hierarchy))


def _local_moves(
    nodes: DataFrame,
    links: DataFrame,
    volume: float,
    tolerance: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Move each ``node`` to its best neighbouring ``community``, starting from singletons.

    Simultaneous moves would make neighbours swap communities indefinitely, so each node moves in
    only one sweep of each pair, selected by its ``turns`` bitmask. In addition, a singleton that
    may itself move only accepts nodes with a higher index. Each sweep also measures the modularity
    of its input state. Once a pair of sweeps gains at most ``tolerance``, the best state is
    returned.
    """
    # Attach receiver attributes to arcs. A zero-weight self-loop sends each node its own community.
    receivers = nodes.select(F.col("node").alias("dst"), "strength", "turns")
    self_loops = receivers.withColumns({"src": F.col("dst"), "weight": F.lit(0.0)})
    arcs = lookup_join(
        to_bidirectional_arcs(links, "weight"), receivers, ["dst"]
    ).unionByName(self_loops)
    is_current = F.bool_or(F.col("src") == F.col("node"))
    node_strength = F.max("strength")
    other_strength = F.max("total") - F.when(is_current, node_strength).otherwise(0)
    gain = F.sum("weight") - node_strength * other_strength / volume
    state = nodes.select("node", "strength", "turns", F.col("node").alias("community"))
    # Summing each node's gain for its current community gives the modularity, up to a constant.
    current_gain = F.max(F.when(F.col("is_home"), F.col("gain"))).alias("at_home")
    history = []
    best_community = F.max(F.struct("gain", "is_home", "community"))["community"]

    def select_best_community(messages: DataFrame) -> DataFrame:
        candidates = messages.groupBy("node", "turns", "community").agg(
            gain.alias("gain"),
            is_current.alias("is_home"),
            node_strength.alias("strength"),
        )
        return candidates.groupBy("node").agg(
            node_strength.alias("strength"),
            F.max("turns").alias("turns"),
            best_community.alias("community"),
            current_gain,
        )

    aggregate_messages = make_message_aggregator(nodes)
    with sending(arcs, nodes) as send:
        for sweep in count():
            can_move = F.bit_get("turns", F.lit(sweep // 2 % 64)) == sweep % 2
            communities = state.groupBy("community").agg(
                F.sum("strength").alias("total"),
                (F.bool_and(can_move) & (F.count("*") == 1)).alias("may_vanish"),
            )
            node_communities = lookup_join(
                state.select("node", "community"), communities, ["community"]
            )
            can_join = ~F.col("may_vanish") | (F.col("src") < F.col("node"))
            messages = send(node_communities).filter(
                (F.col("src") == F.col("node")) | (can_move & can_join)
            )
            next_state, metrics = scratch.save_measuring(
                aggregate_messages(messages, select_best_community),
                score=F.zeroifnull(F.sum("at_home")) / volume,
            )
            history.append((metrics["score"], state))
            if (
                sweep
                and sweep % 2 == 0
                and metrics["score"] <= history[-3][0] + tolerance
            ):
                return max(history, key=lambda entry: entry[0])[1].select(
                    "node", "community"
                )
            state = next_state


def _merged(nodes: DataFrame, seed: str) -> DataFrame:
    """Aggregate each community into a node of the next level, with a random move schedule."""
    return nodes.groupBy(F.col("community").alias("node")).agg(
        F.min("node_id").alias("node_id"),
        scramble(seed, F.min("node_id")).alias("turns"),
        *(F.sum(name).alias(name) for name in ("size", "degree", "strength")),
    )
