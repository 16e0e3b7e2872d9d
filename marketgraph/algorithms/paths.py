"""Shortest-path distances in the graph, ignoring edge type and direction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.algorithms.network import filter_valid_edges
from marketgraph.operators.graph import explode_endpoints, has_both_endpoints
from marketgraph.operators.overlap import offers
from marketgraph.operators.skew import lookup_join
from marketgraph.operators.view import MAX_VISIBLE_NODES
from marketgraph.sources.scratch import ScratchSpace

# Prune arcs at this hop count and each time it doubles. Most searches finish earlier.
_FIRST_PRUNE_HOP = 8


def find_largest_seller(edges: DataFrame) -> str | None:
    """Return the seller with the most offer edges (smallest ID on ties), or None if no offers."""
    offer_counts = offers(edges).groupBy("seller_id").count()
    top_seller = offer_counts.orderBy(F.desc("count"), "seller_id").first()
    return top_seller.seller_id if top_seller else None


def ego_network(edges: DataFrame, centre: str | None, radius: int = 2) -> DataFrame:
    """Return edges with both endpoints within ``radius`` of ``centre``, plus their hop counts."""
    scratch = ScratchSpace(edges.sparkSession, "ego-network")
    complete_edges = edges.filter(has_both_endpoints())
    arcs = explode_endpoints(complete_edges)
    centre_id = F.lit(centre).cast("string")
    sources = edges.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.array(centre_id)).alias("source", "node_id")
    )
    distances = _breadth_first_search(arcs, sources, scratch, radius).select(
        "node_id", "hops"
    )
    ego_edges = complete_edges.select(centre_id.alias("centre_id"), "*")
    for endpoint in ("src", "dst"):
        ego_edges = lookup_join(
            ego_edges, distances.toDF(endpoint, f"{endpoint}_hops"), [endpoint]
        )
    return ego_edges


def nearest_hubs(edges: DataFrame, hub_count: int = MAX_VISIBLE_NODES) -> DataFrame:
    """Find each node's nearest hub among the top ``hub_count`` by degree; null if unreachable."""
    scratch = ScratchSpace(edges.sparkSession, "nearest-hubs")
    arcs = explode_endpoints(filter_valid_edges(edges))
    nodes = scratch.save(arcs.groupBy("node_id").count())
    hub_rows = nodes.orderBy(F.desc("count"), "node_id").limit(hub_count).collect()
    hub_ids = F.lit(sorted(hub.node_id for hub in hub_rows)).cast("array<string>")
    sources = edges.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(hub_ids).alias("source", "node_id")
    )
    return nodes.join(
        _breadth_first_search(arcs, sources, scratch), "node_id", "left"
    ).select("node_id", F.get(hub_ids, F.col("source")).alias("hub_id"), "hops")


def _breadth_first_search(
    arcs: DataFrame,
    sources: DataFrame,
    scratch: ScratchSpace,
    max_hops: int | None = None,
) -> DataFrame:
    """Return each reachable node's nearest ``source`` (smallest on ties) and distance in ``hops``.

    A node's neighbours are always in the previous, same or next BFS level, so each iteration checks
    two levels instead of the full visited set. Long searches periodically prune arcs into visited
    nodes, so that traversing a long chain does not scan the whole graph at every step.
    """
    initial_frontier = sources.select("node_id", "source", F.lit(0).alias("hops"))
    levels = [initial_frontier]
    while max_hops is None or len(levels) <= max_hops:
        hops = len(levels)
        if hops >= _FIRST_PRUNE_HOP and hops.bit_count() == 1:
            visited_ids = scratch.union(levels[1:]).select(
                F.col("node_id").alias("other_id")
            )
            arcs = scratch.save(
                lookup_join(arcs, visited_ids, ["other_id"], "left_anti")
            )
        candidates = lookup_join(arcs, levels[-1], ["node_id"]).select(
            F.col("other_id").alias("node_id"), "source", F.lit(hops).alias("hops")
        )
        for visited in levels[-2:]:
            candidates = candidates.unionByName(visited)
        frontier, frontier_size = scratch.save_counting(
            candidates.groupBy("node_id")
            .agg(F.min("source").alias("source"), F.min("hops").alias("hops"))
            .filter(F.col("hops") == hops)
        )
        levels.append(frontier)
        if not frontier_size:
            break
    return (
        initial_frontier.unionByName(scratch.union(levels[1:]))
        if levels[1:]
        else initial_frontier
    )
