"""What hangs together: connected components and the dense core."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.algorithms.network import (
    to_bidirectional_arcs,
    bounded_passes,
    build_network,
    relabel,
    sending,
    to_undirected_links,
)
from marketgraph.operators.graph import Graph, explode_endpoints
from marketgraph.operators.skew import lookup_join
from marketgraph.sources.scratch import ScratchSpace


def components(graph: Graph) -> DataFrame:
    """Every id of the graph with the first id and the size of its connected component."""
    scratch = ScratchSpace(graph.edges.sparkSession, "components")
    owners = label_connected_components(graph.edges, scratch)
    named = owners.groupBy("group", "depth").agg(
        F.min("node_id").alias("first_id"), F.count("*").alias("size")
    )
    ids = (
        graph.nodes.select("node_id")
        .dropna()
        .union(explode_endpoints(graph.edges).select("node_id"))
    )
    return scratch.finish(
        ids.distinct()
        .join(lookup_join(owners, named, ["group", "depth"]), "node_id", "left")
        .select(
            "node_id",
            F.coalesce("first_id", "node_id").alias("component_id"),
            F.coalesce("size", F.lit(1)).alias("component_size"),
        )
    )


def label_connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Each linked ``node_id`` with a ``group`` and ``depth`` that together name its component.

    The graph is contracted until no link is left: each node merges into its lowest neighbour,
    under a fresh random numbering each time (Bögeholz et al., "In-database connected component
    analysis", 2020). That takes logarithmically many passes even on a long chain, and each pass
    works on a smaller graph. The first numbering puts hubs lowest, as they absorb the most.
    """
    network = build_network(edges, scratch, F.desc("degree"), F.xxhash64("node_id"))
    links, remaining = scratch.save_counting(network.links.select("src", "dst"))
    merges = [network.nodes.select("node_id", "node")]
    while remaining:
        merges.append(scratch.save(_find_merge_targets(links)))
        contracted = relabel(links, merges[-1], "src", "dst").filter(
            F.col("src") != F.col("dst")
        )
        ordered = contracted.select(F.least("src", "dst"), F.greatest("src", "dst"))
        previous, (links, remaining) = links, scratch.save_counting(
            ordered.toDF("src", "dst").distinct()
        )
        scratch.discard(previous)

    # A group that has no further merge is a whole component, known by its pass and number.
    owners = merges[-1].toDF("member", "group").withColumn("depth", F.lit(len(merges)))
    for depth in range(len(merges) - 1, 0, -1):
        later = owners.toDF("into", "group", "depth")
        owners = lookup_join(
            merges[depth - 1].toDF("member", "into"), later, ["into"], "left"
        )
        owners = owners.select(
            "member",
            F.coalesce("group", "into").alias("group"),
            F.coalesce("depth", F.lit(depth)).alias("depth"),
        )
    return scratch.save(owners.withColumnRenamed("member", "node_id"))


def k_core(edges: DataFrame, k: int = 3) -> DataFrame:
    """The largest set of ids in which each has ``k`` neighbours, with their neighbour counts.

    Weak nodes are peeled off until none is left. Only the counts are rewritten in a pass; the
    links are shuffled once, and then just scanned for the neighbours of the nodes that left.
    """
    scratch = ScratchSpace(edges.sparkSession, "core")
    arcs = to_bidirectional_arcs(
        scratch.save(to_undirected_links(edges).drop("weight"))
    )
    is_weak = F.col("remaining") < k
    degrees = arcs.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("degree"), F.count("*").alias("remaining")
    )
    members, measured = scratch.save_measuring(degrees, weak=F.count_if(is_weak))
    with bounded_passes(members), sending(arcs, members) as send:
        while measured["weak"]:
            leaving = members.filter(is_weak).select("node")
            # Saved, the few losses of a late pass are seen to be small, and the members stay put.
            losses = scratch.save(send(leaving).groupBy("node").count())
            staying, measured = scratch.save_measuring(
                members.filter(~is_weak)
                .join(losses, "node", "left")
                .withColumn("remaining", F.col("remaining") - F.zeroifnull("count"))
                .drop("count"),
                weak=F.count_if(is_weak),
            )
            scratch.discard(members, losses)
            members = staying
    return scratch.finish(members).toDF("node_id", "nb_neighbours", "core_neighbours")


def _find_merge_targets(links: DataFrame) -> DataFrame:
    """Each node's group: two steps along lowest neighbours, renumbered by a one-to-one hash."""
    lowest = (
        to_bidirectional_arcs(links)
        .groupBy("src")
        .agg(F.least("src", F.min("dst")).alias("dst"))
    )
    return relabel(lowest, lowest, "dst").select(
        "src", F.xxhash64("dst").alias("group")
    )
