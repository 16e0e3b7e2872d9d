"""Incrementally merge new events into a stored graph without reprocessing the event history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.operators import graph, pruning
from marketgraph.operators.graph import Graph
from marketgraph.operators.skew import lookup_join
from marketgraph.schemas import EDGE_KEY, NODE_KEY


def merge_edges(stored_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Upsert new edges, which may contain duplicates, summing weights and adding ``change_type``.

    A union and one aggregation replace a full outer join. This needs a single shuffle, and hot
    keys are partially aggregated before it.
    """
    stored = stored_edges.filter(graph.has_both_endpoints()).withColumnRenamed(
        "weight", "stored"
    )
    added = new_edges.withColumnRenamed("weight", "added")
    stored_weight = F.sum("stored")
    added_weight = F.sum("added")
    change_type = F.when(stored_weight.isNull(), "inserted").when(
        added_weight.isNull(), "unchanged"
    )
    return (
        stored.unionByName(added, allowMissingColumns=True)
        .groupBy(*EDGE_KEY)
        .agg(
            (F.zeroifnull(stored_weight) + F.zeroifnull(added_weight)).alias("weight"),
            change_type.otherwise("updated").alias("change_type"),
        )
    )


def merge_nodes(
    stored_nodes: DataFrame, batch_edges: DataFrame, merged_edges: DataFrame
) -> DataFrame:
    """Merge the batch's nodes into the stored nodes, adding ``is_new`` and recomputing degrees.

    Degrees cannot simply be summed, because an edge present in both inputs counts only once.
    """
    valid_nodes = stored_nodes.filter(F.col("node_id").isNotNull())
    vertices = (
        valid_nodes.select(*NODE_KEY, F.lit(False).alias("is_new"))
        .unionByName(
            graph.vertices_from_edges(batch_edges).withColumn("is_new", F.lit(True))
        )
        .groupBy(*NODE_KEY)
        .agg(F.bool_and("is_new").alias("is_new"))
    )
    return graph.attach_degrees(vertices, merged_edges)


def prune_graph_for_batch(
    stored: Graph, batch_edges: DataFrame, nb_batch_edges: int, nb_stored_edges: int
) -> Graph:
    """Filter the stored graph at scan time, keeping every row that the batch could affect.

    Small batches use predicate pushdown on their ids, and larger ones use a bitmap filter. Pruning
    is skipped when the batch approaches the size of the graph, as it no longer helps.
    """
    if nb_batch_edges <= pruning.MAX_LISTED_IDS:
        edge_rows = batch_edges.select("src", "dst").collect()
        src_ids, dst_ids = (
            sorted({row[i] for row in edge_rows} - {None}) for i in (0, 1)
        )
        return Graph(
            stored.nodes.filter(pruning.build_in_filter("node_id", src_ids + dst_ids)),
            stored.edges.filter(
                pruning.build_in_filter("src", src_ids)
                & pruning.build_in_filter("dst", dst_ids)
            ),
        )
    if 8 * nb_batch_edges > nb_stored_edges:
        return stored
    node_ids = graph.explode_endpoints(batch_edges).select("node_id")
    return Graph(
        stored.nodes.filter(pruning.build_bitmap_filter(node_ids, 2 * nb_batch_edges)),
        stored.edges.filter(
            pruning.build_bitmap_filter(
                batch_edges.select("src", "dst").dropna(), nb_batch_edges
            )
        ),
    )


def compute_node_updates(stored: Graph, batch_edges: DataFrame) -> DataFrame:
    """Return the nodes added or changed by a batch's aggregated edges, with updated degrees.

    ``stored`` may contain several rows per key, as happens when a graph is written incrementally.
    ``is_new`` flags added nodes, and ``new_edges`` sums to the number of added edges.
    """
    role_bit = graph.role_bit(F.col("node_type"))
    existing_edges = lookup_join(
        stored.edges, batch_edges, EDGE_KEY, "left_semi"
    ).select(*EDGE_KEY, F.lit(True).alias("known"))
    deltas = graph.aggregate_roles_and_degrees(
        lookup_join(batch_edges, existing_edges, EDGE_KEY, "left"),
        graph.has_both_endpoints() & F.isnull("known"),
    )
    affected_ids = graph.explode_endpoints(batch_edges).select("node_id").distinct()
    previous_state = (
        stored.nodes.join(affected_ids, "node_id", "left_semi")
        .groupBy("node_id")
        .agg(
            F.bit_or(role_bit).alias("old_roles"),
            F.max("in_degree").alias("old_in"),
            F.max("out_degree").alias("old_out"),
        )
    )
    role_mask = F.col("roles").bitwiseOR(F.col("old_roles"))
    in_delta = F.col("in_degree")
    out_delta = F.col("out_degree")
    is_first_role = role_mask.bitwiseAND(role_bit - 1) == 0
    changed_nodes = (
        deltas.join(previous_state, "node_id", "left")
        .fillna(0)
        .filter((role_mask != F.col("old_roles")) | (in_delta + out_delta > 0))
        .select("*", graph.explode_roles(role_mask))
        .select(
            *NODE_KEY,
            (F.col("old_in") + in_delta).alias("in_degree"),
            (F.col("old_out") + out_delta).alias("out_degree"),
            (F.col("old_roles").bitwiseAND(role_bit) == 0).alias("is_new"),
            F.when(is_first_role, out_delta).otherwise(0).alias("new_edges"),
        )
    )
    return graph.with_total_degree(changed_nodes)
