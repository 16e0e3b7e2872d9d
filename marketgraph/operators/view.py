"""Queries for the graph viewer: top nodes by degree, their edges, and summary counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.operators.graph import Graph, aggregate_edges, degree_centrality
from marketgraph.operators.skew import lookup_join
from marketgraph.schemas import ROLES
from marketgraph.sources.scratch import ScratchSpace

# The rendered graph becomes unreadable with more nodes than this.
MAX_VISIBLE_NODES = 80


def degree_sort_order() -> list[Column]:
    """Return the node sort order: degree descending (null as 0), then id and role."""
    return [
        F.coalesce("total_degree", F.lit(0)).desc(),
        F.asc("node_id"),
        F.asc("node_type"),
    ]


def filter_nodes_by_type(nodes: DataFrame, *roles: str) -> DataFrame:
    """Return the nodes whose type exactly matches one of ``roles``."""
    return nodes.filter(F.col("node_type").isin(*roles))


def filter_edges_by_type(edges: DataFrame, *types: str) -> DataFrame:
    """Return the edges whose type exactly matches one of ``types``."""
    return edges.filter(F.col("edge_type").isin(*types))


def top_nodes(nodes: DataFrame, k: int = MAX_VISIBLE_NODES) -> DataFrame:
    """Return the top ``k`` nodes by degree across all roles. Each task keeps only its top ``k``."""
    return (
        nodes.filter(F.col("node_id").isNotNull())
        .orderBy(*degree_sort_order())
        .limit(k)
    )


def rank_top_nodes(nodes: DataFrame, k: int = MAX_VISIBLE_NODES) -> DataFrame:
    """Return the top ``k`` nodes with a 1-based ``node_rank``. The window has only ``k`` rows."""
    rank = F.row_number().over(Window.orderBy(*degree_sort_order()))
    return top_nodes(nodes, k).select(rank.alias("node_rank"), "*")


def get_induced_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in ``nodes``, without introducing duplicates."""
    node_ids = nodes.select("node_id").dropna()
    for endpoint in ("src", "dst"):
        edges = lookup_join(edges, node_ids.toDF(endpoint), [endpoint], "left_semi")
    return edges


def build_top_node_edges(events: DataFrame, k: int = MAX_VISIBLE_NODES) -> DataFrame:
    """Build the edges among the top ``k`` nodes by degree, computing weights only for those."""
    scratch = ScratchSpace(events.sparkSession, "top-nodes")
    visible_nodes = scratch.save(top_nodes(degree_centrality(events), k))
    return get_induced_edges(aggregate_edges(events), visible_nodes)


def counters(graph: Graph) -> DataFrame:
    """Return one row with the node count per role and the total node and edge counts."""
    rows = graph.nodes.select("node_type", F.lit(True).alias("is_node")).unionByName(
        graph.edges.select(F.lit(False).alias("is_node")), allowMissingColumns=True
    )
    return rows.agg(
        *(
            F.count_if(F.col("node_type") == role).alias(f"nb_{role}s")
            for role in ROLES
        ),
        F.count_if("is_node").alias("nb_nodes"),
        F.count_if(~F.col("is_node")).alias("nb_edges"),
    )


def compute_layer_sizes(graph: Graph) -> DataFrame:
    """Count rows and distinct source or node ids, and sum weights, per edge type and node type."""
    edges = graph.edges.select(
        F.lit("edge").alias("kind"),
        F.col("edge_type").alias("layer"),
        F.col("src").alias("node_id"),
        "weight",
    )
    nodes = graph.nodes.select(
        F.lit("node").alias("kind"), F.col("node_type").alias("layer"), "node_id"
    )
    return (
        edges.unionByName(nodes, allowMissingColumns=True)
        .groupBy("kind", "layer")
        .agg(
            F.count("*").alias("nb_rows"),
            F.count_distinct("node_id").alias("nb_ids"),
            F.sum("weight").alias("total_weight"),
        )
    )
