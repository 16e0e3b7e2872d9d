"""Build the directed interaction graph, with edges from users and sellers to products.

Each event produces two edges: user to product, typed by the action, and seller to product, typed
as an offer. Edges with a null endpoint are dropped; a null edge type is treated as its own type.
Duplicate edges are aggregated into one, weighted by their count. Degrees count distinct edges: ten
likes of a product by one user add 1, while a like and a purchase add 2. An id with several roles
has one node per role, each with the id's degrees across all roles.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgraph.schemas import (
    EDGE_KEY,
    ID_COLUMNS,
    NODE_KEY,
    OFFER,
    PRODUCT,
    ROLES,
    SELLER,
    USER,
)

# A set of roles is encoded as a bitmask so that it can be aggregated as an integer.
ROLE_BITS = {USER: 1, SELLER: 2, PRODUCT: 4}


class Graph(NamedTuple):
    """A node table with degrees and an edge table with weights."""

    nodes: DataFrame
    edges: DataFrame


def has_both_endpoints() -> Column:
    """Return a predicate matching edges whose ``src`` and ``dst`` are both non-null."""
    return F.col("src").isNotNull() & F.col("dst").isNotNull()


def raw_edges_with_roles(events: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return both edges of each event with their source role bit, keeping null endpoints."""
    user_edge = ("user_id", "product_id", "action_type", F.lit(ROLE_BITS[USER]))
    seller_edge = ("seller_id", "product_id", F.lit(OFFER), F.lit(ROLE_BITS[SELLER]))
    stacked_edges = F.stack(F.lit(2), *user_edge, *seller_edge)
    return events.select(stacked_edges.alias(*EDGE_KEY, "src_roles"), *extra_cols)


def raw_edges(events: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Extract each event's user and seller edges in a single scan, without deduplicating."""
    return (
        raw_edges_with_roles(events, *extra_cols)
        .filter(has_both_endpoints())
        .drop("src_roles")
    )


def raw_vertices(events: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Extract each event's non-null user, seller and product, without deduplicating."""
    id_role_cols = (
        col for role in ROLES for col in (F.col(ID_COLUMNS[role]), F.lit(role))
    )
    vertices = events.select(
        F.stack(F.lit(len(ROLES)), *id_role_cols).alias(*NODE_KEY), *extra_cols
    )
    return vertices.filter(F.col("node_id").isNotNull())


def aggregate_edges(events: DataFrame) -> DataFrame:
    """Return the distinct edges in the events, with their occurrence count as ``weight``."""
    return raw_edges(events).groupBy(*EDGE_KEY).agg(F.count("*").alias("weight"))


def distinct_vertices(events: DataFrame) -> DataFrame:
    """Return the distinct (id, role) pairs in the events."""
    return raw_vertices(events).distinct()


def explode_endpoints(edges: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one ``node_id, other_id, incoming`` row per non-null endpoint of each edge."""
    both_directions = F.stack(
        F.lit(2), "src", "dst", F.lit(False), "dst", "src", F.lit(True)
    )
    endpoints = edges.select(
        both_directions.alias("node_id", "other_id", "incoming"), *extra_cols
    )
    return endpoints.filter(F.col("node_id").isNotNull())


def degrees(edges: DataFrame) -> DataFrame:
    """Count the incoming and outgoing edge rows per id in a single aggregation."""
    return (
        explode_endpoints(edges)
        .groupBy("node_id")
        .agg(
            F.count_if("incoming").alias("in_degree"),
            F.count_if(~F.col("incoming")).alias("out_degree"),
        )
    )


def attach_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Join each vertex to the degrees of its id in ``edges``, defaulting to 0."""
    joined = vertices.join(degrees(edges), "node_id", "left")
    return with_total_degree(joined.fillna(0, ["in_degree", "out_degree"]))


def with_total_degree(nodes: DataFrame) -> DataFrame:
    """Add the unnormalised degree centrality: in-degree plus out-degree."""
    return nodes.withColumn("total_degree", F.col("in_degree") + F.col("out_degree"))


def role_bit(node_type: Column) -> Column:
    """Map a role name to its bit flag."""
    return F.coalesce(
        *(F.when(node_type == role, bit) for role, bit in ROLE_BITS.items())
    )


def explode_roles(role_mask: Column) -> Column:
    """Explode a role bitmask into one ``node_type`` row per role."""
    role_names = (
        F.when(role_mask.bitwiseAND(bit) > 0, role) for role, bit in ROLE_BITS.items()
    )
    return F.explode(F.array_compact(F.array(*role_names))).alias("node_type")


def aggregate_edges_with_roles(events: DataFrame) -> DataFrame:
    """Aggregate events into weighted edges with a ``src_roles`` bitmask.

    Unlike :func:`aggregate_edges`, this keeps edges with a null endpoint, so the result covers
    every vertex. Both nodes and edges can then be derived without rescanning the events.
    """
    return (
        raw_edges_with_roles(events)
        .groupBy(*EDGE_KEY)
        .agg(F.count("*").alias("weight"), F.bit_or("src_roles").alias("src_roles"))
    )


def vertices_from_edges(edges: DataFrame) -> DataFrame:
    """Extract the vertices from edges that carry ``src_roles``, without deduplicating."""
    role_mask = F.when(F.col("incoming"), ROLE_BITS[PRODUCT]).otherwise(
        F.col("src_roles")
    )
    return explode_endpoints(edges, "src_roles").select(
        "node_id", explode_roles(role_mask)
    )


def aggregate_roles_and_degrees(edges: DataFrame, degree_filter: Column) -> DataFrame:
    """Aggregate each id's ``roles`` over all edges and its degrees over the filtered edges."""
    increment = degree_filter.cast("int")
    zero = F.lit(0)
    src_cols = (F.col("src"), F.col("src_roles"), zero, increment)
    dst_cols = (F.col("dst"), F.lit(ROLE_BITS[PRODUCT]), increment, zero)
    endpoints = F.stack(F.lit(2), *src_cols, *dst_cols).alias(
        "node_id", "roles", "arrives", "leaves"
    )
    return (
        edges.select(endpoints)
        .filter(F.col("node_id").isNotNull())
        .groupBy("node_id")
        .agg(
            F.bit_or("roles").alias("roles"),
            F.sum("arrives").alias("in_degree"),
            F.sum("leaves").alias("out_degree"),
        )
    )


def build_graph_from_edges(edges: DataFrame) -> Graph:
    """Build the graph from the output of :func:`aggregate_edges_with_roles`, without a join."""
    nodes = aggregate_roles_and_degrees(edges, has_both_endpoints()).select(
        "node_id", explode_roles(F.col("roles")), "in_degree", "out_degree"
    )
    return Graph(
        with_total_degree(nodes), edges.filter(has_both_endpoints()).drop("src_roles")
    )


def build_graph(events: DataFrame) -> Graph:
    """Build the full graph from an events table, as two lazy DataFrames."""
    return build_graph_from_edges(aggregate_edges_with_roles(events))


def degree_centrality(events: DataFrame) -> DataFrame:
    """Return the graph's nodes with their degrees, using one scan and two shuffles."""
    return build_graph(events).nodes
