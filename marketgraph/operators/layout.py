"""Graph layout for plotting: concentric ring coordinates, node markers and edge segments."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.functions.hashing import noise
from marketgraph.functions.markers import hover_label, marker_size
from marketgraph.operators import view
from marketgraph.operators.graph import Graph
from marketgraph.operators.ordering import add_row_numbers
from marketgraph.schemas import NODE_KEY, PRODUCT, ROLES, SELLER, USER

# Ring radius per role. An id with several roles is drawn on whichever of its rings is listed last.
RING_RADII = {USER: 3.0, SELLER: 1.5, PRODUCT: 5.5}
# Maximum offset per axis, applied to reduce marker overlap.
JITTER_AMOUNT = 0.2
COORDINATE_DECIMALS = 6


def add_role_index(nodes: DataFrame, role_col: str = "node_type") -> DataFrame:
    """Add ``role_index`` (0 for the highest degree) and ``role_size`` using a distributed sort."""
    valid_nodes = nodes.filter(F.col("node_id").isNotNull())
    return add_row_numbers(
        valid_nodes, [role_col], view.degree_sort_order(), "role_index", "role_size"
    )


def compute_ring_layout(
    nodes: DataFrame, radii: Mapping[str, float] = RING_RADII
) -> DataFrame:
    """Space each role's nodes evenly on a ring, returning one ``node_id, ring, x, y`` row per id.

    Nodes with a null type are treated as users. Nodes whose type has no radius are dropped.
    """
    ring_nodes = _with_ring(nodes).filter(F.col("ring").isin(*radii))
    return (
        add_role_index(ring_nodes, "ring")
        .groupBy("node_id")
        .agg(_last_ring_position(radii).alias("place"))
        .select("node_id", "place.ring", *_ring_coordinates(radii))
    )


def compute_top_nodes_layout(
    nodes: DataFrame, k: int = view.MAX_VISIBLE_NODES
) -> DataFrame:
    """Compute a ring layout of only the top ``k`` nodes by degree, with one position per id.

    Ids without a ring are placed at the origin. The window functions process only ``k`` rows.
    """
    ring_window = Window.partitionBy("ring")
    rank = F.row_number().over(ring_window.orderBy(*view.degree_sort_order()))
    return (
        _with_ring(view.top_nodes(nodes, k))
        .withColumn("role_index", rank - 1)
        .withColumn("role_size", F.count("*").over(ring_window))
        .withColumn(
            "place", _last_ring_position(RING_RADII).over(Window.partitionBy("node_id"))
        )
        .select(*NODE_KEY, "total_degree", *_ring_coordinates(RING_RADII))
        .fillna(0.0, ["x", "y"])
    )


def add_jitter(
    positions: DataFrame, amount: float = JITTER_AMOUNT, seed: int = 0
) -> DataFrame:
    """Add ``jittered_x`` and ``jittered_y``, offset by deterministic noise per id and axis."""
    return positions.withColumns(
        {
            f"jittered_{axis}": F.col(axis)
            + amount * noise(seed, F.lit(axis), "node_id")
            for axis in ("x", "y")
        }
    )


def markers(nodes: DataFrame, positions: DataFrame) -> DataFrame:
    """Return marker coordinates, size and label for each node with a known role and a position."""
    return _to_markers(nodes.join(positions, "node_id"), "x", "y")


def segments(edges: DataFrame, positions: DataFrame) -> DataFrame:
    """Add endpoint coordinates ``x0, y0`` and ``x1, y1``, defaulting to the origin if missing."""
    return _with_endpoint_positions(edges, positions, "left")


def build_node_view(nodes: DataFrame, k: int = view.MAX_VISIBLE_NODES) -> DataFrame:
    """Build markers for the top ``k`` nodes by degree, with both ring and jittered positions."""
    return _to_markers(
        add_jitter(compute_top_nodes_layout(nodes, k)),
        F.col("x").alias("ring_x"),
        F.col("y").alias("ring_y"),
        F.col("jittered_x").alias("x"),
        F.col("jittered_y").alias("y"),
    )


def build_edge_view(graph: Graph, k: int = view.MAX_VISIBLE_NODES) -> DataFrame:
    """Build segments for the edges among the top ``k`` nodes by degree, using ring positions."""
    positions = (
        compute_top_nodes_layout(graph.nodes, k).select("node_id", "x", "y").distinct()
    )
    return _with_endpoint_positions(graph.edges, positions, "inner")


def _with_endpoint_positions(
    edges: DataFrame, positions: DataFrame, how: str
) -> DataFrame:
    joined = edges
    for endpoint, suffix in (("src", "0"), ("dst", "1")):
        endpoint_positions = positions.select("node_id", "x", "y").toDF(
            endpoint, f"x{suffix}", f"y{suffix}"
        )
        joined = joined.join(endpoint_positions, endpoint, how)
    coordinates = (
        F.coalesce(name, F.lit(0.0)).alias(name) for name in ("x0", "y0", "x1", "y1")
    )
    return joined.select(*edges.columns, *coordinates)


def _to_markers(positioned_nodes: DataFrame, *coordinates: Column | str) -> DataFrame:
    degree = F.col("total_degree")
    return view.filter_nodes_by_type(positioned_nodes, *ROLES).select(
        *NODE_KEY,
        *coordinates,
        marker_size(degree).alias("marker_size"),
        hover_label(F.col("node_id"), degree).alias("label"),
    )


def _with_ring(nodes: DataFrame) -> DataFrame:
    ring = F.coalesce("node_type", F.lit(USER))
    return nodes.select(*NODE_KEY, "total_degree", ring.alias("ring"))


def _last_ring_position(radii: Mapping[str, float]) -> Column:
    """Aggregate an id's rows to its last position on its last ring. Rings are numbered from 1."""
    ring_number = F.array_position(F.lit(list(radii)), F.col("ring")).cast("int")
    return F.max(
        F.struct(ring_number.alias("number"), "role_index", "role_size", "ring")
    )


def _ring_coordinates(radii: Mapping[str, float]) -> list[Column]:
    radius = F.get(F.lit(list(radii.values())), F.col("place.number") - 1)
    angle = math.tau * F.col("place.role_index") / F.col("place.role_size")
    return [
        F.round(radius * F.cos(angle), COORDINATE_DECIMALS).alias("x"),
        F.round(radius * F.sin(angle), COORDINATE_DECIMALS).alias("y"),
    ]
