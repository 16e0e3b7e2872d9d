"""Jobs that build visualization tables from a published graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.operators import layout, sketches, view
from marketgraph.schemas import NODE_KEY
from marketgraph.sources.tables import read_graph, read_table

WELL_CONNECTED_DEGREE = 5

_NODES_WITH_ID_SQL = """
    SELECT *, coalesce(total_degree, 0) AS degree FROM graph_nodes WHERE node_id IS NOT NULL"""

_VISIBLE_NODES_CTE = f"""
chosen AS ({_NODES_WITH_ID_SQL} ORDER BY degree DESC, node_id, node_type NULLS FIRST LIMIT 80)"""

# Requires the ``chosen`` CTE.
_RING_LAYOUT_CTE = """
ringed AS (
    SELECT *, 2 * pi() * (row_number() OVER (PARTITION BY ring ORDER BY degree DESC, node_id) - 1)
              / count(*) OVER (PARTITION BY ring) AS angle
    FROM chosen
    JOIN (VALUES ('user', 3.0, 1), ('seller', 1.5, 2), ('product', 5.5, 3))
         rings(ring, radius, precedence) ON ring = coalesce(node_type, 'user')
), placed AS (
    SELECT node_id, ring, round(radius * cos(angle), 6) + 0.0 AS x,
           round(radius * sin(angle), 6) + 0.0 AS y
    FROM ringed
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY precedence DESC, angle DESC) = 1
)"""

_MARKER_COLUMNS = """
greatest(8, least(30, 2 * coalesce(total_degree, 1)::HUGEINT))::INT AS marker_size,
node_id || '<br>Interactions: ' || coalesce(total_degree, 0) AS label"""

# Requires the ``placed`` CTE.
_SEGMENTS_SQL = """
SELECT src, dst, edge_type, weight, coalesce(a.x, 0) AS x0, coalesce(a.y, 0) AS y0,
       coalesce(b.x, 0) AS x1, coalesce(b.y, 0) AS y1
FROM graph_edges LEFT JOIN placed a ON src = a.node_id LEFT JOIN placed b ON dst = b.node_id"""


def dashboard_node_view(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 80 nodes by degree with ring and jittered positions, marker size and label."""
    return layout.build_node_view(read_table(spark, tables, "graph_nodes"))


NODE_VIEW_WITHOUT_JITTER_SQL = f"""
WITH {_VISIBLE_NODES_CTE}, {_RING_LAYOUT_CTE}
SELECT node_id, node_type, x AS ring_x, y AS ring_y, {_MARKER_COLUMNS}
FROM chosen JOIN placed USING (node_id) WHERE node_type IN ('user', 'seller', 'product')
"""


def dashboard_edge_view(spark: SparkSession, tables: str) -> DataFrame:
    """The edges among the 80 most connected nodes, as segments between their ring positions."""
    return layout.build_edge_view(read_graph(spark, tables))


DASHBOARD_EDGE_VIEW_SQL = f"""
WITH {_VISIBLE_NODES_CTE}, {_RING_LAYOUT_CTE} {_SEGMENTS_SQL}
WHERE src IN (SELECT node_id FROM chosen) AND dst IN (SELECT node_id FROM chosen)
"""


def dashboard_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Count the users, sellers, products, nodes and edges in the full graph."""
    return view.counters(read_graph(spark, tables))


DASHBOARD_COUNTERS_SQL = """
SELECT count(*) FILTER (node_type = 'user') AS nb_users,
       count(*) FILTER (node_type = 'seller') AS nb_sellers,
       count(*) FILTER (node_type = 'product') AS nb_products,
       count(*) AS nb_nodes, (SELECT count(*) FROM graph_edges) AS nb_edges
FROM graph_nodes
"""


def rank_within_role(spark: SparkSession, tables: str) -> DataFrame:
    """Rank every node within its role by degree."""
    nodes = read_table(spark, tables, "graph_nodes").select(*NODE_KEY, "total_degree")
    return layout.add_role_index(nodes)


RANK_WITHIN_ROLE_SQL = f"""
SELECT node_id, node_type, total_degree,
       row_number() OVER (PARTITION BY node_type ORDER BY degree DESC, node_id) - 1 AS role_index,
       count(*) OVER (PARTITION BY node_type) AS role_size
FROM ({_NODES_WITH_ID_SQL})
"""


def induced_subgraph(spark: SparkSession, tables: str) -> DataFrame:
    """Return the edges among nodes with a stored degree of at least five, with no node limit."""
    nodes, edges = read_graph(spark, tables)
    return view.get_induced_edges(
        edges, nodes.filter(F.col("total_degree") >= WELL_CONNECTED_DEGREE)
    )


INDUCED_SUBGRAPH_SQL = """
WITH chosen AS (SELECT node_id FROM graph_nodes WHERE total_degree >= 5)
SELECT src, dst, edge_type, weight FROM graph_edges
WHERE src IN (SELECT node_id FROM chosen) AND dst IN (SELECT node_id FROM chosen)
"""


def radial_layout(spark: SparkSession, tables: str) -> DataFrame:
    """Place all nodes on concentric rings, one ring per role."""
    return layout.compute_ring_layout(read_table(spark, tables, "graph_nodes"))


RADIAL_LAYOUT_SQL = (
    f"WITH chosen AS ({_NODES_WITH_ID_SQL}), {_RING_LAYOUT_CTE} SELECT * FROM placed"
)


def jitter_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Add small, deterministic jitter to the saved coordinates to avoid overlapping markers."""
    return layout.add_jitter(read_table(spark, tables, "node_positions"))


def edge_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Join each edge to the saved coordinates of its endpoints."""
    return layout.segments(
        read_table(spark, tables, "graph_edges"),
        read_table(spark, tables, "node_positions"),
    )


EDGE_SEGMENTS_SQL = f"WITH placed AS (SELECT * FROM node_positions) {_SEGMENTS_SQL}"


def positioned_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Build a marker with position, size and label for every node that has saved coordinates."""
    return layout.markers(
        read_table(spark, tables, "graph_nodes"),
        read_table(spark, tables, "node_positions"),
    )


POSITIONED_NODES_SQL = f"""
SELECT node_id, node_type, x, y, {_MARKER_COLUMNS}
FROM graph_nodes JOIN node_positions USING (node_id)
WHERE node_type IN ('user', 'seller', 'product')
"""


def sample_product_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Return an unbiased, deterministic sample of at most ten edges per product for plotting."""
    return sketches.sample_edges(read_table(spark, tables, "graph_edges"))
