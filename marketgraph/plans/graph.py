"""Jobs that build, publish and incrementally update the graph from the event history."""

from pyspark.sql import DataFrame, SparkSession

from marketgraph.operators import audit, graph, graph_reports, view
from marketgraph.plans import sql
from marketgraph.sources.folders import Location
from marketgraph.sources.layers import LayerStore
from marketgraph.sources.scratch import allocate_scratch_dir
from marketgraph.sources.snapshots import GraphStore, upsert_edges, upsert_graph
from marketgraph.sources.tables import read_graph, read_table, resolve_table_location
from marketgraph.streaming.live_graph import LiveGraph


def weighted_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the history into typed, weighted edges from users and sellers to products."""
    return graph.aggregate_edges(read_table(spark, tables, "event_history"))


WEIGHTED_EDGES_SQL = f"WITH {sql.HISTORY}, {sql.GRAPH} SELECT * FROM edges"


def graph_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Return each node's event count, first and last event times, and its ID's role count."""
    return graph_reports.vertex_occurrence_stats(
        read_table(spark, tables, "event_history")
    )


GRAPH_VERTICES_SQL = f"""
WITH {sql.HISTORY}, {sql.GRAPH}
SELECT node_id, node_type, count(*) AS nb_events, min(event_time) AS first_seen,
       max(event_time) AS last_seen, (count(*) OVER (PARTITION BY node_id))::INT AS nb_roles
FROM sightings GROUP BY node_id, node_type
"""


def top_connected_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Find the 80 most connected users, sellers and products straight from the history."""
    history = read_table(spark, tables, "event_history")
    return view.rank_top_nodes(graph.degree_centrality(history))


TOP_CONNECTED_NODES_SQL = f"""
WITH {sql.HISTORY}, {sql.GRAPH}
SELECT (row_number() OVER (ORDER BY total_degree DESC, node_id, node_type))::INT AS node_rank, *
FROM central QUALIFY node_rank <= 80
"""


def top_connected_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Find the weighted edges among the 80 most connected nodes straight from the history."""
    return view.build_top_node_edges(read_table(spark, tables, "event_history"))


TOP_CONNECTED_EDGES_SQL = (
    f"WITH {sql.HISTORY}, {sql.GRAPH}, {sql.TOP_EDGES} FROM top_edges"
)


def rebuild_graph_snapshot(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Rebuild the graph from the full history as a JSON snapshot; return the published nodes.

    If ``tables`` is an application's root and ``store`` is its graph directory, the application's
    stream can resume after the rebuild.
    """
    graph_store = GraphStore(
        spark, store or allocate_scratch_dir(spark, "graph").path, file_format="json"
    )
    is_live = resolve_table_location(spark, tables, "event_history").name == "history"
    if (
        is_live
        and graph_store.root.qualified()
        == (Location(spark, tables) / "graph").qualified()
    ):
        LiveGraph(spark, tables, file_format="json").rebuild()
    else:
        graph_store.rebuild(read_table(spark, tables, "event_history"))
    return graph_store.snapshot().graph.nodes


REBUILD_GRAPH_SNAPSHOT_SQL = f"WITH {sql.HISTORY}, {sql.GRAPH} SELECT * FROM central"


def merge_graph_edges(
    spark: SparkSession, tables: str, store: str | None = None, piece: str | None = None
) -> DataFrame:
    """Upsert the history into the stored weighted edges; return the new version.

    ``piece`` is the source ID of the input history and defaults to its qualified path. Set it when
    the same path is reused for different histories with overlapping batch IDs.
    """
    return upsert_edges(
        store or allocate_scratch_dir(spark, "edges").path,
        initial=read_table(spark, tables, "graph_edges"),
        history=read_table(spark, tables, "event_history"),
        source=piece
        or resolve_table_location(spark, tables, "event_history").qualified(),
    )


_MERGED_EDGES_CTE = """
merged AS (
    SELECT src, dst, edge_type, sum(weight)::BIGINT AS weight,
           CASE WHEN count(*) > 1 THEN 'updated' ELSE min(change) END AS change_type
    FROM (SELECT *, 'inserted' AS change FROM edges
          UNION ALL SELECT src, dst, edge_type, weight, 'unchanged' FROM graph_edges)
    WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst, edge_type
)"""

MERGE_GRAPH_EDGES_SQL = (
    f"WITH {sql.HISTORY}, {sql.GRAPH}, {_MERGED_EDGES_CTE} SELECT * FROM merged"
)


def merge_graph_degrees(
    spark: SparkSession, tables: str, store: str | None = None, piece: str | None = None
) -> DataFrame:
    """Upsert the history into the stored graph; return the published nodes with updated degrees.

    See :func:`merge_graph_edges` for ``piece``.
    """
    return upsert_graph(
        store or allocate_scratch_dir(spark, "graph").path,
        initial=read_graph(spark, tables),
        history=read_table(spark, tables, "event_history"),
        source=piece
        or resolve_table_location(spark, tables, "event_history").qualified(),
    ).nodes


MERGE_GRAPH_DEGREES_SQL = f"""
WITH {sql.HISTORY}, {sql.GRAPH}, {_MERGED_EDGES_CTE}, vertices AS (
    SELECT node_id, node_type, bool_and(is_new) AS is_new
    FROM (SELECT node_id, node_type, true AS is_new FROM nodes
          UNION ALL SELECT node_id, node_type, false FROM graph_nodes)
    WHERE node_id IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT *, (SELECT count(*) FROM merged WHERE dst = node_id) AS in_degree,
           (SELECT count(*) FROM merged WHERE src = node_id) AS out_degree
    FROM vertices
)
SELECT node_id, node_type, in_degree, out_degree, in_degree + out_degree AS total_degree, is_new
FROM counted
"""


def export_graph_layers(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Write the published graph as one layer per edge type and node type; return layer sizes."""
    layer_store = LayerStore(spark, store or allocate_scratch_dir(spark, "layers").path)
    layer_store.write(read_graph(spark, tables))
    return view.compute_layer_sizes(layer_store.read())


EXPORT_GRAPH_LAYERS_SQL = """
SELECT 'edge' AS kind, edge_type AS layer, count(*) AS nb_rows, count(DISTINCT src) AS nb_ids,
       sum(weight)::BIGINT AS total_weight
FROM graph_edges GROUP BY edge_type
UNION ALL
SELECT 'node', node_type, count(*), count(DISTINCT node_id), NULL
FROM graph_nodes WHERE node_type IN ('user', 'seller', 'product') GROUP BY node_type
"""


def audit_graph_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Check the published graph for missing nodes, wrong degrees, and unknown or multiple roles."""
    return audit.find_graph_issues(read_graph(spark, tables))


AUDIT_GRAPH_SNAPSHOT_SQL = """
WITH ids AS (
    SELECT node_id, (SELECT count(*) FROM graph_edges WHERE dst = node_id) AS edges_in,
           (SELECT count(*) FROM graph_edges WHERE src = node_id) AS edges_out
    FROM (SELECT node_id FROM graph_nodes UNION SELECT unnest([src, dst]) FROM graph_edges)
), issues AS (
    SELECT node_id, 'missing_node' AS issue FROM ids ANTI JOIN graph_nodes USING (node_id)
    UNION SELECT node_id, 'several_roles' FROM graph_nodes GROUP BY node_id HAVING count(*) > 1
    UNION SELECT node_id, 'unknown_role' FROM graph_nodes
          WHERE coalesce(node_type, '') NOT IN ('user', 'seller', 'product')
    UNION SELECT node_id, 'wrong_degree' FROM graph_nodes JOIN ids USING (node_id)
          WHERE in_degree IS DISTINCT FROM edges_in OR out_degree IS DISTINCT FROM edges_out
             OR total_degree IS DISTINCT FROM edges_in + edges_out
)
SELECT node_id, issue, edges_in, edges_out FROM issues JOIN ids USING (node_id)
"""


def repair_graph_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute the published nodes' degrees from the edges and add any missing nodes."""
    return audit.repair_nodes(read_graph(spark, tables))


REPAIR_GRAPH_NODES_SQL = """
WITH ends AS (
    SELECT src AS node_id, if(edge_type = 'PROPOSE', 'seller', 'user') AS node_type FROM graph_edges
    UNION SELECT dst, 'product' FROM graph_edges
), vertices AS (
    SELECT node_id, node_type, false AS is_new FROM graph_nodes
    UNION ALL SELECT *, true FROM ends ANTI JOIN graph_nodes USING (node_id)
), counted AS (
    SELECT *, (SELECT count(*) FROM graph_edges WHERE dst = node_id) AS in_degree,
           (SELECT count(*) FROM graph_edges WHERE src = node_id) AS out_degree
    FROM vertices WHERE node_id IS NOT NULL
)
SELECT node_id, node_type, is_new, in_degree, out_degree, in_degree + out_degree AS total_degree
FROM counted
"""


def graph_growth_by_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Return new and cumulative node and edge counts per batch."""
    return graph_reports.growth_by_batch(read_table(spark, tables, "event_history"))


GRAPH_GROWTH_BY_BATCH_SQL = f"""
WITH {sql.HISTORY}, {sql.GRAPH},
node_births AS (SELECT min(batch_id) AS born FROM sightings GROUP BY node_id, node_type),
edge_births AS (SELECT min(batch_id) AS born FROM occurrences GROUP BY src, dst, edge_type),
batches AS (
    SELECT *, (SELECT count(*) FROM node_births WHERE born = batch_id) AS new_nodes,
           (SELECT count(*) FROM edge_births WHERE born = batch_id) AS new_edges
    FROM (SELECT batch_id, count(*) AS nb_events FROM events GROUP BY ALL)
)
SELECT *, (sum(new_nodes) OVER (ORDER BY batch_id))::BIGINT AS nb_nodes,
       (sum(new_edges) OVER (ORDER BY batch_id))::BIGINT AS nb_edges
FROM batches
"""


def daily_top_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the ranking: the 80 most connected nodes at the end of each day."""
    return graph_reports.top_nodes_by_day(read_table(spark, tables, "event_history"))


DAILY_TOP_NODES_SQL = f"""
WITH {sql.HISTORY}, {sql.GRAPH},
dates AS (SELECT DISTINCT event_time::DATE AS as_of_date FROM events),
ends AS (
    SELECT unnest([src, dst]) AS node_id, min(event_time::DATE) AS born
    FROM occurrences GROUP BY src, dst, edge_type
), degrees AS (
    SELECT as_of_date, node_id, count(*) AS degree
    FROM dates JOIN ends ON born <= as_of_date GROUP BY ALL
), standing AS (
    SELECT as_of_date, node_id, node_type, coalesce(degree, 0) AS total_degree
    FROM (SELECT node_id, node_type, min(event_time::DATE) AS born FROM sightings GROUP BY ALL)
    JOIN dates ON born <= as_of_date LEFT JOIN degrees USING (as_of_date, node_id)
)
SELECT as_of_date, (row_number() OVER ranking)::INT AS node_rank, node_id, node_type, total_degree
FROM standing
WINDOW ranking AS (PARTITION BY as_of_date ORDER BY total_degree DESC, node_id, node_type)
QUALIFY node_rank <= 80
"""


def node_activity_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Return the degree, neighbour count and edge weights by type for each node ID."""
    return graph_reports.compute_activity_metrics(
        read_table(spark, tables, "event_history")
    )


NODE_ACTIVITY_MEASURES_SQL = f"""
WITH {sql.HISTORY}, {sql.GRAPH}
SELECT node_id, count(DISTINCT other) AS nb_neighbours, count(*) AS total_degree,
       sum(weight)::BIGINT AS total_weight,
       sum(if(edge_type = 'AIME', weight, 0))::BIGINT AS like_weight,
       sum(if(edge_type = 'VOUT', weight, 0))::BIGINT AS intent_weight,
       sum(if(edge_type = 'ACHAT', weight, 0))::BIGINT AS purchase_weight,
       sum(if(edge_type = 'PROPOSE', weight, 0))::BIGINT AS offer_weight
FROM (SELECT unnest([src, dst]) AS node_id, unnest([dst, src]) AS other, * FROM edges)
GROUP BY node_id
"""


def degree_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Return a histogram of total degree for each node type."""
    history = read_table(spark, tables, "event_history")
    return graph_reports.degree_histogram(graph.degree_centrality(history))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {sql.HISTORY}, {sql.GRAPH}
SELECT node_type, total_degree, count(*) AS nb_nodes, max(share) AS share_at_least
FROM (SELECT *, cume_dist() OVER (PARTITION BY node_type ORDER BY total_degree DESC) AS share
      FROM central)
GROUP BY ALL
"""


def top_products_per_category(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten products by in-degree in each category."""
    return graph_reports.top_products_by_category(
        read_table(spark, tables, "event_history")
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {sql.HISTORY}, {sql.GRAPH}, categories AS (
    SELECT product_id, product_cat FROM events WHERE product_cat IS NOT NULL
    GROUP BY product_id, product_cat
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, product_cat) = 1
)
SELECT product_cat, (row_number() OVER ranking)::INT AS product_rank, node_id AS product_id,
       in_degree
FROM nodes LEFT JOIN categories ON node_id = categories.product_id WHERE node_type = 'product'
WINDOW ranking AS (PARTITION BY product_cat ORDER BY in_degree DESC, node_id)
QUALIFY product_rank <= 10
"""
