"""Jobs over snapshots of single-file JSON graph documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.operators import documents
from marketgraph.sources.documents import load_latest_documents
from marketgraph.sources.scratch import allocate_scratch_dir
from marketgraph.sources.tables import read_table

_DOCUMENTS_CTE = """
readable AS MATERIALIZED (
    SELECT * FROM snapshot_docs
    WHERE CASE WHEN json_valid(doc_text) THEN json_type(doc_text) = 'OBJECT' END
), docs AS (
    SELECT run_id, snapshot_id, saved_at, (doc_text ->> 'batch_id')::BIGINT AS batch_id,
           json_extract(doc_text, '$.nodes[*]') AS nodes,
           json_extract(doc_text, '$.edges[*]') AS edges
    FROM readable
), node_entries AS (
    SELECT snapshot_id, place, entry ->> 'id' AS node_id, entry ->> 'type' AS entry_type,
           (entry ->> 'inDegree')::BIGINT AS in_degree,
           (entry ->> 'outDegree')::BIGINT AS out_degree,
           (entry ->> 'count')::BIGINT AS total_degree
    FROM (SELECT *, unnest(nodes) AS entry, generate_subscripts(nodes, 1) AS place FROM docs)
), edge_entries AS (
    SELECT snapshot_id, entry ->> 'source' AS src, entry ->> 'target' AS dst,
           entry ->> 'type' AS entry_type, (entry ->> 'weight')::BIGINT AS weight
    FROM (SELECT snapshot_id, unnest(edges) AS entry FROM docs)
)"""


def dashboard_document_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute dashboard metrics for every snapshot, tolerating missing and malformed documents."""
    return documents.summarise_documents(read_table(spark, tables_dir, "snapshot_docs"))


DASHBOARD_DOCUMENT_REFRESH_SQL = f"""
WITH {_DOCUMENTS_CTE}, visible AS (
    SELECT snapshot_id, node_id FROM node_entries WHERE node_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_id ORDER BY coalesce(total_degree, 0) DESC, place) <= 80
), drawn AS (
    SELECT e.snapshot_id FROM edge_entries e
    SEMI JOIN visible a ON a.snapshot_id = e.snapshot_id AND a.node_id = src
    SEMI JOIN visible b ON b.snapshot_id = e.snapshot_id AND b.node_id = dst
), roles AS (
    SELECT snapshot_id AS id, entry_type AS role FROM node_entries
), counted AS (
    SELECT snapshot_id, batch_id,
           (SELECT count(*) FROM roles WHERE id = snapshot_id AND role = 'user') AS nb_users,
           (SELECT count(*) FROM roles WHERE id = snapshot_id AND role = 'seller') AS nb_sellers,
           (SELECT count(*) FROM roles WHERE id = snapshot_id AND role = 'product') AS nb_products,
           len(edges) AS nb_edges,
           (SELECT count(*) FROM visible v WHERE v.snapshot_id = docs.snapshot_id) AS visible_nodes,
           (SELECT count(*) FROM drawn d WHERE d.snapshot_id = docs.snapshot_id) AS visible_edges
    FROM docs
)
SELECT snapshot_id, nb_edges IS NOT NULL AS has_data, counted.* EXCLUDE (snapshot_id)
FROM snapshot_docs LEFT JOIN counted USING (snapshot_id)
"""


def load_latest_snapshots(
    spark: SparkSession, tables_dir: str, store: str | None = None
) -> DataFrame:
    """Load each run's latest valid document into node and edge tables and return their union."""
    nodes, edges = load_latest_documents(
        read_table(spark, tables_dir, "snapshot_docs"),
        store or allocate_scratch_dir(spark, "runs").path,
    )
    entries = nodes.withColumns(
        {"kind": F.lit("node"), "entry_type": nodes.node_type}
    ).unionByName(
        edges.withColumns({"kind": F.lit("edge"), "entry_type": edges.edge_type}),
        allowMissingColumns=True,
    )
    return entries.select(
        *(
            "run_id",
            "snapshot_id",
            "batch_id",
            "kind",
            "node_id",
            "src",
            "dst",
            "entry_type",
        ),
        *("in_degree", "out_degree", "total_degree", "weight"),
    )


LOAD_LATEST_SNAPSHOTS_SQL = f"""
WITH {_DOCUMENTS_CTE}, latest AS (
    SELECT run_id, snapshot_id, batch_id FROM docs
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY saved_at DESC, snapshot_id DESC) = 1
)
SELECT run_id, snapshot_id, batch_id, kind, node_id, src, dst, entry_type, in_degree, out_degree,
       total_degree, weight
FROM latest JOIN (SELECT 'node' AS kind, * FROM node_entries
                  UNION ALL BY NAME SELECT 'edge' AS kind, * FROM edge_entries) USING (snapshot_id)
"""


def diff_snapshot_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the edges added, removed or reweighted between a run's consecutive snapshots."""
    return documents.edge_changes(read_table(spark, tables_dir, "snapshot_docs"))


DIFF_SNAPSHOT_DOCUMENTS_SQL = f"""
WITH {_DOCUMENTS_CTE}, pairs AS (
    SELECT run_id, snapshot_id,
           lag(snapshot_id) OVER (PARTITION BY run_id ORDER BY saved_at, snapshot_id)
               AS previous_snapshot_id
    FROM docs QUALIFY previous_snapshot_id IS NOT NULL
), weights AS (
    SELECT snapshot_id AS id, [src, dst, entry_type] AS edge,
           sum(coalesce(weight, 0))::BIGINT AS weight
    FROM edge_entries WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT pairs.*, edge, weight AS old_weight FROM pairs JOIN weights ON id = previous_snapshot_id
), later AS (
    SELECT pairs.*, edge, weight AS new_weight FROM pairs JOIN weights ON id = snapshot_id
)
SELECT run_id, snapshot_id, previous_snapshot_id, edge[1] AS src, edge[2] AS dst,
       edge[3] AS edge_type,
       CASE WHEN old_weight IS NULL THEN 'added' WHEN new_weight IS NULL THEN 'removed'
            ELSE 'reweighted' END AS change_type, old_weight, new_weight
FROM earlier FULL JOIN later USING (run_id, snapshot_id, previous_snapshot_id, edge)
WHERE old_weight IS DISTINCT FROM new_weight
"""
