"""Load graphs that were saved as single JSON documents into tables."""

from pyspark.sql import DataFrame, SparkSession

from marketgraph.operators.documents import (
    DOCUMENT_FIELDS,
    document_graph,
    latest_documents,
    parse_valid_documents,
)
from marketgraph.operators.graph import Graph
from marketgraph.schemas import EDGE_SCHEMA, NODE_SCHEMA
from marketgraph.sources.folders import Location
from marketgraph.sources.scratch import ScratchSpace
from marketgraph.sources.snapshots import Snapshot
from marketgraph.sources.versions import Table, VersionedTables

_LINEAGE_SCHEMA = "run_id bigint, snapshot_id bigint, batch_id bigint"
_RUN_TABLES = (
    Table("nodes", f"{_LINEAGE_SCHEMA}, {NODE_SCHEMA}"),
    Table("edges", f"{_LINEAGE_SCHEMA}, {EDGE_SCHEMA}"),
)


def read_document(spark: SparkSession, path: str) -> Snapshot | None:
    """Read a snapshot from a JSON file, or return None if it is missing or partially written.

    The content is copied first, so the result stays valid while the file is rewritten in place.
    """
    if not Location(spark, path).exists():
        return None
    raw_df = spark.read.text(path, wholetext=True).toDF("doc_text")
    document = ScratchSpace(spark, "document").save(
        parse_valid_documents(raw_df, *DOCUMENT_FIELDS)
    )
    header = document.select("batch_id").first()
    return (
        None if header is None else Snapshot(header.batch_id, document_graph(document))
    )


def load_latest_documents(documents: DataFrame, root: str) -> Graph:
    """Publish and return the nodes and edges of each run's latest valid document."""
    spark = documents.sparkSession
    store = VersionedTables(spark, root, *_RUN_TABLES)
    scratch = ScratchSpace(spark, "documents")
    latest_df = scratch.save(latest_documents(documents))
    graph = document_graph(latest_df, "run_id", "snapshot_id", "batch_id")
    part = store.new_part()
    stored_graph = Graph(
        *(store.write(part, table, df) for table, df in zip(_RUN_TABLES, graph))
    )
    store.publish(part, batch_id=None, replace=True)
    scratch.discard(latest_df)
    return stored_graph
