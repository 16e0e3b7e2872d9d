"""Readers for input tables at ``<folder>/<name>.parquet``, each a Parquet file or directory.

The root of a running application can also be used as the folder, to read its history and graph.
"""

from pyspark.sql import DataFrame, SparkSession

from marketgraph.operators.graph import Graph
from marketgraph.schemas import TABLE_SCHEMAS
from marketgraph.sources.empty import create_empty_df
from marketgraph.sources.folders import Location
from marketgraph.sources.history import HistoryStore
from marketgraph.sources.snapshots import GraphStore

# Store directory for each table, relative to the application root.
_LIVE_STORE_DIRS = {
    "event_history": "history",
    "graph_nodes": "graph",
    "graph_edges": "graph",
}


def get_table_path(folder: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def resolve_table_location(spark: SparkSession, folder: str, name: str) -> Location:
    """Return the table's Parquet path or, under an application root, its store directory."""
    table_path = Location(spark, get_table_path(folder, name))
    if name not in _LIVE_STORE_DIRS or table_path.exists():
        return table_path
    store_path = Location(spark, folder) / _LIVE_STORE_DIRS[name]
    return store_path if store_path.exists() else table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its predefined schema, without schema inference."""
    location = resolve_table_location(spark, folder, name)
    if location.name == "history":
        return HistoryStore(spark, location.path).read()
    if location.name == "graph":
        if snapshot := GraphStore(spark, location.path).snapshot():
            return (
                snapshot.graph.nodes if name == "graph_nodes" else snapshot.graph.edges
            )
        return create_empty_df(spark, TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(location.path)


def read_graph(spark: SparkSession, folder: str) -> Graph:
    """Read the published nodes and edges. For an application root, both come from one snapshot."""
    location = resolve_table_location(spark, folder, "graph_nodes")
    if location.name == "graph" and (
        snapshot := GraphStore(spark, location.path).snapshot()
    ):
        return snapshot.graph
    return Graph(
        read_table(spark, folder, "graph_nodes"),
        read_table(spark, folder, "graph_edges"),
    )


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a stream. All files present at startup form the first micro-batch."""
    # The file source requires a directory or a glob, so pass the name as a glob pattern.
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(folder, f"{{{name}}}")
    )
