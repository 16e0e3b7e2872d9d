"""Store the graph as separately readable layers: edges partitioned by type and nodes by role."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.operators.graph import Graph
from marketgraph.operators.view import filter_nodes_by_type
from marketgraph.schemas import PUBLISHED_EDGE_NAMES, PUBLISHED_NODE_NAMES, ROLES
from marketgraph.sources.snapshots import EDGES, NODES
from marketgraph.sources.versions import Table, VersionedTables

_NODE_LAYERS = Table(
    "nodes", NODES.schema, stored_names=PUBLISHED_NODE_NAMES, partition_by=("type",)
)
_EDGE_LAYERS = Table(
    "edges",
    f"{EDGES.schema}, layer string",
    stored_names=PUBLISHED_EDGE_NAMES,
    partition_by=("layer",),
)


class LayerStore:
    """Graph layers stored under one root. Reading a single layer scans only its partition."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._store = VersionedTables(spark, root, _NODE_LAYERS, _EDGE_LAYERS)

    def write(self, graph: Graph) -> None:
        """Publish all edges and the nodes of the three known roles, replacing existing layers."""
        nodes = filter_nodes_by_type(graph.nodes, *ROLES)
        edges = graph.edges.withColumn(
            "layer", _layer_partition_value(F.col("edge_type"))
        )
        part = self._store.new_part()
        self._store.write(part, _NODE_LAYERS, nodes.hint("rebalance", "node_type"))
        self._store.write(part, _EDGE_LAYERS, edges.hint("rebalance", "layer"))
        self._store.publish(part, batch_id=None, replace=True)

    def read(self) -> Graph:
        """Read all layers as a single graph."""
        return Graph(
            self._store.read(_NODE_LAYERS), self._store.read(_EDGE_LAYERS).drop("layer")
        )

    def nodes(self, role: str) -> DataFrame:
        """Read the nodes with the given role."""
        return filter_nodes_by_type(self._store.read(_NODE_LAYERS), role)

    def edges(self, edge_type: str | None) -> DataFrame:
        """Read the edges of the given type."""
        partition_value = _layer_partition_value(F.lit(edge_type).cast("string"))
        return (
            self._store.read(_EDGE_LAYERS)
            .filter(F.col("layer") == partition_value)
            .drop("layer")
        )


def _layer_partition_value(edge_type: Column) -> Column:
    """Build a partition value from a readable prefix and an MD5 hash of the edge type.

    The raw type is unsafe: Spark writes null and the empty string to the same partition, some file
    systems are case-insensitive, and all limit file name length.
    """
    prefix = F.regexp_extract(edge_type, r"^\w{0,32}", 0)
    return F.coalesce(F.concat(prefix, F.lit("-"), F.md5(edge_type)), F.lit("untyped"))
