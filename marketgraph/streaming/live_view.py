"""Keep the viewer's tables in sync with a published graph."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.operators import layout, view
from marketgraph.operators.graph import Graph
from marketgraph.operators.pruning import build_in_filter
from marketgraph.sources.snapshots import EDGES, NODES, GraphStore, Snapshot
from marketgraph.sources.versions import Table, Version

log = logging.getLogger(__name__)

MARKERS = Table(
    "markers",
    "node_id string, node_type string, ring_x double, ring_y double, x double, y double, "
    "marker_size int, label string",
)
SEGMENTS = Table(
    "segments", f"{EDGES.schema}, x0 double, y0 double, x1 double, y1 double"
)
COUNTERS = Table(
    "counters",
    "nb_users bigint, nb_sellers bigint, nb_products bigint, nb_nodes bigint, nb_edges bigint",
)


class LiveView:
    """A materialized view of a graph's top ``k`` nodes by degree and the edges between them."""

    def __init__(
        self, source: GraphStore, root: str, k: int = view.MAX_VISIBLE_NODES, **options
    ) -> None:
        self._source = source
        self._k = k
        self.store = GraphStore(source.spark, root, **options)

    def refresh(self) -> Snapshot | None:
        """Refresh the view from the latest source snapshot. Return None if there is no data yet."""
        source_version = self._source.latest()
        view_version = self.store.latest()
        if source_version is None:
            log.info("no graph has been published yet")
            return None
        if (
            view_version is None
            or view_version.notes["source_version"] != source_version.number
        ):
            part = self.store.new_part()
            top_nodes = view.top_nodes(
                self.contenders(source_version, view_version), self._k
            )
            nodes = self.store.write(part, NODES, top_nodes)
            node_ids = [row.node_id for row in nodes.collect()]
            visible_edges = self._source.scan(EDGES, source_version).filter(
                build_in_filter("src", node_ids) & build_in_filter("dst", node_ids)
            )
            edges = self.store.write(part, EDGES, EDGES.combine(visible_edges))
            self._draw(part, Graph(nodes, edges), source_version)
            notes = {
                "source_version": source_version.number,
                "source_parts": list(source_version.parts),
            }
            self.store.publish(part, source_version.batch_id, replace=True, notes=notes)
        return self.store.snapshot()

    def contenders(
        self, source_version: Version, view_version: Version | None
    ) -> DataFrame:
        """Return the candidate nodes for the top-k ranking.

        Degrees never decrease between rebuilds, so only visible and changed nodes need ranking.
        """
        if view_version is None or view_version.notes[
            "source_version"
        ] < source_version.notes.get("base", source_version.number):
            return self._source.read(NODES, source_version)
        processed_parts = view_version.notes["source_parts"]
        new_parts = {
            name: level
            for name, level in source_version.parts.items()
            if name not in processed_parts
        }
        changed_nodes = self._source.scan(
            NODES, replace(source_version, parts=new_parts)
        )
        return NODES.combine(self.store.scan(NODES, view_version).union(changed_nodes))

    def _draw(self, part: str, visible_graph: Graph, source_version: Version) -> None:
        """Hook for subclasses to write additional tables published with the visible graph."""


class LiveDashboard(LiveView):
    """A view that also publishes its markers, line segments and counters in the same commit."""

    def drawing(self) -> DataFrame:
        """Return the union of the latest version's markers, segments and counters.

        The ``kind`` column identifies each row's table. The result is empty if no version exists.
        """
        version = self.store.latest()
        kind = F.lit("marker").alias("kind")
        combined_df = self.store.read(MARKERS, version).select(kind, "*")
        for name, table in (("segment", SEGMENTS), ("counters", COUNTERS)):
            table_df = self.store.read(table, version).withColumn("kind", F.lit(name))
            combined_df = combined_df.unionByName(table_df, allowMissingColumns=True)
        return combined_df

    def _draw(self, part: str, visible_graph: Graph, source_version: Version) -> None:
        self.store.write(
            part, MARKERS, layout.build_node_view(visible_graph.nodes, self._k)
        )
        self.store.write(part, SEGMENTS, layout.build_edge_view(visible_graph, self._k))
        if sizes := source_version.notes.get("sizes"):
            counter_cols = {
                name: F.lit(size).cast("bigint") for name, size in sizes.items()
            }
            counters = self.store.spark.range(1, numPartitions=1).withColumns(
                counter_cols
            )
        else:
            counters = view.counters(
                Graph(*(self._source.read(t, source_version) for t in (NODES, EDGES)))
            )
        self.store.write(part, COUNTERS, counters)
