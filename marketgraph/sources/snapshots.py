"""Versioned graph snapshots: nodes, edges and a batch id, published atomically."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketgraph import schemas
from marketgraph.operators import graph, merging
from marketgraph.operators.graph import Graph
from marketgraph.session import limit_partition_size, settings
from marketgraph.sources.pieces import GRAPH_COLUMNS, Intake, checksum
from marketgraph.sources.scratch import ScratchSpace, temporary_work
from marketgraph.sources.versions import DENSE_FILES, Table, Version, VersionedTables


def _aggregate_max_degrees(nodes: DataFrame) -> DataFrame:
    degree_cols = ("in_degree", "out_degree", "total_degree")
    return nodes.groupBy(*schemas.NODE_KEY).agg(
        *(F.max(name).alias(name) for name in degree_cols)
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*schemas.EDGE_KEY).agg(F.sum("weight").alias("weight"))


# Degrees never decrease, so the maximum is the current value. Weights are summed across parts.
NODES = Table(
    "nodes",
    schemas.NODE_SCHEMA,
    _aggregate_max_degrees,
    schemas.PUBLISHED_NODE_NAMES,
    order=("node_id",),
)
EDGES = Table(
    "edges",
    schemas.EDGE_SCHEMA,
    _sum_edge_weights,
    schemas.PUBLISHED_EDGE_NAMES,
    order=("src", "dst"),
)

# A merge writes the same tables with one extra column each, which other readers ignore.
MERGED_NODES = Table(
    "nodes", f"{NODES.schema}, is_new boolean", stored_names=NODES.stored_names
)
MERGED_EDGES = Table(
    "edges", f"{EDGES.schema}, change_type string", stored_names=EDGES.stored_names
)


@dataclass(frozen=True)
class Snapshot:
    """A consistent state of the graph and the id of the last event batch it includes."""

    batch_id: int | None
    graph: Graph


class GraphStore(VersionedTables):
    """Versioned storage for one graph, in Parquet or JSON Lines format.

    A version built from events has the following metadata in ``notes``:

    - ``sizes``: the node and edge counts shown in the viewer.
    - ``streamed``: the last batch of the application's own stream included in the graph, or None
      if it includes none. ``batch_id`` is only a label, since the batch ids of an external history
      are unrelated to those of the stream.
    - ``checksum``: the checksum of the edges derived from all included events.
    - ``base``: the version number of the last full overwrite.
    """

    def __init__(self, spark: SparkSession, root: str, **options) -> None:
        super().__init__(spark, root, NODES, EDGES, **options)

    def snapshot(self) -> Snapshot | None:
        """Return the latest snapshot, or None if nothing has been published."""
        version = self.latest()
        if version is None:
            return None
        return Snapshot(
            version.batch_id,
            Graph(self.read(NODES, version), self.read(EDGES, version)),
        )

    def streamed(self) -> int | None:
        """Return the application's last streaming batch id included in the latest version."""
        version = self.latest()
        return version.notes.get("streamed") if version else None

    def rebuild(self, history: DataFrame, streamed: int | None = None) -> Version:
        """Rebuild and publish the graph from a full history, tagged with its maximum batch id.

        The current graph stays readable until the new one is complete. For the application's own
        history, ``streamed`` is the stream's last batch id. An external history either contains
        exactly the events of the current graph, or is assumed to contain none of the application's
        events, which the stream then backfills. In the latter case, batch ids that overlap the
        stream's are ambiguous and raise ``ValueError``.
        """
        if streamed is None and (last_streamed_id := self.streamed()) is not None:
            edges = graph.raw_edges_with_roles(history, "batch_id")
            history_checksum, has_overlap = edges.agg(
                checksum(*schemas.EDGE_KEY),
                F.bool_or(F.col("batch_id").between(0, last_streamed_id)),
            ).first()
            if int(history_checksum) == self.latest().notes["checksum"]:
                streamed = last_streamed_id
            elif has_overlap:
                raise ValueError(
                    f"cannot tell which of the events streamed into {self.root.path} this history "
                    "holds; load it into the application's history and rebuild from that"
                )
        spark = history.sparkSession
        # Each event produces two edges.
        with limit_partition_size(spark, 2 * history.count()), settings(
            spark, DENSE_FILES
        ):
            return self._add(history, streamed, onto=None)

    def add_batch(self, events: DataFrame, batch_id: int) -> Version:
        """Add the stream's events up to ``batch_id`` and publish, unless already included.

        Writes only the events' edges and the affected nodes, and reads only the stored rows near
        their keys.
        """
        previous = self.latest()
        if previous and "sizes" not in previous.notes:
            raise ValueError(
                "batches can only be added to a graph that was built from events"
            )
        if (
            last_streamed_id := self.streamed()
        ) is not None and last_streamed_id >= batch_id:
            return previous
        return self._add(
            events.withColumn("batch_id", F.lit(batch_id)), batch_id, onto=previous
        )

    def _add(
        self, events: DataFrame, streamed: int | None, onto: Version | None
    ) -> Version:
        previous_notes = (
            onto.notes
            if onto
            else {"sizes": {}, "checksum": 0, "base": self.next_number()}
        )
        part = self.new_part()
        batch_metrics = Observation()
        size_metrics = Observation()
        # Tasks before a shuffle may run twice, which inflates an observed sum but not a maximum.
        max_batch_id = F.max("batch_id").alias("last")
        observed_events = events.select(*GRAPH_COLUMNS, "batch_id").observe(
            batch_metrics, max_batch_id
        )
        stored_graph = Graph(self.scan(NODES, onto), self.scan(EDGES, onto))
        with temporary_work():
            batch_edges, edge_metrics = ScratchSpace(self.spark, "ties").save_measuring(
                graph.aggregate_edges_with_roles(observed_events).sortWithinPartitions(
                    *EDGES.order
                ),
                ties=F.count("*"),
                checksum=checksum(*schemas.EDGE_KEY, times=F.col("weight")),
            )
            self.write(part, EDGES, graph.build_graph_from_edges(batch_edges).edges)
            if onto:
                stored_graph = merging.prune_graph_for_batch(
                    stored_graph,
                    batch_edges,
                    edge_metrics["ties"],
                    previous_notes["sizes"]["nb_edges"],
                )
            new_node_type = F.when(F.col("is_new"), F.col("node_type"))
            nodes = merging.compute_node_updates(stored_graph, batch_edges).observe(
                size_metrics,
                *(
                    F.count_if(new_node_type == role).alias(f"nb_{role}s")
                    for role in schemas.ROLES
                ),
                F.count_if("is_new").alias("nb_nodes"),
                F.sum("new_edges").alias("nb_edges"),
            )
            self.write(part, NODES, nodes)
        batch_id = batch_metrics.get["last"] if edge_metrics["ties"] else None
        notes = {
            "sizes": {
                key: previous_notes["sizes"].get(key, 0) + (n or 0)
                for key, n in size_metrics.get.items()
            },
            "streamed": streamed,
            "checksum": previous_notes["checksum"] + int(edge_metrics["checksum"]),
            "base": previous_notes["base"],
        }
        return self.publish(part, batch_id, replace=onto is None, notes=notes)


def upsert_edges(
    root: str, initial: DataFrame, history: DataFrame, source: str
) -> DataFrame:
    """Upsert a history into the edge table at ``root`` as a new version, and return the table.

    ``initial`` seeds the table when ``root`` is empty. Each version tracks ingestion progress per
    ``source``, the name of the history. Retries are therefore idempotent, later runs add only new
    batches, and a source whose previously merged batches have changed is rejected.
    """
    store = VersionedTables(history.sparkSession, root, MERGED_EDGES)
    previous = store.latest()
    if pending := _get_unmerged_events(previous, history, source):
        (events, progress), part = pending, store.new_part()
        stored_edges = store.read(EDGES, previous) if previous else initial
        batch_edges = graph.raw_edges(events, F.lit(1).alias("weight"))
        store.write(part, MERGED_EDGES, merging.merge_edges(stored_edges, batch_edges))
        store.publish(
            part, progress[source].last_batch, replace=True, notes={"merged": progress}
        )
    return store.read(MERGED_EDGES)


def upsert_graph(root: str, initial: Graph, history: DataFrame, source: str) -> Graph:
    """Upsert nodes and edges as one snapshot, with the semantics of :func:`upsert_edges`.

    Once identified, the new events are read only once for both tables.
    """
    store = GraphStore(history.sparkSession, root)
    previous = store.latest()
    if pending := _get_unmerged_events(previous, history, source):
        (events, progress), part = pending, store.new_part()
        stored_graph = store.snapshot().graph if previous else initial
        with temporary_work():
            batch_edges = ScratchSpace(store.spark, "ties").save(
                graph.aggregate_edges_with_roles(events)
            )
            edges = merging.merge_edges(
                stored_graph.edges, graph.build_graph_from_edges(batch_edges).edges
            )
            edges = store.write(part, MERGED_EDGES, edges)
            store.write(
                part,
                MERGED_NODES,
                merging.merge_nodes(stored_graph.nodes, batch_edges, edges),
            )
        store.publish(
            part, progress[source].last_batch, replace=True, notes={"merged": progress}
        )
    return Graph(store.read(MERGED_NODES), store.read(MERGED_EDGES))


def _get_unmerged_events(
    previous: Version | None, history: DataFrame, source: str
) -> tuple[DataFrame, dict] | None:
    """Return the unmerged events and the updated per-source progress, or None if up to date."""
    if previous and "merged" not in previous.notes:
        raise ValueError(
            "this graph was not made by merging; pass it as the initial one instead"
        )
    progress = previous.notes["merged"] if previous else {}
    pending = Intake(*progress.get(source, ())).take(history, source)
    if previous and not pending:
        return None
    events, source_progress = pending or (history, Intake())
    return events, {**progress, source: source_progress}
