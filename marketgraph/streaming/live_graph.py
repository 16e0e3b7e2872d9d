"""Incrementally update the event history and the published graph as events arrive.

No watermark is applied, so late events always reach the history and the graph.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketgraph.sources.folders import Location
from marketgraph.sources.history import HistoryStore
from marketgraph.sources.snapshots import GraphStore
from marketgraph.sources.versions import Version
from marketgraph.streaming.sinks import (
    TRIGGER_EVERY_FIVE_SECONDS,
    Trigger,
    create_checkpointed_writer,
)

log = logging.getLogger(__name__)


class HistoryWriter:
    """Appends a stream of events to ``<root>/history``, writing each batch exactly once."""

    def __init__(self, spark: SparkSession, root: str, **options) -> None:
        self._root = Location(spark, root)
        self.history = HistoryStore(spark, (self._root / "history").path, **options)

    def follow(
        self,
        events: DataFrame,
        trigger: Trigger = TRIGGER_EVERY_FIVE_SECONDS,
        then: Callable[[DataFrame, int], None] = lambda stored_events, batch_id: None,
    ) -> StreamingQuery:
        """Start or resume the streaming query on ``events``.

        The ``then`` callback receives the stored events and the id of each non-empty batch.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not batch_df.isEmpty():
                then(self.history.append(batch_df, batch_id), batch_id)

        writer = create_checkpointed_writer(
            events, self._root, trigger, has_output=not self.history.is_empty()
        )
        return writer.foreachBatch(write_batch).start()


class LiveGraph:
    """Maintains the history and publishes a graph snapshot to ``<root>/graph`` after each batch."""

    def __init__(self, spark: SparkSession, root: str, **options) -> None:
        self._writer = HistoryWriter(
            spark, root, **{**options, "file_format": "parquet"}
        )
        self.history = self._writer.history
        self.store = GraphStore(
            spark, (Location(spark, root) / "graph").path, **options
        )

    def follow(
        self,
        events: DataFrame,
        trigger: Trigger = TRIGGER_EVERY_FIVE_SECONDS,
        on_publish: Callable[[], object] = lambda: None,
    ) -> StreamingQuery:
        """Start or resume the query. ``on_publish`` runs after each snapshot and again on replay.

        If the graph lags this history, for example after a rebuild from other events, the missing
        events are backfilled with the next batch.
        """

        def publish_batch(stored_events: DataFrame, batch_id: int) -> None:
            pending_events = stored_events
            last_streamed_id = self.store.streamed()
            if last_streamed_id is None:
                pending_events = self.history.read(batch_id)
            elif last_streamed_id < batch_id - 1:
                pending_events = self.history.since(last_streamed_id, batch_id)
            sizes = self.store.add_batch(pending_events, batch_id).notes["sizes"]
            log.info(
                "batch %d: %d nodes, %d edges",
                batch_id,
                sizes["nb_nodes"],
                sizes["nb_edges"],
            )
            on_publish()

        return self._writer.follow(events, trigger, then=publish_batch)

    def rebuild(self) -> Version:
        """Rebuild the graph from the full history. The stream must be stopped."""
        last_batch_id = self.history.last_batch()
        return self.store.rebuild(
            self.history.read(last_batch_id), streamed=last_batch_id
        )

    def load(self, external_history: DataFrame, source: str) -> Version:
        """Import an external history and rebuild the graph. The stream must be stopped."""
        self.history.load(external_history, source)
        return self.rebuild()
