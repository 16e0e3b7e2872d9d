"""End-to-end streaming pipeline from raw lines to window statistics, event history and graph."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketgraph.operators.events import parse_events
from marketgraph.operators.view import MAX_VISIBLE_NODES
from marketgraph.sources.folders import Location
from marketgraph.sources.snapshots import EDGES, NODES
from marketgraph.streaming.live_graph import LiveGraph
from marketgraph.streaming.live_view import LiveDashboard
from marketgraph.streaming.sinks import (
    TRIGGER_EVERY_FIVE_SECONDS,
    TRIGGER_IMMEDIATE,
    Trigger,
)
from marketgraph.streaming.window_stats import LiveWindowStats


class Queries(list[StreamingQuery]):
    """Streaming queries that run and stop together."""

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(timeout=1) for query in self]):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. A restart resumes from their checkpoints."""
        for query in self:
            query.stop()


class MarketplaceApp:
    """Manages all streaming outputs under one root. Restarting on the same root resumes them.

    ``file_format`` (``parquet`` or ``json``) applies to the graph and its view. If ``top`` is set,
    a view of that many nodes is refreshed after every snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        file_format: str = "parquet",
        top: int | None = None,
        state_partitions: int | None = None,
        **options,
    ) -> None:
        root_path = Location(spark, root)
        graph_options = {"file_format": file_format, **options}
        self.window_stats = LiveWindowStats(
            spark,
            (root_path / "window_stats").path,
            state_partitions=state_partitions,
            **options,
        )
        self.graph = LiveGraph(spark, root, **graph_options)
        self.view = LiveDashboard(
            self.graph.store,
            (root_path / "view").path,
            top or MAX_VISIBLE_NODES,
            **graph_options,
        )
        self._on_publish = self.view.refresh if top else lambda: None

    def start(
        self, lines: DataFrame, trigger: Trigger | None = None, *, console: bool = False
    ) -> Queries:
        """Start the statistics query and the history and graph query on a ``line_text`` stream.

        Only the statistics drop late events, so they may count fewer events than the graph.
        Without a ``trigger``, they update as fast as possible and the graph every five seconds.
        With ``console``, a third query prints the window rows updated by each batch.
        """
        events, queries = parse_events(lines), Queries()
        try:
            queries.append(
                self.window_stats.follow(events, trigger or TRIGGER_IMMEDIATE)
            )
            graph_trigger = trigger or TRIGGER_EVERY_FIVE_SECONDS
            queries.append(self.graph.follow(events, graph_trigger, self._on_publish))
            if console:
                queries.append(
                    self.window_stats.show(events, trigger or TRIGGER_IMMEDIATE)
                )
        except Exception:
            queries.stop()
            raise
        return queries

    def reclaimable(self) -> list[Location]:
        """List the paths left by earlier runs and compactions that readers no longer need."""
        stats_store = self.window_stats.table.store
        stores = stats_store, self.graph.history, self.graph.store, self.view.store
        return [path for store in stores for path in store.reclaimable()]

    def summary(self) -> DataFrame:
        """Return one row of counts and totals for reconciling the outputs."""
        store, one = self.graph.store, F.lit(1)
        version = store.latest()
        outputs = [
            self.graph.history.read().select(one.alias("history_rows")),
            self.window_stats.read().select(
                one.alias("window_rows"), F.col("nb_actions").alias("window_actions")
            ),
            store.read(NODES, version).select(one.alias("nb_nodes")),
            store.read(EDGES, version).select(
                one.alias("nb_edges"), F.col("weight").alias("total_weight")
            ),
        ]
        counts_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), outputs
        )
        return counts_df.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns)
        )
