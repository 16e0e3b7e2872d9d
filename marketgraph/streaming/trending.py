"""Incrementally maintained top-k product rankings per sliding window."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketgraph.functions.times import LIVE_WINDOWS, SlidingWindow, time_bucket_start
from marketgraph.operators.ordering import top_per_group
from marketgraph.operators.pruning import build_range_filter
from marketgraph.operators.skew import lookup_join
from marketgraph.sources.versions import Table, VersionedTables
from marketgraph.streaming.sinks import TRIGGER_IMMEDIATE, Trigger, feed


def _sum_pane_counts(counts: DataFrame) -> DataFrame:
    """Sum counts per pane and product, sorted by time so Parquet statistics can prune panes."""
    totals = counts.groupBy("pane", "product_id").agg(
        F.sum("nb_actions").alias("nb_actions")
    )
    return totals.orderBy("pane", "product_id")


def _get_latest_rankings(lists: DataFrame) -> DataFrame:
    latest_batch_id = F.max("batch_id").over(Window.partitionBy("window_start"))
    return (
        lists.withColumn("current", F.col("batch_id") == latest_batch_id)
        .filter("current")
        .drop("current")
    )


_COUNTS = Table(
    "counts", "pane bigint, product_id string, nb_actions bigint", _sum_pane_counts
)
_LISTS = Table(
    "lists",
    "window_start timestamp, window_end timestamp, product_rank int, product_id string, "
    "nb_actions bigint, batch_id bigint",
    _get_latest_rankings,
)


class TrendingProducts:
    """The top ``k`` products by event count in each window.

    Counts per product and pane are stored alongside the rankings rather than in streaming state,
    so late events are never dropped and memory use does not grow with the number of products.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        k: int = 5,
        windows: SlidingWindow = LIVE_WINDOWS,
    ) -> None:
        self._store = VersionedTables(spark, root, _COUNTS, _LISTS)
        self._k = k
        self._windows = windows

    def follow(
        self, events: DataFrame, trigger: Trigger = TRIGGER_IMMEDIATE
    ) -> StreamingQuery:
        """Start or resume a query that updates the rankings from an event stream."""
        valid_events = events.select("product_id", "event_time").dropna()
        return feed(self._store, valid_events, self.add_batch, trigger)

    def add_batch(self, events: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's event counts and recompute the rankings of the affected windows."""
        store = self._store
        latest_version = self._store.latest()
        if (latest_version and latest_version.includes(batch_id)) or events.isEmpty():
            return
        part = store.new_part()
        pane_size = self._windows.pane
        by_pane = events.groupBy(
            time_bucket_start("event_time", pane_size).alias("pane"), "product_id"
        )
        counts = batch_counts = store.write(
            part, _COUNTS, by_pane.agg(F.count("*").alias("nb_actions"))
        )
        if latest_version:
            pane_filter = build_range_filter(
                batch_counts, "pane", pane_size, reach=self._windows.size - pane_size
            )
            counts = batch_counts.unionByName(
                store.scan(_COUNTS, latest_version).filter(pane_filter)
            )
        rankings = self._lists(counts, batch_counts)
        store.write(
            part, _LISTS, rankings.withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        store.publish(part, batch_id)

    def read(self) -> DataFrame:
        """Return the current ranking for each window."""
        return self._store.read(_LISTS).drop("batch_id")

    def _lists(self, counts: DataFrame, batch_counts: DataFrame) -> DataFrame:
        window_start = F.explode(self._windows.starts(F.col("pane"))).alias("start")
        affected_windows = batch_counts.select("pane").distinct().select(window_start)
        windowed_counts = counts.select(window_start, "product_id", "nb_actions")
        totals = (
            lookup_join(windowed_counts, affected_windows, ["start"], "left_semi")
            .groupBy("start", "product_id")
            .agg(F.sum("nb_actions").alias("nb_actions"))
        )
        sort_order = [F.desc("nb_actions"), "product_id"]
        ranked = top_per_group(totals, ["start"], sort_order, self._k, "product_rank")
        return ranked.select(
            *self._windows.bounds(F.col("start")),
            "product_rank",
            "product_id",
            "nb_actions"
        )
