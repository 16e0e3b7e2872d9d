"""A sliding-window graph that retains only the edges from the most recent days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketgraph.functions.times import DAY, time_bucket_start
from marketgraph.operators.graph import raw_edges
from marketgraph.schemas import EDGE_KEY, EDGE_SCHEMA
from marketgraph.sources.versions import Table, VersionedTables
from marketgraph.streaming.sinks import TRIGGER_EVERY_FIVE_SECONDS, Trigger, feed


def _aggregate_edges(edges: DataFrame, *extra_keys: str) -> DataFrame:
    return edges.groupBy(*extra_keys, *EDGE_KEY).agg(
        F.sum("weight").alias("weight"), F.max("last_seen").alias("last_seen")
    )


DAILY_EDGES = Table(
    "daily_edges",
    f"day bigint, {EDGE_SCHEMA}, last_seen timestamp",
    lambda edges: _aggregate_edges(edges, "day"),
)


class RecentGraph:
    """Maintains the edges in a window of ``days`` UTC dates, ending on the latest event's date.

    Weights are stored per day. A batch normally appends only its own edges. The first batch of a
    new date rewrites the table to evict expired days.
    """

    INPUT_COLUMNS = ("user_id", "seller_id", "product_id", "action_type", "event_time")

    def __init__(
        self, spark: SparkSession, root: str, days: int = 7, **options
    ) -> None:
        self.store = VersionedTables(spark, root, DAILY_EDGES, **options)
        self._days = days

    def follow(
        self, events: DataFrame, trigger: Trigger = TRIGGER_EVERY_FIVE_SECONDS
    ) -> StreamingQuery:
        """Start or resume the streaming query on ``events``."""
        return feed(
            self.store, events.select(*self.INPUT_COLUMNS), self.add_batch, trigger
        )

    def add_batch(self, events: DataFrame, batch_id: int) -> None:
        """Apply a batch and publish the unexpired edges. Skip batches already processed."""
        previous = self.store.latest()
        day = time_bucket_start("event_time", DAY)
        if previous and previous.includes(batch_id):
            return
        latest_day = events.agg(F.max(day)).first()[0]
        if latest_day is None:
            return
        is_new_day = previous is None or latest_day > previous.notes["newest_day"]
        if not is_new_day:
            latest_day = previous.notes["newest_day"]
        edges = raw_edges(
            events,
            day.alias("day"),
            F.lit(1).alias("weight"),
            F.col("event_time").alias("last_seen"),
        )
        if is_new_day:
            edges = self.store.scan(DAILY_EDGES, previous).unionByName(edges)
        unexpired_edges = edges.filter(F.col("day") > latest_day - self._days * DAY)
        part = self.store.new_part()
        self.store.write(part, DAILY_EDGES, DAILY_EDGES.combine(unexpired_edges))
        self.store.publish(
            part, batch_id, replace=is_new_day, notes={"newest_day": latest_day}
        )

    def edges(self) -> DataFrame:
        """Return the published edges in the window, with their weight and last event time."""
        return _aggregate_edges(self.store.scan(DAILY_EDGES, self.store.latest()))
