"""Streaming aggregations per action type over sliding windows."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketgraph.functions.hashing import distinct_sketch
from marketgraph.functions.times import (
    DAY,
    ALLOWED_LATENESS_SECONDS,
    LIVE_WINDOWS,
    MICROS_PER_SECOND,
    SlidingWindow,
)
from marketgraph.operators.skew import get_shuffle_partitions
from marketgraph.operators.windows import action_totals
from marketgraph.session import settings
from marketgraph.sources.versions import Table
from marketgraph.streaming.sinks import TRIGGER_IMMEDIATE, UpsertTable, Trigger

_KEY_COLUMNS = ("window_start", "window_end", "action_type")
_KEY_SCHEMA = "window_start timestamp, window_end timestamp, action_type string"
# Spark's initial watermark is the Unix epoch. This offset shifts every four-digit year past it.
_EVENT_TIME_OFFSET = 2000 * 366 * DAY


class Measures(NamedTuple):
    """The aggregates computed per window and action type, starting with ``nb_actions``.

    The state store holds only open windows, regardless of event volume. Each state partition costs
    one commit per micro-batch, so the partition count is capped at ``max_partitions`` by default.
    """

    schema: str
    aggregates: Callable[[], list[Column]]
    max_partitions: int


def _audience_aggregates() -> list[Column]:
    return [
        F.count("*").alias("nb_actions"),
        F.hll_sketch_estimate(distinct_sketch(F.col("user_id"))).alias("approx_users"),
        F.hll_sketch_estimate(distinct_sketch(F.col("product_id"))).alias(
            "approx_products"
        ),
    ]


TOTAL_MEASURES = Measures("nb_actions bigint, total_price double", action_totals, 4)
AUDIENCE_MEASURES = Measures(
    "nb_actions bigint, approx_users bigint, approx_products bigint",
    _audience_aggregates,
    16,
)


class LiveWindowStats:
    """A table of the latest measures for each window and action type.

    A window closes when the watermark, which trails the latest event time by ``lateness`` seconds,
    reaches its end. Its state is then evicted and its totals are final; late events count only
    towards windows that are still open.

    Set ``state_partitions`` before the first run if a single micro-batch will span many windows
    or action types, for example when processing a long backlog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        measures: Measures = TOTAL_MEASURES,
        windows: SlidingWindow = LIVE_WINDOWS,
        lateness: int = ALLOWED_LATENESS_SECONDS,
        state_partitions: int | None = None,
        **options,
    ) -> None:
        table_spec = self._stored_table(f"{_KEY_SCHEMA}, {measures.schema}")
        self.table = UpsertTable(spark, root, table_spec, **options)
        self._measures = measures
        self._windows = windows
        self._lateness = lateness
        self._state_partitions = state_partitions

    def changes(self, events: DataFrame) -> DataFrame:
        """Build the aggregation that, in update mode, emits each batch's changed running totals."""
        offset_micros = (
            _EVENT_TIME_OFFSET
            // self._windows.slide
            * self._windows.slide
            * MICROS_PER_SECOND
        )

        def shift_timestamp(column: str, micros: int) -> Column:
            return F.timestamp_micros(F.unix_micros(column) + micros)

        totals = (
            events.withColumn(
                "event_time", shift_timestamp("event_time", offset_micros)
            )
            .withWatermark("event_time", f"{self._lateness} seconds")
            .groupBy(self._windows.window("event_time"), "action_type")
            .agg(*self._measures.aggregates())
        )
        bounds = (
            shift_timestamp(f"window.{bound}", -offset_micros).alias(f"window_{bound}")
            for bound in ("start", "end")
        )
        return totals.select(*bounds, *totals.columns[1:])

    def follow(
        self, events: DataFrame, trigger: Trigger = TRIGGER_IMMEDIATE
    ) -> StreamingQuery:
        """Start or resume a query that upserts the changed rows into the table."""
        with self._settings(events):
            return self.table.follow(self.changes(events), trigger=trigger)

    def show(
        self, events: DataFrame, trigger: Trigger = TRIGGER_IMMEDIATE
    ) -> StreamingQuery:
        """Start or resume a query that writes the changed rows to the console sink."""
        checkpoint = (self.table.store.root / "console").path
        writer = (
            self.changes(events).writeStream.trigger(**trigger).outputMode("update")
        )
        with self._settings(events):
            return writer.start(
                format="console", checkpointLocation=checkpoint, truncate=False
            )

    def read(self) -> DataFrame:
        """Return the latest row for each window and action type."""
        return self.table.read()

    def _stored_table(self, schema: str) -> Table:
        return Table("windows", schema, _get_latest_totals)

    def _settings(self, events: DataFrame) -> AbstractContextManager:
        default_partitions = min(
            get_shuffle_partitions(events), self._measures.max_partitions
        )
        overrides = {
            "spark.sql.shuffle.partitions": str(
                self._state_partitions or default_partitions
            ),
            # Windows close one batch after the watermark advances, so no-data batches must run.
            "spark.sql.streaming.noDataMicroBatches.enabled": "true",
        }
        return settings(events.sparkSession, overrides)


class WindowChangelog(LiveWindowStats):
    """A changelog of every row the aggregation emits, tagged with its delivery number."""

    def follow(
        self,
        events: DataFrame,
        trigger: Trigger = TRIGGER_IMMEDIATE,
        delivery_no: int = 1,
    ) -> StreamingQuery:
        """Start or resume a query that appends the running totals changed by each micro-batch."""

        def with_delivery_no(rows: DataFrame) -> DataFrame:
            return rows.withColumn("delivery_no", F.lit(delivery_no))

        with self._settings(events):
            return self.table.follow(self.changes(events), with_delivery_no, trigger)

    def _stored_table(self, schema: str) -> Table:
        return Table("changes", f"delivery_no int, {schema}")


def _get_latest_totals(rows: DataFrame) -> DataFrame:
    """Return the latest row per key. Totals are cumulative, so it has the highest event count."""
    measure_columns = [name for name in rows.columns if name not in _KEY_COLUMNS]
    return rows.groupBy(*_KEY_COLUMNS).agg(
        *(F.max_by(name, "nb_actions").alias(name) for name in measure_columns)
    )
