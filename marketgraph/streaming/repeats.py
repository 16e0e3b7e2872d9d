"""Deduplicate a stream of events, no matter how late a duplicate arrives.

Each batch is checked against the output table. Streaming state cannot be bounded without dropping
late events, and Spark's stateful ``dropDuplicates`` would send all copies of an event to one task.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketgraph.functions.times import HOUR, time_bucket_start
from marketgraph.operators.pruning import build_range_filter
from marketgraph.operators.skew import lookup_join
from marketgraph.schemas import EVENT_SCHEMA
from marketgraph.session import limit_partition_size
from marketgraph.sources.versions import Table, VersionedTables
from marketgraph.streaming.sinks import TRIGGER_IMMEDIATE, UpsertTable, Trigger, feed


def define_hourly_table(name: str, schema: str) -> Table:
    """Define an append-only table with an ``hour`` column for Parquet min/max file skipping."""

    def sort_by_hour(df: DataFrame) -> DataFrame:
        return df.orderBy("hour", F.hash(*df.columns))

    return Table(name, f"{schema}, hour bigint", sort_by_hour)


def with_hour(events: DataFrame) -> DataFrame:
    """Add an ``hour`` column with the start of each event's hour, in epoch seconds."""
    return events.withColumn("hour", time_bucket_start("event_time", HOUR))


def read_batch_hours(
    store: VersionedTables, table: Table, batch_df: DataFrame, margin: int = 0
) -> DataFrame:
    """Read an hourly table's rows for the batch's hours, plus or minus ``margin`` hours."""
    version = store.latest()
    stored_df = store.scan(table, version)
    return (
        stored_df.filter(build_range_filter(batch_df, "hour", HOUR, margin * HOUR))
        if version
        else stored_df
    )


def deduplicate_against_stored(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the batch's distinct rows that are not already stored.

    Duplicates are combined map-side, before the shuffle.
    """
    return lookup_join(batch_df.distinct(), stored_df, batch_df.columns, "left_anti")


def limit_lookup_partition_size(
    batch_df: DataFrame, stored_df: DataFrame
) -> AbstractContextManager:
    """Return a context manager that sizes partitions for joining a batch to the stored rows."""
    return limit_partition_size(
        batch_df.sparkSession, batch_df.count() + stored_df.count()
    )


_EVENTS = define_hourly_table("events", EVENT_SCHEMA)


class DeduplicatedEvents:
    """A table of distinct events. Events have no id, so they are deduplicated on all fields."""

    def __init__(self, spark: SparkSession, root: str, **options) -> None:
        self._table = UpsertTable(spark, root, _EVENTS, **options)

    def follow(
        self, events: DataFrame, trigger: Trigger = TRIGGER_IMMEDIATE
    ) -> StreamingQuery:
        """Start or resume appending new events. Events with a null ``event_time`` are dropped."""
        valid_events = events.select(*StructType.fromDDL(EVENT_SCHEMA).names).dropna(
            subset="event_time"
        )
        with limit_partition_size(events.sparkSession):
            return feed(
                self._table.store, with_hour(valid_events), self._add_batch, trigger
            )

    def read(self) -> DataFrame:
        """Return all distinct events published so far."""
        store = self._table.store
        return store.scan(_EVENTS, store.latest()).drop("hour")

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = read_batch_hours(self._table.store, _EVENTS, batch_df)
        with limit_lookup_partition_size(batch_df, stored_df):
            self._table.upsert(
                deduplicate_against_stored(batch_df, stored_df), batch_id
            )
