"""Streaming sinks. Each sink stores its query's checkpoint under its output root."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketgraph.sources.empty import create_empty_df
from marketgraph.sources.folders import Location
from marketgraph.sources.versions import Table, VersionedTables

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, str | bool]
TRIGGER_IMMEDIATE: Trigger = {"processingTime": "0 seconds"}
TRIGGER_EVERY_FIVE_SECONDS: Trigger = {"processingTime": "5 seconds"}
TRIGGER_AVAILABLE_NOW: Trigger = {"availableNow": True}


def create_checkpointed_writer(
    stream: DataFrame, root: Location, trigger: Trigger, *, has_output: bool
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``root``.

    Raises ``ValueError`` if output exists without a checkpoint. Batch ids would restart from 0,
    so new batches would be skipped as already committed, silently losing data.
    """
    checkpoint = root / "checkpoint"
    if has_output and not checkpoint.exists():
        raise ValueError(
            f"{root.path} holds output but no checkpoint; use a new folder"
        )
    return stream.writeStream.option("checkpointLocation", checkpoint.path).trigger(
        **trigger
    )


class AppendTable:
    """An append-only Parquet sink with exactly-once semantics."""

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self._spark = spark
        self._root = Location(spark, root)
        self._rows = self._root / "rows"
        self._schema = schema

    def follow(
        self, stream: DataFrame, trigger: Trigger = TRIGGER_IMMEDIATE
    ) -> StreamingQuery:
        """Start or resume a query that appends the stream to the table."""
        writer = create_checkpointed_writer(
            stream, self._root, trigger, has_output=self._rows.exists()
        )
        return writer.start(self._rows.path, format="parquet")

    def read(self) -> DataFrame:
        """Return the rows of all committed micro-batches."""
        if not self._rows.exists():
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._rows.path)


class UpsertTable:
    """A keyed table into which each micro-batch is upserted exactly once.

    A batch writes only its own rows; the table's ``combine`` merges them with the stored rows.
    """

    def __init__(self, spark: SparkSession, root: str, table: Table, **options) -> None:
        self.store = VersionedTables(spark, root, table, **options)
        self._table = table

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch with one row per key, unless it is empty or already committed.

        The batch is always evaluated, because that is when a stateful query saves its state.
        """
        part = self.store.new_part()
        observation = Observation()
        self.store.write(
            part, self._table, batch_df.observe(observation, F.count("*").alias("rows"))
        )
        latest_version = self.store.latest()
        if observation.get["rows"] and not (
            latest_version and latest_version.includes(batch_id)
        ):
            self.store.publish(part, batch_id)
        else:
            self.store.abandon(part)

    def follow(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        trigger: Trigger = TRIGGER_IMMEDIATE,
    ) -> StreamingQuery:
        """Start or resume a query that applies ``transform`` to each micro-batch and upserts it."""
        return feed(
            self.store,
            stream,
            lambda df, batch_id: self.upsert(transform(df), batch_id),
            trigger,
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.store.read(self._table)


def feed(
    store: VersionedTables,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    trigger: Trigger,
) -> StreamingQuery:
    """Start or resume an update-mode ``foreachBatch`` query checkpointed under the store's root."""
    writer = create_checkpointed_writer(
        stream, store.root, trigger, has_output=store.latest() is not None
    )
    return writer.outputMode("update").foreachBatch(process_batch).start()
