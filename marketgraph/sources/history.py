"""Parquet storage for the full, unfiltered history of parsed events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.functions.times import utc_date
from marketgraph.schemas import EVENT_SCHEMA, HISTORY_SCHEMA
from marketgraph.session import limit_partition_size, settings
from marketgraph.sources.folders import Location
from marketgraph.sources.pieces import Intake
from marketgraph.sources.versions import (
    DENSE_FILES,
    Table,
    Version,
    VersionedTables,
    publish_table,
)

# Streaming batch ids start at 0.
PRE_STREAM_BATCH_ID = -1
# About 1 MB of events, matching Spark's minimum target partition size when rebalancing.
_MIN_ROWS_PER_FILE = 50_000


def _rebalance_by_day(history: DataFrame) -> DataFrame:
    """Rebalance by event date: small days get one file, large days split at the advisory size."""
    return history.withColumn("event_date", utc_date("event_time")).hint(
        "rebalance", "event_date"
    )


def _rebalance_by_day_if_fragmented(history: DataFrame) -> DataFrame:
    """Like :func:`_rebalance_by_day`, but shuffle only if needed to avoid many small files."""
    dated_df = history.withColumn("event_date", utc_date("event_time"))
    daily_stats = (
        dated_df.withColumn("task", F.spark_partition_id())
        .groupBy("event_date")
        .agg(F.count_distinct("task").alias("files"), F.count("*").alias("rows"))
    )
    extra_files, nb_rows = daily_stats.agg(
        F.sum(F.col("files") - 1), F.sum("rows")
    ).first()
    return (
        dated_df
        if nb_rows and extra_files * _MIN_ROWS_PER_FILE <= nb_rows
        else _rebalance_by_day(history)
    )


DAILY_HISTORY = Table(
    "events",
    f"{HISTORY_SCHEMA}, event_date date",
    _rebalance_by_day,
    partition_by=("event_date",),
)


class HistoryStore:
    """Event store with a ``batch_id=N`` partition per micro-batch and a date-partitioned archive.

    The archive holds events imported from other sources, regardless of batch id, and the stream's
    batches up to the last compaction. Each batch is written to a hidden staging directory and then
    renamed, so the commit is atomic. Like Spark's own streaming checkpoints, this requires a file
    system with atomic renames.
    """

    def __init__(self, spark: SparkSession, root: str, **options) -> None:
        self._spark = spark
        self._root = Location(spark, root)
        archive_dir = self._root / "_archive"
        self.archive = VersionedTables(
            spark, archive_dir.path, DAILY_HISTORY, **options
        )

    def is_empty(self) -> bool:
        """Return True if no streaming batch has been stored yet."""
        return not self._root.has_content() and self.last_batch() == PRE_STREAM_BATCH_ID

    def last_batch(self) -> int:
        """Return the id of the last stored streaming batch."""
        return max(
            [_get_last_compacted_batch_id(self.archive.latest()), *self._folders()]
        )

    def append(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch idempotently and return its events."""
        if batch_id <= _get_last_compacted_batch_id(self.archive.latest()):
            return events
        batch_dir = self._root / f"batch_id={batch_id}"
        if not batch_dir.exists():
            staging_dir = self._root.fresh("_draft")
            events.write.parquet(staging_dir.path)
            staging_dir.move_to(batch_dir)
        return self._spark.read.schema(EVENT_SCHEMA).parquet(batch_dir.path)

    def read(self, end_batch_id: int | None = None) -> DataFrame:
        """Read all events with ``batch_id``, omitting uncompacted batches past ``end_batch_id``."""
        version = self.archive.latest()
        archived_df = self.archive.scan(DAILY_HISTORY, version).drop("event_date")
        if not self._root.has_content():
            return archived_df
        return archived_df.union(
            self._batches(_get_last_compacted_batch_id(version), end_batch_id)
        )

    def since(self, after_batch_id: int, end_batch_id: int) -> DataFrame:
        """Read streaming batches in ``(after_batch_id, end_batch_id]``. All must be uncompacted."""
        if _get_last_compacted_batch_id(self.archive.latest()) > after_batch_id:
            raise ValueError(
                f"batches after {after_batch_id} are compacted already; rebuild the graph"
            )
        return self._batches(after_batch_id, end_batch_id)

    def load(self, source_df: DataFrame, source: str) -> None:
        """Import another event history, skipping events already ingested from this ``source``."""
        version = self.archive.latest()
        source_states = version.notes["loaded"] if version else {}
        if increment := Intake(*source_states.get(source, ())).take(source_df, source):
            with limit_partition_size(source_df.sparkSession):
                dated_df = _rebalance_by_day_if_fragmented(increment[0])
                self._archive(
                    dated_df,
                    _get_last_compacted_batch_id(version),
                    {**source_states, source: increment[1]},
                )

    def compact(self) -> None:
        """Copy uncompacted batches to the archive, which serves them on subsequent reads."""
        version = self.archive.latest()
        last_batch_id = self.last_batch()
        if last_batch_id > _get_last_compacted_batch_id(version):
            pending_df = _rebalance_by_day(
                self._batches(_get_last_compacted_batch_id(version), last_batch_id)
            )
            self._archive(
                pending_df, last_batch_id, version.notes["loaded"] if version else {}
            )

    def reclaimable(self) -> list[Location]:
        """List batch directories and archive parts that no reader within the grace period needs."""
        last_compacted_id = _get_last_compacted_batch_id(
            self.archive.states_in_use()[-1]
        )
        expired_dirs = [
            path
            for batch_id, path in self._folders().items()
            if batch_id <= last_compacted_id
        ]
        return expired_dirs + self.archive.reclaimable()

    def _batches(self, after_batch_id: int, end_batch_id: int | None) -> DataFrame:
        stored_df = self._spark.read.schema(HISTORY_SCHEMA).parquet(self._root.path)
        newer_df = stored_df.filter(F.col("batch_id") > after_batch_id)
        return (
            newer_df
            if end_batch_id is None
            else newer_df.filter(F.col("batch_id") <= end_batch_id)
        )

    def _folders(self) -> dict[int, Location]:
        return {
            int(name.partition("=")[2]): self._root / name
            for name in self._root.names()
        }

    def _archive(
        self, dated_df: DataFrame, last_compacted_id: int, source_states: dict
    ) -> None:
        part = self.archive.new_part()
        with settings(dated_df.sparkSession, DENSE_FILES):
            self.archive.write(part, DAILY_HISTORY, dated_df)
        self.archive.publish(part, last_compacted_id, notes={"loaded": source_states})


def compact_by_day(history: DataFrame, root: str, **options) -> DataFrame:
    """Publish and return a copy of the history partitioned by UTC event date.

    Rows with a null event time go to the null partition. A rerun supersedes the previous copy.
    """
    return publish_table(_rebalance_by_day(history), root, DAILY_HISTORY, **options)


def _get_last_compacted_batch_id(version: Version | None) -> int:
    return version.batch_id if version else PRE_STREAM_BATCH_ID
