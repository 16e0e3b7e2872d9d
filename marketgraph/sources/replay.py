"""Replay a stored table as streaming micro-batches, for backfills with bounded batch size."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.functions.times import MINUTE, time_bucket_start
from marketgraph.sources.scratch import allocate_scratch_dir
from marketgraph.sources.tables import read_table, resolve_table_location

DELIVERY_BYTES = 4 << 30

_ARRIVAL_COLUMNS = {"event_lines": "received_at", "event_history": "batch_id"}
# Small row groups let a batch be split across all cores even if it has only a few files.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


def replay(
    spark: SparkSession,
    tables: str,
    name: str,
    *columns: str,
    at_least: int = 3,
    delivery_bytes: int = DELIVERY_BYTES,
) -> Iterator[DataFrame]:
    """Replay a table, or selected columns, as a stream, adding one arrival interval per iteration.

    The number of batches is chosen so that they average at most ``delivery_bytes`` of the table.
    """
    df = read_table(spark, tables, name)
    arrival_column = _ARRIVAL_COLUMNS[name]
    projected_df = df.select(*columns, arrival_column) if columns else df
    nb_batches = max(
        at_least,
        math.ceil(resolve_table_location(spark, tables, name).size() / delivery_bytes),
    )
    return deliveries(projected_df, equal_width_bucket(df, arrival_column, nb_batches))


def replay_by_half_hour(spark: SparkSession, tables: str) -> Iterator[DataFrame]:
    """Replay the event lines as a stream, adding one UTC half hour of arrivals per iteration."""
    half_hour = time_bucket_start("received_at", 30 * MINUTE)
    return deliveries(read_table(spark, tables, "event_lines"), half_hour)


def equal_width_bucket(df: DataFrame, arrival_column: str, nb_buckets: int) -> Column:
    """Return each row's equal-width bucket index over an arrival column, which must be non-null."""
    arrival = F.col(arrival_column).cast("long")
    min_value, max_value = df.agg(F.min(arrival), F.max(arrival)).first()
    if min_value is None:
        return F.lit(0)
    return F.floor(
        (arrival - float(min_value)) * nb_buckets / float(max_value - min_value + 1)
    )


def deliveries(df: DataFrame, batch_key: Column) -> Iterator[DataFrame]:
    """Yield the same stream once per ``batch_key`` value, each time adding that batch's files.

    Batches are added in ascending key order and the rows are unchanged. A job that processes all
    available data between iterations sees each one as exactly one micro-batch. The staged copy of
    the rows is removed after the last iteration.
    """
    spark = df.sparkSession
    scratch_dir = allocate_scratch_dir(spark, "replay")
    staging_dir = scratch_dir / "waiting"
    input_dir = scratch_dir / "inbox"
    writer = df.withColumn("delivery", batch_key).write.partitionBy("delivery")
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        staging_dir.path, compression="zstd"
    )
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    for name in sorted(
        staging_dir.names(), key=lambda name: int(name.removeprefix("delivery="))
    ):
        (staging_dir / name).move_to(input_dir / name)
        yield reader.parquet(input_dir.path)
    scratch_dir.remove()
