"""Ranks, running aggregates and medians computed without sorting a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.operators.skew import lookup_join
from marketgraph.sources.scratch import ScratchSpace


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in the column ``rank``.

    Spark applies the limit within each input partition before the shuffle, so a skewed group
    shuffles at most ``k`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= k)


def add_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    index_col: str,
    size_col: str,
) -> DataFrame:
    """Add each row's zero-based index within its group, and the group size.

    A distributed sort range-partitions large groups. Rows are numbered within their partition, and
    the window runs only over the per-partition counts.
    """
    scratch = ScratchSpace(rows.sparkSession, "numbering")
    sorted_rows = scratch.save(
        rows.orderBy(*keys, *order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_rows.groupBy(*keys, "_range").agg(
        F.count("*").alias("rows"), F.min("_serial").alias("first")
    )
    group_window = Window.partitionBy(*keys)
    rows_before = F.sum("rows").over(group_window.orderBy("_range")) - F.col("rows")
    offsets = partition_stats.select(
        *keys,
        "_range",
        (rows_before - F.col("first")).alias("_shift"),
        F.sum("rows").over(group_window).alias(size_col),
    )
    return lookup_join(sorted_rows, scratch.save(offsets), [*keys, "_range"]).select(
        *rows.columns, (F.col("_serial") + F.col("_shift")).alias(index_col), size_col
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An input column, its aggregate function, and a combiner for two nullable partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum, which is 0 for an empty window frame."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum, which is null for an empty window frame."""
    return RunningAggregate(value, F.max, F.greatest)


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    columns: Mapping[str, RunningAggregate],
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Add running aggregates per group in ascending ``order``, breaking ties arbitrarily.

    ``block`` is a coarser form of ``order``, such as its hour. Blocks are aggregated in parallel,
    then combined with the totals of earlier blocks, so a group's window holds one row per block.
    """
    rows_with_block = rows.withColumn("_block", block)
    block_totals = rows_with_block.groupBy(*keys, "_block").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
    )
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = block_totals.select(
        *keys,
        "_block",
        *(
            spec.aggregate(name).over(prior_blocks_window).alias(f"_carried_{name}")
            for name, spec in columns.items()
        ),
    ).dropna(how="all", subset=[f"_carried_{name}" for name in columns])
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    partial_aggregates = rows_with_block.withColumns(
        {
            name: spec.aggregate(spec.value).over(block_window)
            for name, spec in columns.items()
        }
    )
    return lookup_join(
        partial_aggregates, prior_totals, [*keys, "_block"], "left"
    ).select(
        *rows.columns,
        *(
            spec.combine(F.col(f"_carried_{name}"), F.col(name)).alias(name)
            for name, spec in columns.items()
        ),
    )


def log_bucket(value: Column) -> Column:
    """Map a value to an order-preserving logarithmic bucket; each bucket is about 1.6% wide."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 64)


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Compute the median of each group's finite values, averaging the middle two for even counts.

    Spark's built-in ``median`` holds all distinct values of a group in one task. This locates the
    median with a fine-grained histogram and sorts only the one or two buckets that contain it.
    Groups with no values are omitted.
    """
    value_col = F.col("_value")
    value_counts = (
        rows.select(*keys, value.alias("_value"))
        .filter(value_col.isNotNull())
        .groupBy(*keys, value_col)
        .count()
        .withColumn("_band", log_bucket(value_col))
    )
    group_window = Window.partitionBy(*keys)
    median_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "_before",
            F.sum("count").over(group_window.orderBy("_band")) - F.col("count"),
        )
        .withColumn("_half", F.sum("count").over(group_window) / 2)
        .filter(_contains_median())
        .drop("count")
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy("_value")
    rows_before = F.col("_before") + F.sum("count").over(bucket_window) - F.col("count")
    return (
        lookup_join(value_counts, median_buckets, [*keys, "_band"])
        .withColumn("_before", rows_before)
        .filter(_contains_median())
        .groupBy(*keys)
        .agg((F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col))
    )


def _contains_median() -> Column:
    return F.col("_half").between(F.col("_before"), F.col("_before") + F.col("count"))
