"""Skew-resistant joins for data dominated by one product, seller or user."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Smaller shards are not worth the replication overhead.
MIN_SHARD_ROWS = 100_000
_COPIES_PER_STRETCH = 1000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup with few rows per key, using null-safe equality so Spark can split hot keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come straight from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join to a per-key
    aggregate does not qualify. A null-safe join does, because it has its own partitioning.

    AQE detects skew by compressed size, and duplicate rows compress to almost nothing. Aggregate
    or deduplicate them first.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


@dataclass(frozen=True)
class Salting:
    """A salting plan that maps each hot value of a join key to its shard count.

    For joins that AQE cannot balance: those whose output is far larger than their input, and those
    that reuse one partitioning many times. One side is salted across the shards, the other is
    replicated to all of them, and the two are joined on :attr:`keys`.
    """

    key: str
    shards: dict

    @classmethod
    def from_loads(cls, loads: DataFrame, key: str) -> Salting:
        """Find the hot keys, given one row per key with its expected output row count as ``load``.

        A key is hot if it would fill more than half an average partition by itself, so there are
        fewer than twice as many hot keys as partitions.
        """
        load = F.col("load")
        num_partitions = get_shuffle_partitions(loads)
        large_keys = loads.filter(load > MIN_SHARD_ROWS).select(key, load)
        top_keys = large_keys.orderBy(load.desc()).limit(2 * num_partitions).collect()
        if not top_keys:
            return cls(key, {})
        avg_load = loads.agg(F.sum(load)).first()[0] / num_partitions
        # Shards are hashed to partitions, so they must be small to keep the partitions balanced.
        shard_size = max(avg_load / 8, MIN_SHARD_ROWS)
        return cls(
            key,
            {
                value: math.ceil(n / shard_size)
                for value, n in top_keys
                if n > avg_load / 2
            },
        )

    @property
    def keys(self) -> list[str]:
        """The join keys, including the salt column only if there are hot keys."""
        return [self.key, "_shard"] if self.shards else [self.key]

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one shard of its key, using a hash of the whole row as the salt."""
        if not self.shards:
            return rows
        return rows.withColumn(
            "_shard", F.pmod(F.hash(*rows.columns), self._shard_count())
        )

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every shard of its key.

        Spark's size estimate ignores the replication, so a merge hint prevents a broadcast.
        """
        if not self.shards:
            return rows
        shard_ids = F.explode(F.sequence(F.lit(0), self._shard_count() - 1))
        return rows.withColumn("_shard", shard_ids).hint("merge")

    def _shard_count(self) -> Column:
        counts = F.create_map(*(F.lit(item) for item in chain(*self.shards.items())))
        key = F.col(self.key)
        return F.when(key.isin(*self.shards), counts[key]).otherwise(1).cast("int")


def fan_out_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to spread their output across tasks.

    ``left`` is salted, so it should be the side with more rows on hot keys. Both sides are
    read twice; pass materialised DataFrames.
    """
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).unionByName(
        right.select(key, F.lit(False).alias("is_left"))
    )
    load = F.count_if("is_left").cast("double") * F.count_if(~F.col("is_left"))
    salting = Salting.from_loads(
        tagged_keys.dropna().groupBy(key).agg(load.alias("load")), key
    )
    # An explicit partition count stops Spark from coalescing small inputs with a large fan-out.
    salted_left = salting.scatter(left).repartition(
        get_shuffle_partitions(left), *salting.keys
    )
    return salted_left.join(salting.copy(right), salting.keys).drop("_shard")


def replicate_rows(rows: DataFrame, times: Column, number: str) -> DataFrame:
    """Replicate each row ``times`` times, with a zero-based copy index in column ``number``.

    ``times`` must be at least 1. Large counts are split into chunks and distributed across tasks.
    """
    last_index = times - 1
    chunk_start = F.col("_first")
    return (
        rows.withColumn(
            "_first",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_STRETCH))),
        )
        .repartition(get_shuffle_partitions(rows), *rows.columns, chunk_start)
        .withColumn("_last", F.least(last_index, chunk_start + _COPIES_PER_STRETCH - 1))
        .select(
            *rows.columns, F.explode(F.sequence(chunk_start, "_last")).alias(number)
        )
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
