"""SparkSession configuration. Library users can supply their own session instead."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Iterations and micro-batches repeat the same stages. These two let them reuse compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Per-task targets for ``limit_partition_size``: compressed file or shuffle bytes, and row count.
TASK_BYTES = 16 << 20
TASK_ROWS = 250_000
_TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def session_builder(app_name: str = "marketgraph") -> SparkSession.Builder:
    """Return a builder with recommended settings. The launcher sets master, memory and paths."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. Streams started in the block keep their own copy."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_partition_size(
    spark: SparkSession, nb_rows: int = 0
) -> AbstractContextManager:
    """Temporarily cap partition size and scale the shuffle partition count to ``nb_rows`` rows.

    Spark sizes tasks by compressed bytes, but ids take about ten times as much space in a hash
    table or a sort. Session settings that already produce smaller tasks are preserved.
    """
    overrides = {
        key: min(_parse_byte_size(spark.conf.get(key)), TASK_BYTES)
        for key in _TASK_SIZES
    }
    shuffle_key = "spark.sql.shuffle.partitions"
    overrides[shuffle_key] = max(
        int(spark.conf.get(shuffle_key)), math.ceil(nb_rows / TASK_ROWS)
    )
    return settings(spark, {key: str(value) for key, value in overrides.items()})


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
