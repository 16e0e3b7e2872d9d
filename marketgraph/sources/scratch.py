"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table as Parquet truncates its lineage. The table survives executor loss and has
accurate size statistics, so Spark broadcasts it only when it is actually small.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketgraph.sources.folders import Location

_scoped_scratch_dirs: ContextVar[list[Location]] = ContextVar("work_folders")


def allocate_scratch_dir(spark: SparkSession, purpose: str) -> Location:
    """An unused place under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketgraph-"))
        checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = Location(spark, checkpoint_dir).fresh(f"marketgraph-{purpose}")
    _scoped_scratch_dirs.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def temporary_work() -> Iterator[None]:
    """On exit, delete the scratch directories allocated inside the block.

    Results are lazy and may read from those directories, so write or collect them within the block.
    """
    scratch_dirs: list[Location] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


class ScratchSpace:
    """Storage for the intermediate tables of one computation."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = allocate_scratch_dir(spark, purpose)
        self._written: dict[DataFrame, Location] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads the written copy."""
        table_dir = self._folder.fresh("table")
        df.write.parquet(table_dir.path)
        saved_df = self._spark.read.schema(df.schema).parquet(table_dir.path)
        self._written[saved_df] = table_dir
        return saved_df

    def save_measuring(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`save`, but also compute global aggregate metrics in the same pass."""
        observation = Observation()
        metric_columns = (metric.alias(name) for name, metric in metrics.items())
        saved_df = self.save(df.observe(observation, *metric_columns))
        return saved_df, observation.get

    def save_counting(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`save`, but also count the rows in the same pass."""
        saved_df, metrics = self.save_measuring(df, rows_written=F.count("*"))
        return saved_df, metrics["rows_written"]

    def union(self, tables: Sequence[DataFrame]) -> DataFrame:
        """Union any number of saved tables with the same schema in a single scan."""
        paths = [self._written[table].path for table in tables]
        return self._spark.read.schema(tables[0].schema).parquet(*paths)

    def discard(self, *tables: DataFrame) -> None:
        """Delete the given tables' files, ignoring DataFrames not saved in this scratch space."""
        for table in tables:
            if table in self._written:
                self._written.pop(table).remove()

    def finish(self, result: DataFrame) -> DataFrame:
        """Save the result and discard every other table."""
        saved_df = result if result in self._written else self.save(result)
        self.discard(*(table for table in self._written if table is not saved_df))
        return saved_df
