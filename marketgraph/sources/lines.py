"""Read and write newline-delimited text, the wire format for events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketgraph.sources.folders import Location
from marketgraph.sources.scratch import allocate_scratch_dir


def stream_lines(
    spark: SparkSession, source: str = "text", **options: str
) -> DataFrame:
    """Read a stream of ``line_text`` from any Spark source that has a ``value`` column.

    ``text`` watches the directory given as ``path``. ``socket`` takes ``host`` and ``port``, and
    is best used with :func:`spool_lines`. ``kafka`` requires its connector to be installed.
    """
    raw_stream = spark.readStream.format(source).options(**options).load()
    return raw_stream.select(F.col("value").cast("string").alias("line_text"))


def spool_lines(lines: DataFrame, root: str) -> tuple[StreamingQuery, DataFrame]:
    """Start spooling a stream to text files; return the query and a stream of the spooled lines.

    A socket source is not replayable, and Spark opens one connection per query. The spool needs
    a single connection, and any number of queries can read it and resume from it.
    """
    spark = lines.sparkSession
    spool_dir = Location(spark, root)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            staging_dir = (spool_dir / "drafts").fresh("lines")
            write_lines(batch_df, staging_dir.path)
            staging_dir.move_to(spool_dir / "lines" / staging_dir.name)

    # Socket offsets are not valid across connections, so always start from a new checkpoint.
    checkpoint = allocate_scratch_dir(spark, "spool").path
    spooled_df = stream_lines(spark, path=(spool_dir / "lines" / "*").path)
    return (
        lines.writeStream.foreachBatch(write_batch).start(
            checkpointLocation=checkpoint
        ),
        spooled_df,
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` into a ``line_text`` column."""
    return spark.read.text(path).toDF("line_text")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``line_text`` to UTF-8 files in a new directory, which ``stream_lines`` can replay."""
    lines.select("line_text").write.text(path)
