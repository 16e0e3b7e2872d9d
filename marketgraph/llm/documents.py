"""Schema conventions and helpers shared by all text operators.

A document table has an integer ``doc_id`` and a string ``text``. Null text is treated as empty,
and null is a valid id. Results are joined back on both id and text hash, so different texts with
the same id stay distinct. Other columns are ignored or passed through, whatever their names,
except that a result column replaces an input column of the same name.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketgraph.llm.arrays import CHUNK_BYTES, chunks, compress
from marketgraph.operators.skew import get_shuffle_partitions
from marketgraph.session import settings
from marketgraph.sources.scratch import ScratchSpace

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace(ScratchSpace):
    """Scratch space that cleans up shuffle files as soon as each intermediate table is saved."""

    def save(self, df: DataFrame) -> DataFrame:
        with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return super().save(df)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def doc_key() -> Column:
    """Return the document's join key: a non-null struct of its id and text hash."""
    return F.struct(doc_id(), F.xxhash64(text()).alias("text_hash")).alias("doc_key")


def with_doc_key(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_key`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    # Match the stored key type, so that joins need no cast and their partitioning can be reused.
    return docs_df.select(
        doc_key().cast(KEY_TYPE).alias("doc_key"), F.struct("*").alias("row")
    )


def group_by_partition_id(df: DataFrame, id_col: str) -> GroupedData:
    """Group by a sequential zero-based int, distributing groups round-robin to balance tasks."""
    return df.repartitionById(get_shuffle_partitions(df), id_col).groupBy(id_col)


def hash_sample(df: DataFrame, hash_col: Column, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` rows with the lowest 64-bit ``hash_col``, in hash order.

    A pre-filter keeps about twice that many rows in total, so each task need not send a full top N.
    """
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    candidates_df = (
        df.filter(hash_col < (fraction - 0.5) * 2.0**64) if fraction < 1 else df
    )
    return candidates_df.orderBy(hash_col).limit(sample_size)


def annotate(
    df: DataFrame,
    schema: str,
    make_annotator: Callable[[], Callable[[pa.RecordBatch], Sequence]],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns of ``schema``, computed from a few megabytes of text at a time.

    Each task calls ``make_annotator`` once to get a function that maps a chunk to those columns.
    """
    annotation_schema = StructType.fromDDL(schema)
    template_df = df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in annotation_schema}
    )
    output_cols = template_df.columns

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        annotator = make_annotator()
        for chunk in chunks(batches, limit=chunk_bytes):
            new_cols = dict(zip(annotation_schema.names, annotator(chunk), strict=True))
            yield pa.record_batch(
                [
                    new_cols[name] if name in new_cols else chunk[name]
                    for name in output_cols
                ],
                output_cols,
            )

    return df.mapInArrow(annotate_batches, template_df.schema)


def compress_texts(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its compressed bytes, reducing its shuffle size by 40%."""
    return annotate(df, "text binary", lambda: lambda chunk: [compress(chunk["text"])])
