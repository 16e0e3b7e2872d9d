"""Prepare embeddings for vector search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a double-precision ``embedding`` for each valid vector.

    Drops null ids and vectors that are null, all zeros or contain a null or non-finite value.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    typed = embeddings.select(
        F.col("vec_id").cast("bigint"), vector.cast("array<double>")
    )
    return typed.dropna().filter(is_finite & F.exists(vector, lambda value: value != 0))


def sign_codes(embeddings: DataFrame) -> DataFrame:
    """Binary-quantize valid vectors into ``vec_id`` and ``code``, with 1 for each positive value."""
    vector = F.col("embedding")

    def pack_hex_byte(offset: Column) -> Column:
        bits = (
            F.when(F.get(vector, offset + n) > 0, 128 >> n).otherwise(0)
            for n in range(8)
        )
        return F.lpad(F.hex(sum(bits)), 2, "0")

    hex_bytes = F.transform(
        F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8)), pack_hex_byte
    )
    code = F.when(F.size(vector) > 0, F.unhex(F.array_join(hex_bytes, "")))
    return filter_valid_vectors(embeddings).select("vec_id", code.alias("code"))


def deduplicate_by_id(df: DataFrame, column: str) -> DataFrame:
    """Return one row per ``vec_id``, keeping the minimum value of ``column``."""
    return df.groupBy("vec_id").agg(F.min(column).alias(column))


def most_common_size(df: DataFrame, size: Column) -> tuple[int, int]:
    """Return the most frequent size (largest on ties) and its row count, or (1, 0) if empty."""
    size_counts = df.groupBy(size.alias("size")).count()
    return tuple(size_counts.orderBy(F.desc("count"), F.desc("size")).first() or (1, 0))
