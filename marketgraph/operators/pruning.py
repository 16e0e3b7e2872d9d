"""Scan filters that prune a large stored table to the rows relevant to a small batch.

The filters run before any shuffle. They can produce false positives but never false negatives,
so a join is still required afterwards.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LISTED_IDS = 1000
MAX_SLOTS = 4096
MAX_RANGES = 64
# Maximum size of a key bitmap, in 64-bit words (8 MB).
MAX_BITMAP_WORDS = 1 << 20


def build_in_filter(column: str, ids: list[str]) -> Column:
    """Build an IN predicate for a few string ids, enabling page skipping in sorted Parquet files.

    One SQL expression is much faster to build than a literal per id, and hex needs no escaping.
    """
    in_list = ", ".join(f"string(X'{value.encode().hex()}')" for value in ids)
    return F.expr(f"{column} IN ({in_list})") if ids else F.lit(False)


def build_bitmap_filter(keys: DataFrame, count: int) -> Column:
    """Build a single-hash Bloom filter predicate from ``keys``, sized for ``count`` keys."""
    nb_words = min(count // 2 + 1, MAX_BITMAP_WORDS)
    bit_position = F.pmod(F.xxhash64(*keys.columns), F.lit(64 * nb_words))
    word_index = F.shiftright(bit_position, 6).cast("int")
    bit_offset = (bit_position % 64).cast("int")
    bitmap = (
        keys.select(word_index.alias("word"), bit_offset.alias("bit"))
        .selectExpr("word", "shiftleft(1L, bit) AS bits")
        .union(keys.sparkSession.range(nb_words).select("id", F.lit(0)))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"])
    )
    return F.bit_get(F.get(bitmap.scalar(), word_index), bit_offset) == 1


def build_range_filter(
    batch: DataFrame, column: str, step: int, reach: int = 0
) -> Column:
    """Build a predicate covering all values within ``reach`` of a value in the batch.

    The column must hold multiples of ``step``. Regardless of batch size, the predicate uses at
    most ``MAX_RANGES`` ranges, chosen to exclude the widest gaps.
    """
    value, bucket_width = F.col(column), step
    while True:
        buckets = (
            batch.select(value - F.pmod(value, F.lit(bucket_width)))
            .distinct()
            .take(MAX_SLOTS + 1)
        )
        if len(buckets) <= MAX_SLOTS:
            break
        bucket_width *= 32
    starts = sorted(start for (start,) in buckets)
    gaps = [
        (left, right)
        for left, right in pairwise(starts)
        if right - left > bucket_width + 2 * reach
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    bounds = sorted(
        [*starts[:1], *(bound for gap in widest_gaps for bound in gap), *starts[-1:]]
    )
    condition = F.lit(False)
    for lower, upper in zip(bounds[::2], bounds[1::2]):
        condition |= value.between(lower - reach, upper + bucket_width - step + reach)
    return condition
