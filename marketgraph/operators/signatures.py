"""Nearest-neighbour search over products' hyperactive users, without an all-pairs comparison.

A product's ``signature`` is a bitmask with one bit per such user. Products with the same signature
and audience size have the same neighbours, so each equivalence class is searched once.

Signatures within Hamming distance ``h`` match on at least three of any ``h + 3`` segments. Classes
are first joined on those segments, for increasing ``h``. A class is resolved once its last-ranked
neighbour exceeds the score upper bound for more distant signatures. The remaining classes use
prefix filtering, with the shortest prefix that their current score threshold allows.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgraph.operators.ordering import top_per_group
from marketgraph.operators.skew import fan_out_join, lookup_join
from marketgraph.sources.empty import create_empty_df
from marketgraph.sources.scratch import ScratchSpace

CLASS = ("signature", "audience")
# Below this many pairs, direct comparison is faster than pruning.
FEW_PAIRS = 1_000_000
_RADII = (2, 3, 4, 5)
_FOUND = (
    "signature bigint, audience bigint, other_product_id string, other_audience bigint, "
    "other_signature bigint, score double"
)


def find_nearest_by_signature(
    partners: DataFrame, count: int, min_shared: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each class's top ``count`` matches among the ``partners`` flagged ``is_smallest``."""
    other_cols = (F.col(name).alias(f"other_{name}") for name in ("product_id", *CLASS))
    candidates, metrics = scratch.save_measuring(
        partners.filter("is_smallest").select(*other_cols),
        partners=F.count("*"),
        used=F.bit_or("other_signature"),
        fewest_ordinary=F.min(F.col("other_audience") - F.bit_count("other_signature")),
    )
    neighbours = create_empty_df(partners.sparkSession, _FOUND)
    if not metrics["partners"]:
        return neighbours
    bits = [1 << bit for bit in range(63) if metrics["used"] >> bit & 1]
    classes = partners.select(*CLASS).distinct().withColumn("to_beat", F.lit(0.0))
    pending, pending_count = scratch.save_counting(classes)
    shared_bits = F.col("signature").bitwiseAND(F.col("other_signature"))
    overlap = F.bit_count(shared_bits)

    def refine_neighbours(
        keys: Column, other_keys: Column, condition: Column
    ) -> DataFrame:
        probes = pending.withColumn("key", F.explode(keys))
        matches = (
            fan_out_join(
                probes, candidates.withColumn("key", F.explode(other_keys)), "key"
            )
            .withColumn(
                "score",
                overlap / (F.col("audience") + F.col("other_audience") - overlap),
            )
            .filter(
                condition
                & (overlap >= min_shared)
                & (F.col("score") >= F.col("to_beat"))
            )
        )
        existing = neighbours.drop("place")
        merged = existing.union(matches.select(*existing.columns)).distinct()
        sort_order = [F.desc("score"), "other_product_id"]
        return scratch.save(top_per_group(merged, CLASS, sort_order, count, "place"))

    for radius in _RADII:
        segments = [sum(bits[start :: radius + 3]) for start in range(radius + 3)]
        masks = [sum(triple) for triple in combinations(segments, 3)]
        is_selective = sum(2.0 ** -mask.bit_count() for mask in masks) < 0.5
        if pending_count * metrics["partners"] < FEW_PAIRS or not is_selective:
            break
        probe_keys, other_keys = _masked_hashes("signature", masks), _masked_hashes(
            "other_signature", masks
        )
        neighbours = refine_neighbours(probe_keys, other_keys, F.lit(True))
        min_unshared_users = radius + 1 + metrics["fewest_ordinary"]
        max_unseen_score = F.bit_count("signature") / (
            F.col("audience") + min_unshared_users
        )
        pending, pending_count = scratch.save_counting(
            lookup_join(
                pending, neighbours.filter(F.col("place") == count), CLASS, "left"
            )
            .select(*CLASS, F.zeroifnull("score").alias("to_beat"))
            .filter(F.col("to_beat") <= max_unseen_score)
        )
    if pending_count:
        # Prefix filter: a candidate with the required overlap must share a user in the prefix.
        overlap_to_tie = F.ceil(F.col("to_beat") * F.col("audience") - 1e-9)
        min_overlap = F.greatest(overlap_to_tie, F.lit(min_shared))
        prefix = F.slice(
            _extract_set_bits("signature", bits),
            1,
            F.bit_count("signature") - min_overlap + 1,
        )
        is_first_shared = shared_bits.bitwiseAND(F.col("key") - 1) == 0
        neighbours = refine_neighbours(
            prefix, _extract_set_bits("other_signature", bits), is_first_shared
        )
    return neighbours


def _masked_hashes(signature_col: str, masks: list[int]) -> Column:
    return F.array(
        *(
            F.xxhash64(F.lit(mask), F.col(signature_col).bitwiseAND(mask))
            for mask in masks
        )
    )


def _extract_set_bits(signature_col: str, bits: list[int]) -> Column:
    all_bits = F.lit(bits).cast("array<bigint>")
    return F.filter(all_bits, lambda bit: F.col(signature_col).bitwiseAND(bit) != 0)
