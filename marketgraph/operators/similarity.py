"""Jaccard similarity between products and between users, given user-product pairs.

Pairing all users of a popular product, or all products of a hyperactive account, is quadratic.
Both functions avoid that without dropping a user or product, and every score is exact.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.operators.ordering import add_row_numbers, top_per_group
from marketgraph.operators.signatures import CLASS, find_nearest_by_signature
from marketgraph.operators.skew import fan_out_join, lookup_join
from marketgraph.sources.scratch import ScratchSpace

# A single shared user may be a coincidence.
MIN_SHARED_USERS = 2
# Hyperactive users that fit in a signature: one per non-sign bit of a 64-bit integer.
SIGNATURE_BITS = 63
# A product in the prefix (rarest products) of more users than this is a hot key, for which
# generating all user pairs is too expensive.
CROWD = 256
_BAND_HASHES, _MISSED_AT_THRESHOLD = 4, 0.004
_ROUNDING_MARGIN = 1e-9


def similar_products(
    pairs: DataFrame, k: int = 10, hyperactive: int = 256
) -> DataFrame:
    """Return each product's top ``k`` neighbours by Jaccard similarity of their audiences.

    Neighbours must share at least two users. Candidates come from a self-join on user. To limit
    skew, users with more than ``hyperactive`` products are handled separately:

    - The most active each get a bit in a per-product signature, so their contribution to an
      overlap is a bitwise AND. For products sharing only such users, smaller audiences score
      higher, so the signature search covers only the ``k + 1`` smallest products per signature.
    - Products with no signature bits exclude their most active hyperactive user from the join.
      A true neighbour shares two users, so it still matches on the second, and one lookup then
      corrects the count for the excluded user.
    """
    scratch = ScratchSpace(pairs.sparkSession, "similar-products")
    ranked_pairs = _with_activity_rank(scratch.save(pairs), hyperactive, scratch)
    profiles = _build_product_profiles(ranked_pairs, k, scratch)
    rank = F.col("rank")
    profile_cols = ("product_id", "audience", "signature", "aside")
    other_cols = [f"other_{name}" for name in profile_cols]
    product_users = scratch.save(
        lookup_join(ranked_pairs.filter(F.col("bit") == 0), profiles, ["product_id"])
        .filter(rank.isNull() | ~rank.eqNullSafe(F.col("aside")))
        .select("user_id", *profile_cols)
    )
    signature_profiles = profiles.filter(F.bit_count("signature") >= MIN_SHARED_USERS)
    nearest = find_nearest_by_signature(
        signature_profiles, k + 1, MIN_SHARED_USERS, scratch
    )
    signature_overlap = F.bit_count(
        F.col("signature").bitwiseAND(F.col("other_signature"))
    )
    # Of two distinct excluded users, the more active cannot be in the other product's audience.
    overlap = F.col("shared_users")
    excluded_rank = F.greatest("aside", "other_aside")
    lookup_id = F.when(excluded_rank == F.col("aside"), F.col("other_product_id"))
    candidates = (
        fan_out_join(
            product_users, product_users.toDF("user_id", *other_cols), "user_id"
        )
        .unionByName(
            lookup_join(signature_profiles, nearest, CLASS), allowMissingColumns=True
        )
        .filter(F.col("product_id") != F.col("other_product_id"))
        .groupBy(*profile_cols, *other_cols)
        .agg((F.count("user_id") + signature_overlap).alias("shared_users"))
        .filter((overlap >= MIN_SHARED_USERS) | excluded_rank.isNotNull())
        .withColumns(
            {
                "rank": excluded_rank,
                "opposite": lookup_id.otherwise(F.col("product_id")),
            }
        )
    )
    baskets = ranked_pairs.filter(rank >= SIGNATURE_BITS).select(
        rank, F.col("product_id").alias("opposite"), F.lit(1).alias("also_shared")
    )
    scored = (
        lookup_join(candidates, baskets, ["rank", "opposite"], "left")
        .withColumn("shared_users", overlap + F.zeroifnull("also_shared"))
        .filter(overlap >= MIN_SHARED_USERS)
        .withColumn("similarity", _jaccard(overlap, "audience", "other_audience"))
    )
    order_by = [F.desc("similarity"), "other_product_id"]
    return top_per_group(scored, ["product_id"], order_by, k, "neighbour_rank").select(
        "product_id", "other_product_id", "neighbour_rank", "shared_users", "similarity"
    )


def _with_activity_rank(
    pairs: DataFrame, hyperactive: int, scratch: ScratchSpace
) -> DataFrame:
    """Add each hyperactive user's ``rank`` (0 is most active) and signature ``bit`` (0 if none)."""
    hot_users = pairs.groupBy("user_id").count().filter(F.col("count") > hyperactive)
    ranks = add_row_numbers(hot_users, [], [F.desc("count"), "user_id"], "rank", "of")
    bit = F.when(
        F.col("rank") < SIGNATURE_BITS, F.expr("shiftleft(1L, int(rank))")
    ).otherwise(0)
    ranked = lookup_join(
        pairs, scratch.save(ranks.select("user_id", "rank")), ["user_id"], "left"
    )
    return ranked.withColumn("bit", bit)


def _build_product_profiles(
    ranked_pairs: DataFrame, k: int, scratch: ScratchSpace
) -> DataFrame:
    """Build a profile for every product with enough users to have a neighbour.

    A profile holds the audience size, the signature, the rank of the user excluded from the
    self-join (``aside``), and a flag for the ``k + 1`` smallest products per signature.
    """
    products = scratch.save(
        ranked_pairs.groupBy("product_id")
        .agg(
            F.count("*").alias("audience"),
            F.bit_or("bit").alias("signature"),
            F.when(F.min("rank") >= SIGNATURE_BITS, F.min("rank")).alias("aside"),
        )
        .filter(F.col("audience") >= MIN_SHARED_USERS)
    )
    eligible = products.filter(F.bit_count("signature") >= MIN_SHARED_USERS)
    smallest = top_per_group(
        eligible, ["signature"], ["audience", "product_id"], k + 1, "place"
    )
    flags = smallest.select("product_id", F.lit(True).alias("is_smallest"))
    return products.join(flags, "product_id", "left")


def similar_users(
    pairs: DataFrame, threshold: float = 0.7, min_products: int = 5
) -> DataFrame:
    """Return user pairs whose product sets have a Jaccard similarity of at least ``threshold``.

    Uses prefix filtering: two such users must share a product in their prefixes, i.e. their rarest
    products (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
    Candidates are joined on prefixes only, so popular products generate no pairs but still count
    during verification. No pair is missed unless the prefix products are themselves hot keys. In
    that case users must also share a MinHash band, which misses 0.4% of the pairs exactly at the
    threshold.
    """
    scratch = ScratchSpace(pairs.sparkSession, "similar-users")
    pairs = scratch.save(pairs)
    popularity = pairs.groupBy("product_id").agg(F.count("*").alias("popularity"))
    items = scratch.save(lookup_join(pairs, popularity, ["product_id"]))
    users = _compute_prefix_filter_limits(items, threshold).filter(
        F.col("size") >= min_products
    )
    items = scratch.save(lookup_join(items, users, ["user_id"]))

    prefix_items = _with_bands(items, threshold, scratch)

    def select_prefix(side: str) -> DataFrame:
        return prefix_items.filter(
            F.col("popularity") <= F.col(f"{side}_limit")
        ).select(
            F.xxhash64("product_id", "band").alias("meeting"),
            F.col("product_id").alias(f"{side}_product"),
            F.col("user_id").alias(side),
            F.col("size").alias(f"{side}_size"),
            f"{side}_limit",
            f"{side}_rest",
        )

    def similarity(overlap: Column) -> Column:
        return _jaccard(overlap, "smaller_size", "larger_size")

    def size_sort_key(side: str) -> Column:
        return F.struct(F.col(f"{side}_size").alias("size"), F.col(side).alias("id"))

    # The join finds all matches up to the lower of the two popularity limits. Any further overlap
    # is bounded by that user's suffix size (the number of products outside their prefix).
    suffix_size = F.when(
        F.col("smaller_limit") <= F.col("larger_limit"), F.col("smaller_rest")
    ).otherwise(F.col("larger_rest"))
    pair_cols = ("smaller", "larger", "smaller_size", "larger_size")
    candidates = (
        fan_out_join(select_prefix("larger"), select_prefix("smaller"), "meeting")
        .filter(size_sort_key("smaller") < size_sort_key("larger"))
        .filter(similarity(F.col("smaller_size")) >= threshold)
        .groupBy(*pair_cols)
        .agg(
            (F.count_distinct("smaller_product") + F.max(suffix_size)).alias("at_most")
        )
        .filter(similarity(F.least("at_most", "smaller_size")) >= threshold)
    )
    user_items = items.select("user_id", "product_id")
    smaller_items = lookup_join(
        candidates, user_items.toDF("smaller", "product_id"), ["smaller"]
    )
    larger_items = user_items.toDF("larger", "product_id")
    return (
        lookup_join(smaller_items, larger_items, larger_items.columns, "left_semi")
        .groupBy(*pair_cols)
        .count()
        .select(
            F.least("smaller", "larger").alias("user_a"),
            F.greatest("smaller", "larger").alias("user_b"),
            F.col("count").alias("shared_products"),
            similarity(F.col("count")).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )


def _with_bands(items: DataFrame, threshold: float, scratch: ScratchSpace) -> DataFrame:
    """Return prefix items with a MinHash ``band`` column.

    Items of hot products are exploded to one row per band of the user; others get a null band.
    """
    prefix = items.filter(F.col("popularity") <= F.col("larger_limit"))
    is_probed = F.bool_or(F.col("popularity") <= F.col("smaller_limit"))
    user_counts = prefix.groupBy("product_id").agg(
        F.when(is_probed, F.count("*")).alias("count")
    )
    hot_keys, hot_key_count = scratch.save_counting(
        user_counts.filter(F.col("count") > CROWD)
    )
    if not hot_key_count:
        return prefix.withColumn("band", F.lit(None).cast("bigint"))
    band_miss_rate = max(1 - threshold**_BAND_HASHES, _MISSED_AT_THRESHOLD)
    bands = [
        F.xxhash64(
            *(
                F.min(F.hash("product_id", F.lit([band, n])))
                for n in range(_BAND_HASHES)
            )
        )
        for band in range(math.ceil(math.log(_MISSED_AT_THRESHOLD, band_miss_rate)))
    ]
    sketches = items.groupBy("user_id").agg(F.array(*bands).alias("bands"))
    df = lookup_join(
        lookup_join(prefix, hot_keys, ["product_id"], "left"), sketches, ["user_id"]
    )
    band = F.explode_outer(F.when(F.col("count").isNotNull(), F.col("bands")))
    return scratch.save(df).select(*prefix.columns, band.alias("band"))


def _compute_prefix_filter_limits(items: DataFrame, threshold: float) -> DataFrame:
    """Compute each user's prefix popularity cutoff (``limit``) and suffix size (``rest``).

    Above the cutoff, too few products remain to reach ``threshold`` on their own. The user with
    fewer products must share a larger fraction of them, so each side of a pair has its own cutoff.
    The window holds one row per distinct popularity, so it stays small even for hyperactive users.
    """
    min_overlap_ratios = {
        "larger": threshold,
        "smaller": 2 * threshold / (1 + threshold),
    }
    user_window = Window.partitionBy("user_id")
    size, suffix_size = F.col("size"), F.col("rest")
    agg_exprs = []
    for side, min_ratio in min_overlap_ratios.items():
        below_min_ratio = suffix_size / size < min_ratio - _ROUNDING_MARGIN
        agg_exprs.append(
            F.min(F.when(below_min_ratio, F.col("popularity"))).alias(f"{side}_limit")
        )
        agg_exprs.append(
            F.max(F.when(below_min_ratio, suffix_size)).alias(f"{side}_rest")
        )
    return (
        items.groupBy("user_id", "popularity")
        .count()
        .withColumn("size", F.sum("count").over(user_window))
        .withColumn(
            "rest", size - F.sum("count").over(user_window.orderBy("popularity"))
        )
        .groupBy("user_id", "size")
        .agg(*agg_exprs)
    )


def _jaccard(overlap: Column, size: str, other_size: str) -> Column:
    return overlap / (F.col(size) + F.col(other_size) - overlap)
