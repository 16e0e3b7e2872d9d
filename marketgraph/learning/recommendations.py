"""Recommend products that are popular among users with similar preferences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgraph.operators.journeys import USER_PRODUCT_KEYS, filter_valid_actions
from marketgraph.operators.ordering import add_row_numbers, top_per_group
from marketgraph.operators.skew import lookup_join, replicate_rows
from marketgraph.schemas import ACTIONS
from marketgraph.sources.scratch import ScratchSpace

# Pseudo-count added to each group's size, to avoid overconfident scores for small groups.
GROUP_PRIOR = 5


def recommend(events_df: DataFrame, k: int = 10, nb_iterations: int = 2) -> DataFrame:
    """Return each user's top ``k`` products, excluding those they have already interacted with.

    Users are clustered by preference. A product's ``score`` is the share of the user's group that
    interacted with it, or the share of all users if higher. No user-product cross join is needed:
    for a user with ``n`` products, the exact top ``k`` unseen ones are among the first ``n + k``
    entries of the group ranking and the global ranking.
    """
    scratch = ScratchSpace(events_df.sparkSession, "recommendations")
    pairs_df = scratch.save(
        filter_valid_actions(events_df, *ACTIONS)
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(F.min(F.xxhash64(F.coalesce("seller_id", "product_id"))).alias("group"))
    )
    users_df = scratch.save(_cluster_users(pairs_df, nb_iterations, scratch))
    # The null group contains all users and provides the global ranking.
    memberships_df = users_df.withColumn(
        "group", F.explode(F.array("group", F.lit(None)))
    )
    interactions_df = pairs_df.drop("group")
    # Force a sort-merge join: Spark's size estimate ignores replication and may cause a broadcast.
    candidate_ranks_df = replicate_rows(
        memberships_df, F.col("voters") + k, "place"
    ).hint("merge")
    candidates_df = lookup_join(
        candidate_ranks_df,
        _rank_products_by_group(interactions_df, memberships_df),
        ["group", "place"],
    )
    scored_df = (
        candidates_df.groupBy(*USER_PRODUCT_KEYS)
        .agg(F.max("score").alias("score"))
        .join(interactions_df, list(USER_PRODUCT_KEYS), "left_anti")
    )
    top_k_df = top_per_group(
        scored_df, ["user_id"], [F.desc("score"), "product_id"], k, "product_rank"
    )
    return top_k_df.select("user_id", "product_rank", "product_id", "score")


def _cluster_users(
    pairs_df: DataFrame, nb_iterations: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each user's ``group`` and product count (``voters``), using label propagation.

    Products start in the group of their most frequent seller. Users and products then alternately
    adopt the majority group of their neighbours. A product's vote is weighted by the agreement
    among its users, so universally popular products have little influence.
    """
    interactions_df = pairs_df.drop("group")
    unit_weight = F.lit(1.0)

    def propagate_labels(product_votes_df: DataFrame) -> DataFrame:
        products_df = scratch.save(
            _majority_vote(product_votes_df, "product_id", unit_weight)
        )
        agreement = F.col("support") / (F.col("voters") + 1)
        return _majority_vote(
            lookup_join(interactions_df, products_df, ["product_id"]),
            "user_id",
            agreement,
        )

    users_df = propagate_labels(pairs_df)
    for _ in range(nb_iterations):
        users_df = propagate_labels(
            lookup_join(interactions_df, scratch.save(users_df), ["user_id"])
        )
    return users_df.drop("support")


def _majority_vote(votes_df: DataFrame, key_col: str, weight: Column) -> DataFrame:
    # Decimal sums are independent of row order, which keeps tie-breaking deterministic.
    support = F.sum(weight.cast("decimal(7, 6)")).cast("double")
    vote_totals_df = votes_df.groupBy(key_col, "group").agg(
        support.alias("support"), F.count("*").alias("voters")
    )
    return (
        vote_totals_df.groupBy(key_col)
        .agg(
            F.max(F.struct("support", "group")).alias("winner"),
            F.sum("voters").alias("voters"),
        )
        .select(key_col, "winner.*", "voters")
    )


def _rank_products_by_group(
    interactions_df: DataFrame, memberships_df: DataFrame
) -> DataFrame:
    """Return each group's products with their ``score`` and rank (``place``, 0 for the best)."""
    user_counts_df = (
        lookup_join(interactions_df, memberships_df, ["user_id"])
        .groupBy("group", "product_id")
        .count()
    )
    ranked_df = add_row_numbers(
        user_counts_df, ["group"], [F.desc("count"), "product_id"], "place", "length"
    )
    group_sizes_df = memberships_df.groupBy("group").agg(
        (F.count("*") + GROUP_PRIOR).alias("members")
    )
    return lookup_join(ranked_df, group_sizes_df, ["group"]).select(
        "group",
        "place",
        "product_id",
        (F.col("count") / F.col("members")).alias("score"),
    )
