"""Approximate aggregations using mergeable sketches, for when exact distinct sets cost too much."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.functions.checks import finite_price
from marketgraph.functions.hashing import distinct_sketch, scramble
from marketgraph.functions.times import utc_date
from marketgraph.operators import graph
from marketgraph.operators.ordering import top_per_group
from marketgraph.operators.skew import lookup_join
from marketgraph.schemas import EDGE_KEY

# A reach sketch is copied to every user of its product, so it is kept smaller: about 2% error.
REACH_SKETCH_BITS = 11
PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_degrees(events: DataFrame) -> DataFrame:
    """Estimate in- and out-degrees with one shuffle of sketches instead of all distinct edges."""

    def estimate_distinct_edges(direction: Column) -> Column:
        edge_hash = F.when(direction, F.xxhash64("other_id", "edge_type"))
        return F.hll_sketch_estimate(distinct_sketch(edge_hash))

    return (
        graph.explode_endpoints(graph.raw_edges(events), "edge_type")
        .groupBy("node_id")
        .agg(
            estimate_distinct_edges(F.col("incoming")).alias("approx_in_degree"),
            estimate_distinct_edges(~F.col("incoming")).alias("approx_out_degree"),
        )
    )


def daily_audiences(events: DataFrame) -> DataFrame:
    """Return the event count and a mergeable ``users`` sketch per seller and UTC date."""
    return (
        events.dropna(subset=["seller_id", "user_id", "event_time"])
        .groupBy("seller_id", utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("nb_actions"),
            distinct_sketch(F.col("user_id")).alias("users"),
        )
    )


def estimate_rolling_distinct_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct users from :func:`daily_audiences` output."""
    week_window = (
        Window.partitionBy("seller_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "seller_id",
        "event_date",
        "nb_actions",
        F.hll_sketch_estimate("users").alias("approx_users_day"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(week_window)).alias(
            "approx_users_week"
        ),
    )


def estimate_price_quantiles(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate price quantiles per category and action, within a relative ``rank_error``."""
    probabilities = list(PRICE_QUANTILES.values())
    return (
        events.filter(finite_price().isNotNull())
        .groupBy("product_cat", "action_type")
        .agg(
            F.count("*").alias("nb_prices"),
            F.percentile_approx(
                "price", probabilities, math.ceil(1 / rank_error)
            ).alias("quantiles"),
        )
        .withColumns(
            {name: F.col("quantiles")[i] for i, name in enumerate(PRICE_QUANTILES)}
        )
        .drop("quantiles")
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find ids with at least ``min_share`` of their role's events, using a frequent-items sketch.

    Both the counts and the cut-off are accurate to within ``tolerance`` times the role's events.
    """
    # A sketch of m counters overestimates by at most 3.5 / m of the total.
    num_counters = math.ceil(7 / tolerance)
    max_items = math.ceil(1 / (min_share - tolerance))
    frequent = F.call_function(
        "approx_top_k", F.col("node_id"), F.lit(max_items), F.lit(num_counters)
    )
    return (
        graph.raw_vertices(events)
        .groupBy("node_type")
        .agg(F.count("*").alias("role_events"), frequent.alias("frequent"))
        .select(
            "node_type",
            "role_events",
            F.inline("frequent").alias("node_id", "approx_events"),
        )
        .filter(
            F.col("approx_events") >= F.col("role_events") * (min_share - tolerance / 2)
        )
        .select("node_type", "node_id", "role_events", "approx_events")
    )


def estimate_two_hop_reach(interests: DataFrame) -> DataFrame:
    """Estimate how many users share a product with each user by merging audience sketches."""
    audiences = interests.groupBy("product_id").agg(
        distinct_sketch(F.col("user_id"), REACH_SKETCH_BITS).alias("audience")
    )
    return (
        lookup_join(interests, audiences, ["product_id"])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("nb_products"),
            F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("approx_reach"),
        )
    )


def sample_edges(edges: DataFrame, per_target: int = 10, seed: int = 0) -> DataFrame:
    """Sample each target's edges uniformly and deterministically by keeping the smallest hashes."""
    valid_edges = edges.filter(graph.has_both_endpoints())
    hash_order = [scramble(seed, *EDGE_KEY), "src", "edge_type"]
    edge_counts = valid_edges.groupBy("dst").agg(F.count("*").alias("nb_edges"))
    return (
        top_per_group(valid_edges, ["dst"], hash_order, per_target, "draw")
        .join(edge_counts, "dst")
        .select(*edges.columns, "nb_edges")
    )
