"""Two-hop graph queries: users and sellers with shared products, and products with shared users.

Pairing all users of a popular product, or all products of a very active account, is quadratic.
Each function here is exact and documents how it prunes or distributes those pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgraph.operators.graph import has_both_endpoints
from marketgraph.operators.skew import fan_out_join, lookup_join
from marketgraph.operators.view import filter_edges_by_type
from marketgraph.schemas import ACTIONS, OFFER, PURCHASE
from marketgraph.sources.scratch import ScratchSpace


def interests(edges: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, product_id`` pairs with a like, an intent or a purchase."""
    return _get_user_product_edges(edges).select("user_id", "product_id").distinct()


def offers(edges: DataFrame) -> DataFrame:
    """Return the ``seller_id, product_id`` pairs with an offer edge."""
    offer_edges = filter_edges_by_type(edges, OFFER).filter(has_both_endpoints())
    return offer_edges.select(
        F.col("src").alias("seller_id"), F.col("dst").alias("product_id")
    )


def link_users_to_sellers(edges: DataFrame) -> DataFrame:
    """Aggregate each user's interactions with each seller's products into counts and a weight.

    Every user-seller pair of a product is in the result, so the join is salted rather than pruned.
    """
    user_interests = (
        _get_user_product_edges(edges)
        .groupBy("user_id", "product_id")
        .agg(
            F.sum("weight").alias("weight"),
            F.bool_or(F.col("edge_type") == PURCHASE).alias("bought"),
        )
    )
    saved_interests = ScratchSpace(edges.sparkSession, "tastes").save(user_interests)
    return (
        fan_out_join(saved_interests, offers(edges), "product_id")
        .groupBy("user_id", "seller_id")
        .agg(
            F.count("*").alias("nb_products"),
            F.count_if("bought").alias("nb_bought"),
            F.sum("weight").alias("interest_weight"),
        )
    )


def find_competing_sellers(edges: DataFrame) -> DataFrame:
    """Find seller pairs with products in common, and the overlap as a share of each catalogue.

    Every seller pair of a product is in the result, so the join is salted rather than pruned.
    """
    seller_products = offers(edges)
    offers_a, offers_b = (
        seller_products.toDF(f"seller_{side}", "product_id") for side in "ab"
    )
    pairs = (
        fan_out_join(offers_a, offers_b, "product_id")
        .filter(F.col("seller_a") < F.col("seller_b"))
        .groupBy("seller_a", "seller_b")
        .agg(F.count("*").alias("shared_products"))
    )
    product_counts = seller_products.groupBy("seller_id").count()
    for side in "ab":
        pairs = (
            lookup_join(
                pairs,
                product_counts.toDF(f"seller_{side}", "range"),
                [f"seller_{side}"],
            )
            .withColumn(f"share_of_{side}", F.col("shared_products") / F.col("range"))
            .drop("range")
        )
    return pairs


def four_cycles(pairs: DataFrame) -> DataFrame:
    """Count each product's users and the 4-cycles (two users, two products) that contain it.

    Each cycle is counted once, from its highest-degree vertex (Wang et al., "Vertex priority
    based butterfly counting", 2019). Wedges (two-hop paths) must start at that vertex, so a hub is
    rarely the middle of one, and each edge costs only the smaller of its endpoints' degrees.
    """
    scratch = ScratchSpace(pairs.sparkSession, "four-cycles")
    pairs = scratch.save(pairs)
    product_degrees = pairs.groupBy("product_id").agg(F.count("*").alias("nb_users"))
    user_degrees = pairs.groupBy("user_id").agg(F.count("*").alias("nb_products"))
    candidate_edges = scratch.save(
        lookup_join(
            lookup_join(
                pairs, product_degrees.filter(F.col("nb_users") > 1), ["product_id"]
            ),
            user_degrees.filter(F.col("nb_products") > 1),
            ["user_id"],
        )
    )

    def find_wedges(
        end_col: str, degree_col: str, middle_col: str, has_priority: Column
    ) -> DataFrame:
        hops = candidate_edges.select(
            middle_col, end_col, degree_col, has_priority.alias("leads")
        )
        first_hop = (
            hops.filter("leads").drop("leads").toDF(middle_col, "start", "start_degree")
        )
        second_hop = hops.drop("leads").toDF(middle_col, "end", "end_degree")
        has_higher_degree = F.col("start_degree") > F.col("end_degree")
        has_equal_degree = F.col("start_degree") == F.col("end_degree")
        return (
            fan_out_join(second_hop, first_hop, middle_col)
            .filter(
                has_higher_degree | (has_equal_degree & (F.col("start") > F.col("end")))
            )
            .select("start", middle_col, "end")
        )

    def count_parallel_wedges(wedges: DataFrame) -> DataFrame:
        return wedges.groupBy("start", "end").count().filter(F.col("count") > 1)

    product_has_priority = F.col("nb_users") >= F.col("nb_products")
    wedge_count = F.col("count")
    endpoint_cycles = count_parallel_wedges(
        find_wedges("product_id", "nb_users", "user_id", product_has_priority)
    ).select(
        F.explode(F.array("start", "end")).alias("product_id"),
        F.shiftright(wedge_count * (wedge_count - 1), 1).alias("cycles"),
    )
    user_wedges = find_wedges(
        "user_id", "nb_products", "product_id", ~product_has_priority
    )
    middle_cycles = lookup_join(
        user_wedges, count_parallel_wedges(user_wedges), ["start", "end"]
    ).select("product_id", (wedge_count - 1).alias("cycles"))
    cycle_counts = (
        endpoint_cycles.union(middle_cycles)
        .groupBy("product_id")
        .agg(F.sum("cycles").alias("nb_cycles"))
    )
    return product_degrees.join(cycle_counts, "product_id", "left").fillna(
        0, ["nb_cycles"]
    )


def _get_user_product_edges(edges: DataFrame) -> DataFrame:
    action_edges = filter_edges_by_type(edges, *ACTIONS).filter(has_both_endpoints())
    return action_edges.withColumnsRenamed({"src": "user_id", "dst": "product_id"})
