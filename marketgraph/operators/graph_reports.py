"""Graph reports over the event history: node activity, growth and degree distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.functions.times import floor_to_multiple, utc_date
from marketgraph.operators import graph
from marketgraph.operators.ordering import (
    add_running_aggregates,
    running_sum,
    top_per_group,
)
from marketgraph.operators.view import MAX_VISIBLE_NODES, degree_sort_order
from marketgraph.operators.windows import BATCHES_PER_BLOCK
from marketgraph.schemas import EDGE_KEY, INTENT, LIKE, NODE_KEY, OFFER, PURCHASE
from marketgraph.session import limit_partition_size
from marketgraph.sources.scratch import ScratchSpace

_WEIGHT_COLUMNS = {
    LIKE: "like_weight",
    INTENT: "intent_weight",
    PURCHASE: "purchase_weight",
    OFFER: "offer_weight",
}


def vertex_occurrence_stats(events: DataFrame) -> DataFrame:
    """Return each vertex's event count, first and last event time, and its id's role count."""
    return (
        graph.raw_vertices(events, "event_time")
        .groupBy(*NODE_KEY)
        .agg(
            F.count("*").alias("nb_events"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .withColumn(
            "nb_roles", F.count("*").over(Window.partitionBy("node_id")).cast("int")
        )
    )


def compute_activity_metrics(events: DataFrame) -> DataFrame:
    """Count each id's distinct neighbours, distinct edges and occurrences by edge type."""
    weight_cols = ["total_weight", *_WEIGHT_COLUMNS.values()]
    # Key each pair in id order so that edges in both directions count as one neighbour.
    pairs = (
        graph.aggregate_edges(events)
        .groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .agg(
            F.count("*").alias("total_degree"),
            F.sum("weight").alias("total_weight"),
            *(
                F.sum(
                    F.when(F.col("edge_type") == edge_type, F.col("weight")).otherwise(
                        0
                    )
                ).alias(name)
                for edge_type, name in _WEIGHT_COLUMNS.items()
            ),
        )
    )
    is_neighbour = F.col("incoming") | (F.col("node_id") != F.col("other_id"))
    return (
        graph.explode_endpoints(pairs, "total_degree", *weight_cols)
        .groupBy("node_id")
        .agg(
            F.count_if(is_neighbour).alias("nb_neighbours"),
            *(F.sum(name).alias(name) for name in ("total_degree", *weight_cols)),
        )
    )


def degree_histogram(nodes: DataFrame) -> DataFrame:
    """Count nodes per role and degree, with the share of the role at that degree or above.

    The window is small: ``E`` edges allow at most about ``2 * sqrt(E)`` distinct degrees.
    """
    role_window = Window.partitionBy("node_type")
    cumulative_count = F.sum("nb_nodes").over(
        role_window.orderBy(F.desc("total_degree"))
    )
    return (
        nodes.groupBy("node_type", "total_degree")
        .agg(F.count("*").alias("nb_nodes"))
        .withColumn(
            "share_at_least", cumulative_count / F.sum("nb_nodes").over(role_window)
        )
    )


def growth_by_batch(history: DataFrame) -> DataFrame:
    """Count events, new nodes and new edges per batch, with running node and edge totals."""

    def get_first_occurrences(
        df: DataFrame, keys: tuple[str, ...], kind: str
    ) -> DataFrame:
        first_seen = df.groupBy(*keys).agg(F.min("batch_id").alias("batch_id"))
        return first_seen.select("batch_id", F.lit(kind).alias("kind"))

    additions = (
        history.select("batch_id", F.lit("event").alias("kind"))
        .union(
            get_first_occurrences(
                graph.raw_vertices(history, "batch_id"), NODE_KEY, "node"
            )
        )
        .union(
            get_first_occurrences(
                graph.raw_edges(history, "batch_id"), EDGE_KEY, "edge"
            )
        )
    )
    batch_counts = additions.groupBy("batch_id").agg(
        F.count_if(F.col("kind") == "event").alias("nb_events"),
        F.count_if(F.col("kind") == "node").alias("new_nodes"),
        F.count_if(F.col("kind") == "edge").alias("new_edges"),
    )
    return add_running_aggregates(
        batch_counts,
        keys=[],
        order=["batch_id"],
        block=floor_to_multiple(F.col("batch_id"), BATCHES_PER_BLOCK),
        columns={
            "nb_nodes": running_sum("new_nodes"),
            "nb_edges": running_sum("new_edges"),
        },
    )


def top_nodes_by_day(events: DataFrame, k: int = MAX_VISIBLE_NODES) -> DataFrame:
    """Return the top ``k`` nodes by degree as of the end of each UTC date with events.

    Degrees never decrease, so a node in a day's top ``k`` was also in the top ``k`` of the nodes
    that changed on the day it last changed. Only those ``k`` candidates per day are forward-filled,
    rather than every node. The candidates are computed eagerly, in tasks of bounded size.
    """
    dated_events = events.filter(F.col("event_time").isNotNull()).withColumn(
        "day", utc_date("event_time")
    )
    order = degree_sort_order()
    # Each event produces two edges.
    with limit_partition_size(events.sparkSession, 2 * events.count()):
        candidates = ScratchSpace(events.sparkSession, "contenders").save(
            top_per_group(_degree_changes(dated_events), ["day"], order, k, "node_rank")
        )
    calendar = dated_events.select("day").distinct().agg(F.collect_list("day")).scalar()
    valid_to = F.col("next_change")
    effective_dates = F.filter(
        "calendar",
        lambda day: (day >= F.col("day")) & (valid_to.isNull() | (day < valid_to)),
    )
    daily_degrees = candidates.withColumn("calendar", calendar).select(
        F.explode(effective_dates).alias("as_of_date"), *NODE_KEY, "total_degree"
    )
    return top_per_group(daily_degrees, ["as_of_date"], order, k, "node_rank").select(
        "as_of_date", "node_rank", *NODE_KEY, "total_degree"
    )


def top_products_by_category(events: DataFrame, k: int = 10) -> DataFrame:
    """Rank products by in-degree within their most frequent category and keep the top ``k``."""
    by_product_category = events.filter(F.col("product_id").isNotNull()).groupBy(
        "product_id", "product_cat"
    )
    category_sort_key = F.struct(
        F.col("product_cat").isNull(), -F.col("count"), "product_cat"
    )
    categories = (
        by_product_category.count()
        .groupBy("product_id")
        .agg(F.min(category_sort_key)["product_cat"].alias("product_cat"))
    )
    in_degrees = (
        graph.aggregate_edges(events)
        .groupBy(F.col("dst").alias("product_id"))
        .agg(F.count("*").alias("in_degree"))
    )
    products = categories.join(in_degrees, "product_id", "left").fillna(
        0, ["in_degree"]
    )
    order = [F.desc("in_degree"), "product_id"]
    return top_per_group(products, ["product_cat"], order, k, "product_rank").select(
        "product_cat", "product_rank", "product_id", "in_degree"
    )


def _degree_changes(dated_events: DataFrame) -> DataFrame:
    """Return each node's end-of-day degree for every day its id gained an edge or a role."""
    first_day = F.min("day").alias("day")
    new_edges = graph.raw_edges(dated_events, "day").groupBy(*EDGE_KEY).agg(first_day)
    new_endpoints = graph.explode_endpoints(new_edges, "day")
    new_roles = (
        graph.raw_vertices(dated_events, "day").groupBy(*NODE_KEY).agg(first_day)
    )
    deltas = new_endpoints.select(
        "node_id", "day", F.lit(1).alias("edges"), F.lit(0).alias("roles")
    )
    deltas = deltas.union(
        new_roles.select("node_id", "day", F.lit(0), graph.role_bit(F.col("node_type")))
    )
    node_window = Window.partitionBy("node_id").orderBy("day")
    return (
        deltas.groupBy("node_id", "day")
        .agg(F.sum("edges").alias("edges"), F.bit_or("roles").alias("roles"))
        .select(
            "node_id",
            "day",
            F.lead("day").over(node_window).alias("next_change"),
            F.sum("edges").over(node_window).alias("total_degree"),
            F.bit_or("roles").over(node_window).alias("roles"),
        )
        .select("*", graph.explode_roles(F.col("roles")))
    )
