"""Data quality checks for data that was stored without validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgraph.functions import checks
from marketgraph.functions.times import utc_date
from marketgraph.operators.graph import (
    Graph,
    attach_degrees,
    degrees,
    explode_endpoints,
    raw_edges,
)
from marketgraph.operators.skew import lookup_join
from marketgraph.schemas import EDGE_KEY, NODE_KEY, OFFER, PRODUCT, ROLES, SELLER, USER


def find_graph_issues(graph: Graph) -> DataFrame:
    """Return a row per id and issue: missing node, multiple roles, unknown role or wrong degree."""
    degree_cols = ("in_degree", "out_degree", "total_degree")
    nb_rows = F.count("*")

    def value_if_consistent(name: str) -> Column:
        return F.when(
            (F.count(name) == nb_rows) & (F.min(name) == F.max(name)), F.min(name)
        )

    stored = (
        graph.nodes.filter(F.col("node_id").isNotNull())
        .groupBy("node_id")
        .agg(
            nb_rows.alias("nb_rows"),
            F.count_if(F.col("node_type").isin(*ROLES)).alias("nb_known"),
            F.array(*map(value_if_consistent, degree_cols)).alias("stored_degrees"),
        )
    )
    edges_in = F.zeroifnull("in_degree")
    edges_out = F.zeroifnull("out_degree")
    expected_degrees = F.array(edges_in, edges_out, edges_in + edges_out)
    rules = {
        "missing_node": F.col("nb_rows").isNull(),
        "several_roles": F.col("nb_rows") > 1,
        "unknown_role": F.col("nb_known") < F.col("nb_rows"),
        "wrong_degree": F.col("stored_degrees") != expected_degrees,
    }
    issues = F.array_compact(
        F.array(*(F.when(rule, issue) for issue, rule in rules.items()))
    )
    return stored.join(degrees(graph.edges), "node_id", "full").select(
        "node_id",
        F.explode(issues).alias("issue"),
        edges_in.alias("edges_in"),
        edges_out.alias("edges_out"),
    )


def repair_nodes(graph: Graph) -> DataFrame:
    """Recompute node degrees from the edges and add an ``is_new`` node per missing endpoint.

    A missing endpoint's role is inferred from its edges: a target is a product, the source of an
    offer is a seller, and any other source is a user.
    """
    stored = graph.nodes.select(*NODE_KEY).filter(F.col("node_id").isNotNull())
    inferred_role = F.when(F.col("incoming"), PRODUCT).when(
        F.col("edge_type") == OFFER, SELLER
    )
    missing = (
        explode_endpoints(graph.edges, "edge_type")
        .select("node_id", inferred_role.otherwise(USER).alias("node_type"))
        .distinct()
        .transform(lookup_join, stored.select("node_id"), ["node_id"], "left_anti")
        .withColumn("is_new", F.lit(True))
    )
    return attach_degrees(
        stored.withColumn("is_new", F.lit(False)).union(missing), graph.edges
    )


def daily_quality(history: DataFrame, categories: DataFrame) -> DataFrame:
    """Count duplicate rows and rows with missing ids or invalid values per UTC event date."""
    dedup_cols = [name for name in history.columns if name != "batch_id"]
    known_categories = categories.select(
        "product_cat", F.lit(True).alias("known_category")
    )

    def count_rows_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        history.groupBy(*dedup_cols)
        .count()
        .join(known_categories, "product_cat", "left")
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            F.sum("count").alias("nb_rows"),
            F.sum(F.col("count") - 1).alias("nb_repeats"),
            count_rows_if(checks.has_missing_id()).alias("nb_missing_id"),
            count_rows_if(checks.has_unknown_action()).alias("nb_bad_action"),
            count_rows_if(F.col("known_category").isNull()).alias("nb_bad_category"),
            count_rows_if(~checks.has_valid_price()).alias("nb_bad_price"),
        )
    )


def daily_volumes(dated_history: DataFrame) -> DataFrame:
    """Compute row, batch and price totals per ``event_date`` to reconcile a copy of the history."""
    return dated_history.groupBy("event_date").agg(
        F.count("*").alias("nb_rows"),
        F.count_distinct("batch_id").alias("nb_batches"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.sum(checks.finite_price()).alias("total_price"),
    )


def reconcile_edge_weights(edges: DataFrame, history: DataFrame) -> DataFrame:
    """Return every edge in either input with its published ``weight`` and ``history_weight``."""
    occurrences = raw_edges(history, F.lit(1).alias("history_weight"))
    sums = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("weight", "history_weight")
    )
    return (
        edges.unionByName(occurrences, allowMissingColumns=True)
        .groupBy(*EDGE_KEY)
        .agg(*sums)
    )
