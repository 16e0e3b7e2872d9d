"""Approximate aggregation jobs that trade a small, bounded error for less shuffling.

The ``EXACT_*_SQL`` statements compute the exact results used to validate the estimates.
"""

from pyspark.sql import DataFrame, SparkSession

from marketgraph.operators import overlap, sketches
from marketgraph.plans import sql
from marketgraph.sources.scratch import allocate_scratch_dir
from marketgraph.sources.tables import read_table
from marketgraph.sources.versions import Table, publish_table

DAILY_AUDIENCES = Table(
    "daily_audiences",
    "seller_id string, event_date date, nb_actions bigint, users binary",
)


def approx_degree_centrality(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate degrees per node ID from the event history without materializing distinct edges."""
    return sketches.estimate_degrees(read_table(spark, tables, "event_history"))


EXACT_DEGREES_SQL = f"""
WITH {sql.HISTORY}, {sql.GRAPH}
SELECT DISTINCT node_id, in_degree, out_degree FROM central WHERE total_degree > 0
"""


def approx_rolling_users(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Store a distinct-user sketch per seller and day; return daily and seven-day estimates."""
    daily_df = sketches.daily_audiences(read_table(spark, tables, "event_history"))
    published_df = publish_table(
        daily_df,
        store or allocate_scratch_dir(spark, "audiences").path,
        DAILY_AUDIENCES,
    )
    return sketches.estimate_rolling_distinct_users(published_df)


EXACT_ROLLING_USERS_SQL = f"""
WITH {sql.HISTORY}, visits AS (
    SELECT seller_id, user_id, event_time::DATE AS day FROM events
    WHERE seller_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT seller_id, event_date, count(*) FILTER (day = event_date) AS nb_actions,
       count(DISTINCT user_id) FILTER (day = event_date) AS users_day,
       count(DISTINCT user_id) AS users_week
FROM (SELECT DISTINCT seller_id, day AS event_date FROM visits) JOIN visits USING (seller_id)
WHERE event_date - day BETWEEN 0 AND 6 GROUP BY seller_id, event_date
"""


def approx_price_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate price quantiles per product category and action type."""
    return sketches.estimate_price_quantiles(read_table(spark, tables, "event_history"))


EXACT_PRICE_LISTS_SQL = """
SELECT product_cat, action_type, list(price ORDER BY price) AS prices
FROM event_history WHERE isfinite(price) GROUP BY ALL
"""


def approx_heavy_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy hitters: users, sellers and products that appear in at least 0.5% of events."""
    return sketches.find_heavy_hitters(read_table(spark, tables, "event_history"))


EXACT_NODE_EVENTS_SQL = f"""
WITH {sql.HISTORY}, {sql.GRAPH}
SELECT node_type, node_id, (sum(count(*)) OVER (PARTITION BY node_type))::BIGINT AS role_events,
       count(*) AS nb_events
FROM sightings GROUP BY node_type, node_id
"""


def approx_two_hop_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct users reachable from each user through shared products."""
    return sketches.estimate_two_hop_reach(
        overlap.interests(read_table(spark, tables, "graph_edges"))
    )


EXACT_TWO_HOP_REACH_SQL = f"""
WITH {sql.INTERESTS}
SELECT a.user_id, count(DISTINCT product_id) AS nb_products, count(DISTINCT b.user_id) AS reach
FROM interests a JOIN interests b USING (product_id) GROUP BY a.user_id
"""
