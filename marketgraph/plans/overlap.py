"""Overlap and similarity jobs over two-hop paths in the published graph."""

from pyspark.sql import DataFrame, SparkSession

from marketgraph.operators import overlap, similarity
from marketgraph.plans import sql
from marketgraph.sources.tables import read_table

_PRODUCT_PAIRS_CTE = f"""
{sql.INTERESTS}, audiences AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size FROM interests
), product_pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_users,
           count(*) / (max(a.size + b.size) - count(*)) AS similarity
    FROM audiences a JOIN audiences b USING (user_id) WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
)"""


def user_seller_links(spark: SparkSession, tables: str) -> DataFrame:
    """Link each user to the sellers offering products that the user interacted with."""
    return overlap.link_users_to_sellers(read_table(spark, tables, "graph_edges"))


USER_SELLER_LINKS_SQL = f"""
WITH {sql.OFFERS}
SELECT src AS user_id, seller_id, count(DISTINCT dst) AS nb_products,
       count(DISTINCT dst) FILTER (edge_type = 'ACHAT') AS nb_bought,
       sum(e.weight)::BIGINT AS interest_weight
FROM graph_edges e JOIN offers ON dst = product_id
WHERE edge_type IN ('AIME', 'VOUT', 'ACHAT') AND src IS NOT NULL GROUP BY ALL
"""


def co_interest_products(spark: SparkSession, tables: str) -> DataFrame:
    """Return each product's ten nearest neighbours by Jaccard similarity of their user sets."""
    return similarity.similar_products(
        overlap.interests(read_table(spark, tables, "graph_edges"))
    )


CO_INTEREST_PRODUCTS_SQL = f"""
WITH {_PRODUCT_PAIRS_CTE}
SELECT product_id, other_product_id, (row_number() OVER ranking)::INT AS neighbour_rank,
       shared_users, similarity
FROM product_pairs WHERE shared_users >= 2
WINDOW ranking AS (PARTITION BY product_id ORDER BY similarity DESC, other_product_id)
QUALIFY neighbour_rank <= 10
"""


def seller_competitors(spark: SparkSession, tables: str) -> DataFrame:
    """Find seller pairs with shared products and the overlapping fraction of each catalogue."""
    return overlap.find_competing_sellers(read_table(spark, tables, "graph_edges"))


SELLER_COMPETITORS_SQL = f"""
WITH {sql.OFFERS}, ranges AS (SELECT *, count(*) OVER (PARTITION BY seller_id) AS size FROM offers)
SELECT a.seller_id AS seller_a, b.seller_id AS seller_b, count(*) AS shared_products,
       count(*) / max(a.size) AS share_of_a, count(*) / max(b.size) AS share_of_b
FROM ranges a JOIN ranges b USING (product_id) WHERE a.seller_id < b.seller_id GROUP BY ALL
"""


def product_four_cycles(spark: SparkSession, tables: str) -> DataFrame:
    """Count 4-cycles (two users sharing two products) per product as a measure of clustering."""
    return overlap.four_cycles(
        overlap.interests(read_table(spark, tables, "graph_edges"))
    )


PRODUCT_FOUR_CYCLES_SQL = f"""
WITH {_PRODUCT_PAIRS_CTE}
SELECT product_id, size AS nb_users,
       coalesce(sum(shared_users * (shared_users - 1) // 2), 0)::BIGINT AS nb_cycles
FROM (SELECT DISTINCT product_id, size FROM audiences) LEFT JOIN product_pairs USING (product_id)
GROUP BY ALL
"""


def approx_similar_users(spark: SparkSession, tables: str) -> DataFrame:
    """Find users with near-identical product sets, such as duplicate or coordinated accounts."""
    return similarity.similar_users(
        overlap.interests(read_table(spark, tables, "graph_edges"))
    )


APPROX_SIMILAR_USERS_SQL = f"""
WITH {sql.INTERESTS}, baskets AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM interests QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_products,
       count(*) / (max(a.size + b.size) - count(*)) AS similarity
FROM baskets a JOIN baskets b USING (product_id) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id HAVING 17 * count(*) >= 7 * max(a.size + b.size)
"""
