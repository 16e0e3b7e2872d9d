"""Business analytics jobs over the event history."""

from pyspark.sql import DataFrame, SparkSession

from marketgraph.operators import commerce, journeys
from marketgraph.plans import sql
from marketgraph.sources.tables import read_table


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the users per product who go from like to intent to purchase, in that order."""
    return journeys.compute_conversion_funnel(
        read_table(spark, tables_dir, "event_history")
    )


CONVERSION_FUNNEL_SQL = f"""
WITH {sql.HISTORY}, {sql.USER_ACTIONS}, liked AS (
    SELECT user_id, product_id, min(event_time) AS liked_at FROM acted
    WHERE action_type = 'AIME' GROUP BY ALL
), wanted AS (
    SELECT user_id, product_id, min(event_time) AS wanted_at FROM acted NATURAL JOIN liked
    WHERE action_type = 'VOUT' AND event_time >= liked_at GROUP BY ALL
), bought AS (
    SELECT user_id, product_id, min(event_time) AS bought_at FROM acted NATURAL JOIN wanted
    WHERE action_type = 'ACHAT' AND event_time >= wanted_at GROUP BY ALL
)
SELECT product_id, count(*) AS nb_liked, count(wanted_at) AS nb_wanted,
       count(bought_at) AS nb_bought, count(bought_at) / count(*) AS conversion_rate
FROM liked NATURAL LEFT JOIN wanted NATURAL LEFT JOIN bought GROUP BY product_id
"""


def open_purchase_intents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the users with a purchase intent and no subsequent purchase, as leads for sellers."""
    return journeys.find_open_intents(read_table(spark, tables_dir, "event_history"))


OPEN_PURCHASE_INTENTS_SQL = f"""
WITH {sql.HISTORY}, {sql.USER_ACTIONS}
SELECT user_id, product_id,
       first(seller_id ORDER BY event_time DESC, seller_id NULLS LAST) AS seller_id,
       count(*) AS nb_intents, min(event_time) AS first_intent_time,
       max(event_time) AS last_intent_time
FROM acted i
WHERE action_type = 'VOUT' AND NOT EXISTS (
    SELECT 1 FROM acted p WHERE p.action_type = 'ACHAT' AND p.user_id = i.user_id
    AND p.product_id = i.product_id AND p.event_time >= i.event_time)
GROUP BY user_id, product_id
"""


def purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last touch (like or intent) and compute the delay."""
    return journeys.attribute_purchases(read_table(spark, tables_dir, "event_history"))


PURCHASE_ATTRIBUTION_SQL = f"""
WITH {sql.HISTORY}, {sql.USER_ACTIONS}, touches AS (
    SELECT user_id, product_id, event_time AS touch_time, max(action_type) AS touch_action
    FROM acted WHERE action_type IN ('AIME', 'VOUT') GROUP BY ALL
)
SELECT p.user_id, p.product_id, seller_id, event_time AS purchase_time, touch_action, touch_time,
       (epoch_us(event_time) - epoch_us(touch_time)) // 1000000 AS delay_seconds
FROM (SELECT * FROM acted WHERE action_type = 'ACHAT') p
ASOF LEFT JOIN touches t
    ON p.user_id = t.user_id AND p.product_id = t.product_id AND event_time >= touch_time
"""


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each seller's product count, audience, likes, intents, purchases and revenue."""
    return commerce.seller_totals(read_table(spark, tables_dir, "event_history"))


SELLER_SCORECARD_SQL = f"""
WITH {sql.HISTORY}
SELECT seller_id, count(DISTINCT product_id) AS nb_products, count(DISTINCT user_id) AS nb_users,
       count(*) FILTER (action_type = 'AIME') AS nb_likes,
       count(*) FILTER (action_type = 'VOUT') AS nb_intents,
       count(*) FILTER (action_type = 'ACHAT') AS nb_purchases,
       sum(finite_price) FILTER (action_type = 'ACHAT') AS revenue,
       median(finite_price) FILTER (action_type = 'ACHAT') AS median_price
FROM events WHERE seller_id IS NOT NULL GROUP BY seller_id
"""


def city_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate activity, audience and revenue by city and category, with subtotals."""
    return commerce.totals_by_city_and_category(
        read_table(spark, tables_dir, "event_history")
    )


CITY_CATEGORY_TOTALS_SQL = f"""
WITH {sql.HISTORY}
SELECT ['city_category', 'city', 'category', 'all'][grouping(user_city, product_cat) + 1]
           AS breakdown,
       user_city, product_cat, count(*) AS nb_actions, count(DISTINCT user_id) AS nb_users,
       count(*) FILTER (action_type = 'ACHAT') AS nb_purchases,
       sum(finite_price) FILTER (action_type = 'ACHAT') AS revenue
FROM events GROUP BY CUBE (user_city, product_cat) HAVING nb_actions > 0
"""


def offer_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build each offer's price history with validity intervals (SCD Type 2) from event prices."""
    return journeys.build_price_history(read_table(spark, tables_dir, "event_history"))


OFFER_PRICE_HISTORY_SQL = f"""
WITH {sql.HISTORY}, instants AS (
    SELECT seller_id, product_id, event_time AS valid_from, min(price) AS price FROM events
    WHERE seller_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
      AND finite_price > 0
    GROUP BY ALL
), changes AS (
    SELECT *, lag(price) OVER (PARTITION BY seller_id, product_id ORDER BY valid_from)
              AS previous_price
    FROM instants QUALIFY price IS DISTINCT FROM previous_price
)
SELECT seller_id, product_id, valid_from,
       lead(valid_from) OVER (PARTITION BY seller_id, product_id ORDER BY valid_from) AS valid_to,
       price, previous_price
FROM changes
"""


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts grouped by first active date."""
    return commerce.cohort_retention(read_table(spark, tables_dir, "event_history"))


USER_RETENTION_SQL = f"""
WITH {sql.HISTORY}, active AS (
    SELECT DISTINCT user_id, event_time::DATE AS day FROM events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), users AS (
    SELECT user_id, min(day) AS cohort_date FROM active GROUP BY ALL
), cohorts AS (
    SELECT cohort_date, count(*) AS cohort_size FROM users GROUP BY ALL
)
SELECT cohort_date, (day - cohort_date)::INT AS days_since, count(*) AS nb_active, cohort_size,
       count(*) / cohort_size AS retention
FROM active NATURAL JOIN users NATURAL JOIN cohorts GROUP BY cohort_date, days_since, cohort_size
"""
