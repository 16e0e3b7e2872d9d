"""Business metrics over the event history. Duplicate rows are counted unless noted otherwise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.functions.checks import action_counts, is_action, revenue
from marketgraph.functions.times import utc_date
from marketgraph.operators.ordering import exact_median
from marketgraph.schemas import PURCHASE


def seller_totals(events: DataFrame) -> DataFrame:
    """Compute per-seller product, user and action counts, revenue and exact median sale price."""
    seller_events = events.filter(F.col("seller_id").isNotNull())
    count_cols = ("nb_likes", "nb_intents", "nb_purchases")
    # Aggregate separately to avoid the row expansion from two distinct counts in one aggregation.
    totals = (
        seller_events.groupBy("seller_id", "product_id")
        .agg(*action_counts(), F.sum(revenue()).alias("revenue"))
        .groupBy("seller_id")
        .agg(
            F.count("product_id").alias("nb_products"),
            *(F.sum(name).alias(name) for name in (*count_cols, "revenue")),
        )
    )
    user_counts = seller_events.groupBy("seller_id").agg(
        F.count_distinct("user_id").alias("nb_users")
    )
    purchases = seller_events.filter(is_action(PURCHASE))
    medians = exact_median(purchases, ["seller_id"], revenue(), "median_price")
    return (
        totals.join(user_counts, "seller_id")
        .join(medians, "seller_id", "left")
        .select(
            "seller_id",
            "nb_products",
            "nb_users",
            *count_cols,
            "revenue",
            "median_price",
        )
    )


def totals_by_city_and_category(events: DataFrame) -> DataFrame:
    """Aggregate actions, users, purchases and revenue over a cube of city and category."""
    breakdowns = F.lit(["city_category", "city", "category", "all"])
    return (
        events.groupBy("user_city", "product_cat", "user_id")
        .agg(
            F.count("*").alias("actions"),
            F.count_if(is_action(PURCHASE)).alias("purchases"),
            F.sum(revenue()).alias("spent"),
        )
        .cube("user_city", "product_cat")
        .agg(
            F.get(breakdowns, F.grouping_id().cast("int")).alias("breakdown"),
            F.sum("actions").alias("nb_actions"),
            F.count_distinct("user_id").alias("nb_users"),
            F.sum("purchases").alias("nb_purchases"),
            F.sum("spent").alias("revenue"),
        )
        .select(
            "breakdown",
            "user_city",
            "product_cat",
            "nb_actions",
            "nb_users",
            "nb_purchases",
            "revenue",
        )
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts defined by each user's first active UTC date.

    Both windows run over distinct days, so their partition sizes are bounded by the date range.
    """
    active_days = (
        events.dropna(subset=["user_id", "event_time"])
        .select("user_id", utc_date("event_time").alias("day"))
        .distinct()
        .withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_id")))
    )
    return (
        active_days.groupBy(
            "cohort_date", F.date_diff("day", "cohort_date").alias("days_since")
        )
        .agg(F.count("*").alias("nb_active"))
        .withColumn(
            "cohort_size", F.max("nb_active").over(Window.partitionBy("cohort_date"))
        )
        .withColumn("retention", F.col("nb_active") / F.col("cohort_size"))
    )
