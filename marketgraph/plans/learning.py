"""ML jobs over the event history. Those with a ``cutoff`` exclude later events from training."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.learning.anomalies import score_accounts
from marketgraph.learning.conversion import predict_conversions
from marketgraph.learning.forecast import forecast_actions
from marketgraph.learning.prices import estimate_prices
from marketgraph.learning.recommendations import recommend
from marketgraph.learning.segments import behaviour_segments
from marketgraph.sources.tables import read_table

CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)


def recommend_products(
    spark: SparkSession, tables: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten products per user, excluding those the user has already interacted with."""
    history = read_table(spark, tables, "event_history")
    return recommend(history.filter(F.col("event_time") < cutoff))


def predict_intent_conversion(
    spark: SparkSession, tables: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability that each new intent converts to a purchase within a day."""
    return predict_conversions(read_table(spark, tables, "event_history"), cutoff)


def estimate_offer_prices(
    spark: SparkSession, tables: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict expected offer prices, including for new products."""
    return estimate_prices(read_table(spark, tables, "event_history"), cutoff)


def forecast_hourly_actions(
    spark: SparkSession, tables: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast a week of hourly likes, intents and purchases."""
    return forecast_actions(read_table(spark, tables, "event_history"), cutoff)


def segment_users(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster users into five segments by like, intent and purchase activity."""
    return behaviour_segments(read_table(spark, tables, "event_history"))


def flag_anomalous_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute anomaly scores for users and sellers from event rate, actions and connectivity."""
    return score_accounts(read_table(spark, tables, "event_history"))
