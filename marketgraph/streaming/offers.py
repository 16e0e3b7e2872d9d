"""Track the latest state of each offer by event time rather than arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.operators.journeys import SELLER_PRODUCT_KEYS, filter_priced_offers
from marketgraph.sources.versions import Table

INPUT_COLUMNS = (*SELLER_PRODUCT_KEYS, "product_cat", "price", "event_time")


def newest_offers(offers: DataFrame) -> DataFrame:
    """Aggregate to one row per offer, with its latest price and category.

    Ties on ``last_seen`` are broken by lowest price, then by category with nulls last.
    """
    sort_key = F.struct(
        -F.unix_micros("last_seen"), "price", F.isnull("product_cat"), "product_cat"
    )
    return offers.groupBy(*SELLER_PRODUCT_KEYS).agg(
        F.min(sort_key)["price"].alias("price"),
        F.min(sort_key)["product_cat"].alias("product_cat"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("nb_events").alias("nb_events"),
    )


def offers_seen(events: DataFrame) -> DataFrame:
    """Return the latest state of each offer in a table or batch of events."""
    return newest_offers(
        filter_priced_offers(events).select(
            *SELLER_PRODUCT_KEYS,
            "price",
            "product_cat",
            F.col("event_time").alias("first_seen"),
            F.col("event_time").alias("last_seen"),
            F.lit(1).alias("nb_events"),
        )
    )


OFFERS = Table(
    "offers",
    "seller_id string, product_id string, price double, product_cat string, "
    "first_seen timestamp, last_seen timestamp, nb_events bigint",
    newest_offers,
)
