"""Estimate offer prices, for imputing missing prices and detecting outliers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgraph.functions.checks import has_valid_price
from marketgraph.operators.journeys import SELLER_PRODUCT_KEYS, filter_priced_offers
from marketgraph.operators.ordering import exact_median
from marketgraph.operators.skew import lookup_join
from marketgraph.sources.scratch import ScratchSpace

_OFFER_KEYS = (*SELLER_PRODUCT_KEYS, "product_cat")
# (grouping keys, prior weight), from broadest to narrowest. The prior weight is the number of
# offers that the running estimate counts as when blended with the group's median.
_PEER_GROUPS = (
    (("product_cat",), 1.0),
    (("seller_id", "product_cat"), 1.5),
    (("product_id",), 0.0),
    (_OFFER_KEYS, 1.0),
)


def estimate_prices(events_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the observed median and predicted price of each offer seen at or after ``cutoff``.

    Predictions use log prices from before the cutoff. The global median is blended with those of
    successively narrower peer groups, weighted by sample size. A known product thus keeps its own
    price, and a new one falls back to its seller and category. Medians are robust to misplaced
    decimal points.
    """
    is_before_cutoff = F.col("event_time") < cutoff
    train_df = ScratchSpace(events_df.sparkSession, "prices").save(
        filter_priced_offers(events_df.filter(is_before_cutoff))
        .groupBy(*_OFFER_KEYS)
        .agg(_approx_median(F.log("price")).alias("level"))
    )
    holdout_df = events_df.filter(~is_before_cutoff).dropna(
        subset=list(SELLER_PRODUCT_KEYS)
    )
    valid_prices_df = holdout_df.filter(has_valid_price())
    observed_df = exact_median(
        valid_prices_df, _OFFER_KEYS, F.col("price"), "observed_price"
    )
    log_price = F.col("level")
    nb_peers = F.col("peers")
    offers_df = lookup_join(
        holdout_df.select(*_OFFER_KEYS).distinct(), observed_df, _OFFER_KEYS, "left"
    ).withColumn(
        "estimate", F.lit(train_df.agg(_approx_median(log_price)).first()[0] or 0.0)
    )
    for keys, prior_weight in _PEER_GROUPS:
        peer_stats_df = train_df.groupBy(*keys).agg(
            _approx_median(log_price).alias("level"), F.count("*").alias("peers")
        )
        weighted_estimate = (
            prior_weight * F.col("estimate") + nb_peers * log_price
        ) / (prior_weight + nb_peers)
        offers_df = (
            lookup_join(offers_df, peer_stats_df, keys, "left")
            .withColumn("estimate", F.coalesce(weighted_estimate, "estimate"))
            .drop("level", "peers")
        )
    return offers_df.select(
        *_OFFER_KEYS, "observed_price", F.exp("estimate").alias("predicted_price")
    )


def _approx_median(value: Column) -> Column:
    """Approximate the median to within one percentile, with a small sketch for any group size."""
    return F.percentile_approx(value, 0.5, 100)
