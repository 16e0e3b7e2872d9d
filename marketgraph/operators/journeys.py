"""Event sequence analysis for user-product and seller-product pairs.

The data can be heavily skewed towards one pair, so these operators never sort all of a pair's
events in one task. They pre-aggregate or partition the pair's events by day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.functions.checks import has_valid_price, is_action
from marketgraph.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    time_bucket_start,
)
from marketgraph.operators.ordering import add_running_aggregates, running_max
from marketgraph.operators.skew import fan_out_join, lookup_join, replicate_rows
from marketgraph.schemas import ACTIONS, INTENT, LIKE, PURCHASE
from marketgraph.sources.scratch import ScratchSpace

USER_PRODUCT_KEYS = ("user_id", "product_id")
SELLER_PRODUCT_KEYS = ("seller_id", "product_id")


def filter_valid_actions(events: DataFrame, *actions: str) -> DataFrame:
    """Keep events of the given actions that have a non-null user, product and event time."""
    return events.filter(
        is_action(*actions) & _all_not_null(*USER_PRODUCT_KEYS, "event_time")
    )


def action_times(events: DataFrame, action: str) -> DataFrame:
    """Return the distinct timestamps of ``action`` for each user and product."""
    return (
        filter_valid_actions(events, action)
        .select(*USER_PRODUCT_KEYS, "event_time")
        .distinct()
    )


def filter_priced_offers(events: DataFrame) -> DataFrame:
    """Keep events with a valid price and a non-null seller, product and event time."""
    return events.filter(
        has_valid_price() & _all_not_null(*SELLER_PRODUCT_KEYS, "event_time")
    )


def event_time_if_action(action: str) -> Column:
    """Return ``event_time`` for events matching ``action``, otherwise null."""
    return F.when(is_action(action), F.col("event_time"))


def compute_conversion_funnel(events: DataFrame) -> DataFrame:
    """Count users at each stage of the ordered like, intent, purchase funnel per liked product.

    A user converts if any intent falls between their first like and their last purchase. Checking
    the first and last intent is nearly always enough; only unresolved pairs join to all intents.
    """
    pairs = (
        filter_valid_actions(events, *ACTIONS)
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(
            F.min(event_time_if_action(LIKE)).alias("liked"),
            F.min(event_time_if_action(INTENT)).alias("first_intent"),
            F.max(event_time_if_action(INTENT)).alias("last_intent"),
            F.max(event_time_if_action(PURCHASE)).alias("bought"),
        )
        .filter(F.col("liked").isNotNull())
    )
    first_like, first_intent, last_intent, last_purchase = map(
        F.col, ("liked", "first_intent", "last_intent", "bought")
    )
    funnel_counts = pairs.groupBy("product_id").agg(
        F.count("*").alias("nb_liked"),
        F.count_if(last_intent >= first_like).alias("nb_wanted"),
        F.count_if(
            first_intent.between(first_like, last_purchase)
            | last_intent.between(first_like, last_purchase)
        ).alias("nb_bought"),
    )
    unresolved_pairs = pairs.filter(
        (first_intent < first_like)
        & (first_like <= last_purchase)
        & (last_purchase < last_intent)
    )
    extra_conversions = (
        lookup_join(action_times(events, INTENT), unresolved_pairs, USER_PRODUCT_KEYS)
        .filter(F.col("event_time").between(first_like, last_purchase))
        .groupBy("product_id")
        .agg(F.count_distinct("user_id").alias("more"))
    )
    return (
        funnel_counts.join(extra_conversions, "product_id", "left")
        .withColumn("nb_bought", F.col("nb_bought") + F.zeroifnull("more"))
        .withColumn("conversion_rate", F.col("nb_bought") / F.col("nb_liked"))
        .drop("more")
    )


def find_open_intents(events: DataFrame) -> DataFrame:
    """Summarise intents since the last purchase per user and product, with their latest seller."""
    last_purchases = (
        filter_valid_actions(events, PURCHASE)
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(F.max("event_time").alias("last_bought"))
    )
    grouped_intents = filter_valid_actions(events, INTENT).groupBy(
        *USER_PRODUCT_KEYS, "seller_id", "event_time"
    )
    latest_first = F.struct(
        -F.unix_micros("event_time"), F.isnull("seller_id"), "seller_id"
    )
    return (
        lookup_join(grouped_intents.count(), last_purchases, USER_PRODUCT_KEYS, "left")
        .filter(F.isnull("last_bought") | (F.col("event_time") > F.col("last_bought")))
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(
            F.min(latest_first)["seller_id"].alias("seller_id"),
            F.sum("count").alias("nb_intents"),
            F.min("event_time").alias("first_intent_time"),
            F.max("event_time").alias("last_intent_time"),
        )
    )


def attribute_purchases(events: DataFrame) -> DataFrame:
    """Attribute purchases to the buyer's last like or intent on the product; intents win ties."""
    is_purchase = is_action(PURCHASE)
    journey_steps = (
        filter_valid_actions(events, *ACTIONS)
        .withColumns(
            {
                "bought": is_purchase,
                "seller_id": F.when(is_purchase, F.col("seller_id")),
            }
        )
        .groupBy(*USER_PRODUCT_KEYS, "event_time", "bought", "seller_id")
        .agg(
            F.count("*").alias("copies"),
            F.max(event_time_if_action(LIKE)).alias("like"),
            F.max(event_time_if_action(INTENT)).alias("intent"),
        )
    )
    buyers = (
        filter_valid_actions(events, PURCHASE).select(*USER_PRODUCT_KEYS).distinct()
    )
    scratch = ScratchSpace(events.sparkSession, "attribution")
    purchases = add_running_aggregates(
        scratch.save(
            lookup_join(journey_steps, buyers, USER_PRODUCT_KEYS, "left_semi")
        ),
        keys=USER_PRODUCT_KEYS,
        order=["event_time", "bought"],
        block=time_bucket_start("event_time", DAY),
        columns={
            "last_like": running_max("like"),
            "last_intent": running_max("intent"),
        },
    ).filter("bought")
    touch_time = F.greatest("last_like", "last_intent")
    touch_action = F.when(touch_time == F.col("last_intent"), INTENT).when(
        touch_time.isNotNull(), LIKE
    )
    return replicate_rows(purchases, F.col("copies"), "copy").select(
        *USER_PRODUCT_KEYS,
        "seller_id",
        F.col("event_time").alias("purchase_time"),
        touch_action.alias("touch_action"),
        touch_time.alias("touch_time"),
        seconds_between(touch_time, "event_time").alias("delay_seconds"),
    )


def match_intents_to_purchases(
    intent_events: DataFrame, purchase_events: DataFrame, max_delay: int
) -> DataFrame:
    """Join each intent to the purchases that follow it within ``max_delay`` seconds.

    The join key includes a time bucket, so a skewed user-product pair is spread over many tasks
    and only events close in time are compared. Buckets that are still skewed are salted.
    """
    event_time = F.col("event_time")
    bucket = time_bucket_start("event_time", max_delay)
    intents = filter_valid_actions(intent_events, INTENT).select(
        *USER_PRODUCT_KEYS, event_time.alias("intent_time"), bucket.alias("slot")
    )
    candidate_buckets = F.explode(F.array(bucket, bucket - max_delay))
    purchases = filter_valid_actions(purchase_events, PURCHASE).select(
        *USER_PRODUCT_KEYS,
        event_time.alias("purchase_time"),
        candidate_buckets.alias("slot"),
    )
    hash_key = F.xxhash64(*USER_PRODUCT_KEYS, "slot").alias("key")
    composite_key = F.struct(*USER_PRODUCT_KEYS, "slot")
    keyed_purchases = purchases.select(
        hash_key, composite_key.alias("bought"), "purchase_time"
    )
    return (
        fan_out_join(intents.select("*", hash_key), keyed_purchases, "key")
        .filter(composite_key == F.col("bought"))
        .filter(
            micros_between("intent_time", "purchase_time").between(
                0, max_delay * MICROS_PER_SECOND
            )
        )
        .withColumn("delay_seconds", seconds_between("intent_time", "purchase_time"))
        .drop("key", "slot", "bought")
    )


def build_price_history(events: DataFrame) -> DataFrame:
    """Build each offer's price validity intervals, using the lowest price per timestamp.

    Price changes are detected per offer and day. All but the first and last interval of a day are
    already complete, so only those two need to be merged across days.
    """
    price_points = (
        filter_priced_offers(events)
        .groupBy(*SELLER_PRODUCT_KEYS, F.col("event_time").alias("valid_from"))
        .agg(F.min("price").alias("price"))
        .withColumn("day", time_bucket_start("valid_from", DAY))
    )
    price = F.col("price")
    previous_price = F.col("previous_price")
    valid_to = F.col("valid_to")
    day_window = Window.partitionBy(*SELLER_PRODUCT_KEYS, "day").orderBy("valid_from")
    daily_intervals = (
        price_points.withColumn("previous_price", F.lag(price).over(day_window))
        .filter(~price.eqNullSafe(previous_price))
        .withColumn("valid_to", F.lead("valid_from").over(day_window))
        .withColumn(
            "settled_in",
            F.when(previous_price.isNotNull() & valid_to.isNotNull(), F.col("day")),
        )
    )
    merge_window = Window.partitionBy(*SELLER_PRODUCT_KEYS, "settled_in").orderBy(
        "valid_from"
    )
    intervals = daily_intervals.withColumns(
        {
            "previous_price": F.coalesce(
                previous_price, F.lag(price).over(merge_window)
            ),
            "valid_to": F.coalesce(valid_to, F.lead("valid_from").over(merge_window)),
        }
    ).withColumn(
        "period", F.count_if(~price.eqNullSafe(previous_price)).over(merge_window)
    )
    return (
        intervals.groupBy(*SELLER_PRODUCT_KEYS, "settled_in", "period")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(valid_to, "valid_from").alias("valid_to"),
            F.min(price).alias("price"),
            F.min_by(previous_price, "valid_from").alias("previous_price"),
        )
        .drop("settled_in", "period")
    )


def _all_not_null(first_col: str, *other_cols: str) -> Column:
    is_not_null = F.col(first_col).isNotNull()
    return is_not_null & _all_not_null(*other_cols) if other_cols else is_not_null
