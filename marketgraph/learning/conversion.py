"""Predict the probability that a first intent converts to a purchase within a day."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.functions.checks import action_counts, has_valid_price, is_action
from marketgraph.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    time_bucket_start,
)
from marketgraph.operators.journeys import (
    USER_PRODUCT_KEYS,
    action_times,
    event_time_if_action,
    filter_valid_actions,
)
from marketgraph.operators.skew import lookup_join
from marketgraph.schemas import INTENT, LIKE, PURCHASE
from marketgraph.sources.scratch import ScratchSpace

_CATEGORY_BUCKETS = 32
_FEATURE_COLUMNS = (
    "log_price",
    "no_price",
    "liked",
    "just_liked",
    "user_purchases",
    "user_intents",
    "user_rate",
)


def predict_conversions(events_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the ``probability`` and actual outcome of each first intent at or after ``cutoff``.

    Trains a logistic regression on intents whose one-day conversion window closed by the cutoff.
    """
    is_label_mature = F.col("intent_time") < cutoff - timedelta(days=1)
    intents_df, train_counts = ScratchSpace(
        events_df.sparkSession, "conversion"
    ).save_measuring(
        build_intent_features(events_df),
        examples=F.count_if(is_label_mature),
        purchases=F.count_if(is_label_mature & F.col("purchased")),
    )
    holdout_df = intents_df.filter(F.col("intent_time") >= cutoff)
    if 0 < train_counts["purchases"] < train_counts["examples"]:
        train_df = intents_df.filter(is_label_mature).withColumn(
            "label", F.col("purchased").cast("double")
        )
        probability = _fit_probability_expr(train_df)
    else:
        probability = F.lit(
            (train_counts["purchases"] + 1) / (train_counts["examples"] + 2)
        )
    return holdout_df.select(
        *USER_PRODUCT_KEYS, "intent_time", "purchased", probability.alias("probability")
    )


def build_intent_features(events_df: DataFrame) -> DataFrame:
    """Build the label and point-in-time features for each user-product pair's first intent."""
    price = F.when(has_valid_price(), F.col("price"))
    intent = F.struct(
        F.col("event_time").alias("intent_time"), price.alias("price"), "product_cat"
    )
    intents_df = (
        filter_valid_actions(events_df, LIKE, INTENT)
        .groupBy(*USER_PRODUCT_KEYS)
        .agg(
            F.min(F.when(is_action(INTENT), intent)).alias("intent"),
            F.min(event_time_if_action(LIKE)).alias("like_time"),
        )
        .filter(F.col("intent").isNotNull())
        .select(*USER_PRODUCT_KEYS, "intent.*", "like_time")
    )
    intents_df = ScratchSpace(events_df.sparkSession, "intents").save(intents_df)
    conversions_df = (
        lookup_join(action_times(events_df, PURCHASE), intents_df, USER_PRODUCT_KEYS)
        .filter(
            micros_between("intent_time", "event_time").between(
                0, DAY * MICROS_PER_SECOND
            )
        )
        .select(*USER_PRODUCT_KEYS, F.lit(True).alias("purchased"))
        .distinct()
    )
    labelled_df = intents_df.join(
        conversions_df, list(USER_PRODUCT_KEYS), "left"
    ).withColumn("hour", time_bucket_start("intent_time", HOUR))
    micros_since_like = F.coalesce(
        micros_between("like_time", "intent_time"), F.lit(-1)
    )
    return lookup_join(
        labelled_df, _user_history_features(events_df), ["user_id", "hour"]
    ).select(
        *USER_PRODUCT_KEYS,
        "intent_time",
        F.col("purchased").isNotNull().alias("purchased"),
        "product_cat",
        F.zeroifnull(F.log("price")).alias("log_price"),
        F.col("price").isNull().alias("no_price"),
        (micros_since_like >= 0).alias("liked"),
        micros_since_like.between(0, 3 * HOUR * MICROS_PER_SECOND).alias("just_liked"),
        F.log1p("nb_purchases").alias("user_purchases"),
        F.log1p("nb_intents").alias("user_intents"),
        (
            (F.col("nb_purchases") + 1)
            / (F.col("nb_purchases") + F.col("nb_intents") + 4)
        ).alias("user_rate"),
    )


def _user_history_features(events_df: DataFrame) -> DataFrame:
    """Count each user's intents and purchases prior to every hour in which they have either."""
    user_window = Window.partitionBy("user_id").orderBy("hour")
    history_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        filter_valid_actions(events_df, INTENT, PURCHASE)
        .groupBy("user_id", time_bucket_start("event_time", HOUR).alias("hour"))
        .agg(*action_counts())
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(history_window), F.lit(0))
                for name in ("nb_intents", "nb_purchases")
            }
        )
    )


def _fit_probability_expr(train_df: DataFrame) -> Column:
    """Fit the model and return it as an expression, so that scoring needs no model object."""
    bucket = F.pmod(F.xxhash64("product_cat"), F.lit(_CATEGORY_BUCKETS)).cast("int")
    numeric_features = [F.col(name).cast("double") for name in _FEATURE_COLUMNS]
    one_hot = F.array_insert(F.lit([0.0] * (_CATEGORY_BUCKETS - 1)), bucket + 1, 1.0)
    features = array_to_vector(F.concat(one_hot, F.array(*numeric_features)))
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(
        train_df.select("label", features.alias("features"))
    )
    weights = model.coefficients.toArray().tolist()
    category_term = F.get(F.lit(weights[:_CATEGORY_BUCKETS]), bucket)
    numeric_term = sum(
        w * feature for w, feature in zip(weights[_CATEGORY_BUCKETS:], numeric_features)
    )
    return 1 / (1 + F.exp(-(model.intercept + category_term + numeric_term)))
