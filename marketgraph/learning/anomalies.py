"""Detect users and sellers whose behaviour is anomalous for their role and event volume."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgraph.functions.checks import action_counts
from marketgraph.functions.times import MINUTE, time_bucket_start
from marketgraph.schemas import SELLER, USER
from marketgraph.sources.scratch import ScratchSpace

_ACCOUNT_KEYS = ["account_id", "role"]
# Account size and behaviour features, with variance-stabilising transforms.
_SIZE_FEATURES = {"size": "ln(nb_events)", "size_squared": "pow(ln(nb_events), 2)"}
_BEHAVIOUR_FEATURES = {
    "burst": "ln(greatest(peak_per_minute, 1))",
    "pace": "ln(greatest(events_per_minute, 1))",
    "like_share": "asin(sqrt((nb_likes + 2) / (nb_events + 4)))",
    "purchase_share": "asin(sqrt((nb_purchases + 1) / (nb_events + 4)))",
    "product_repetition": "log1p(nb_events) - log1p(nb_products)",
    "partner_repetition": "log1p(nb_events) - log1p(nb_partners)",
}
_FEATURES = _SIZE_FEATURES | _BEHAVIOUR_FEATURES
# Regularisation, so that small deviations in a near-constant feature do not inflate the score.
_MIN_VARIANCE = 0.01


def score_accounts(events_df: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return each account's metrics, ``anomaly_score`` and top contributing feature.

    A regression per role predicts event rate, action mix and connection diversity from account
    size. The score is the Mahalanobis distance from that prediction, so size alone is not
    anomalous. The model is refitted without the accounts flagged by the first fit, so that
    outliers cannot mask one another.
    """
    features = {name: F.expr(formula) for name, formula in _FEATURES.items()}
    scratch = ScratchSpace(events_df.sparkSession, "anomalies")
    accounts_df = scratch.save(compute_account_metrics(events_df).withColumns(features))
    is_anomalous = F.col("anomaly_score") > threshold
    inliers_df = _score_against_baseline(accounts_df, accounts_df).filter(~is_anomalous)
    return (
        _score_against_baseline(accounts_df, inliers_df)
        .drop(*features)
        .withColumn("is_anomalous", is_anomalous)
    )


def compute_account_metrics(events_df: DataFrame) -> DataFrame:
    """Aggregate action counts, events per active minute, products and partners per account."""
    user_cols = ("user_id", F.lit(USER), "seller_id")
    seller_cols = ("seller_id", F.lit(SELLER), "user_id")
    stacked_roles = F.stack(F.lit(2), *user_cols, *seller_cols).alias(
        *_ACCOUNT_KEYS, "partner_id"
    )
    account_events_df = events_df.select(
        stacked_roles, "product_id", "action_type", "event_time"
    ).dropna(subset=_ACCOUNT_KEYS)
    count_cols = ("nb_events", "nb_likes", "nb_intents", "nb_purchases")
    events_in_minute = F.when(F.col("minute").isNotNull(), F.col("nb_events"))
    activity_df = (
        account_events_df.groupBy(
            *_ACCOUNT_KEYS, time_bucket_start("event_time", MINUTE).alias("minute")
        )
        .agg(F.count("*").alias("nb_events"), *action_counts())
        .groupBy(*_ACCOUNT_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.zeroifnull(F.avg(events_in_minute)).alias("events_per_minute"),
            F.zeroifnull(F.max(events_in_minute)).alias("peak_per_minute"),
        )
    )
    connections_df = account_events_df.groupBy(*_ACCOUNT_KEYS).agg(
        F.count_distinct("product_id").alias("nb_products"),
        F.count_distinct("partner_id").alias("nb_partners"),
    )
    return activity_df.join(connections_df, _ACCOUNT_KEYS)


def _score_against_baseline(
    accounts_df: DataFrame, baseline_df: DataFrame
) -> DataFrame:
    """Score accounts against the per-role means and covariances of ``baseline_df``."""
    means_sql = ", ".join(f"avg({name})" for name in _FEATURES)
    second_moments_sql = ", ".join(
        f"avg({min(a, b)} * {max(a, b)})" for a in _FEATURES for b in _FEATURES
    )
    moments_df = baseline_df.groupBy("role").agg(
        F.expr(f"array({means_sql})"), F.expr(f"array({second_moments_sql})")
    )
    deviations = F.lit([0.0] * len(_BEHAVIOUR_FEATURES))
    for role, means, second_moments in moments_df.collect():
        covariance = np.reshape(second_moments, (len(means), len(means))) - np.outer(
            means, means
        )
        role_deviations = _squared_whitened_residuals(means, covariance)
        deviations = F.when(F.col("role") == role, role_deviations).otherwise(
            deviations
        )
    squared_residuals = F.col("_squares")
    top_feature_position = F.array_position(
        squared_residuals, F.array_max(squared_residuals)
    ).cast("int")
    return (
        accounts_df.withColumn("_squares", deviations)
        .withColumn(
            "anomaly_score",
            F.sqrt(F.aggregate(squared_residuals, F.lit(0.0), lambda acc, x: acc + x)),
        )
        .withColumn(
            "main_signal",
            F.element_at(F.lit(list(_BEHAVIOUR_FEATURES)), top_feature_position),
        )
        .drop("_squares")
    )


def _squared_whitened_residuals(means: list[float], covariance: np.ndarray) -> Column:
    """Regress the behaviour features on size and return their squared, whitened residuals.

    ZCA whitening (the symmetric inverse square root) keeps each feature closest to the original.
    """
    n = len(_SIZE_FEATURES)
    slopes = covariance[n:, :n] @ np.linalg.inv(covariance[:n, :n] + 1e-6 * np.eye(n))
    residual_matrix = np.hstack([-slopes, np.eye(len(_BEHAVIOUR_FEATURES))])
    eigenvalues, eigenvectors = np.linalg.eigh(
        residual_matrix @ covariance @ residual_matrix.T
    )
    weights = (
        eigenvectors
        @ np.diag((eigenvalues + _MIN_VARIANCE) ** -0.5)
        @ eigenvectors.T
        @ residual_matrix
    )
    residual_exprs = (
        " + ".join(
            f"{w:e} * ({name} - {mean:e})"
            for w, name, mean in zip(row, _FEATURES, means)
        )
        for row in weights
    )
    return F.array(*(F.expr(f"pow({expr}, 2)") for expr in residual_exprs))
