"""Test models against simple baselines on held-out events and check for temporal data leakage."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketgraph.learning.anomalies import score_accounts
from marketgraph.learning.conversion import predict_conversions
from marketgraph.learning.forecast import forecast_actions
from marketgraph.learning.prices import estimate_prices
from marketgraph.learning.recommendations import recommend
from marketgraph.learning.segments import behaviour_segments
from marketgraph.operators.journeys import filter_priced_offers, filter_valid_actions
from marketgraph.plans import learning
from marketgraph.plans.learning import CUTOFF
from marketgraph.schemas import ACTIONS
from marketgraph.sources.tables import read_table
from tests.awkward import PRODUCTS, generate_edge_case_tables
from tests.support import assert_rows_equal, at, event, history, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("written_plans")

SECONDS_PER_DAY = 86_400
EDGE_CASE_EVENTS = generate_edge_case_tables()["event_history"]


def build_baskets(events):
    baskets = defaultdict(set)
    for row in (
        filter_valid_actions(events, *ACTIONS).select("user_id", "product_id").collect()
    ):
        baskets[row.user_id].add(row.product_id)
    return baskets


def test_recommendations_beat_popularity_baseline(spark, medium):
    events = read_table(spark, medium, "event_history")
    train_baskets = build_baskets(events.where(events.event_time < CUTOFF))
    full_baskets = build_baskets(events)
    popularity = Counter(
        product for basket in train_baskets.values() for product in basket
    )
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline_hits = sum(
        len(
            full_baskets[user].intersection(
                [p for p in ranked_products if p not in basket][:10]
            )
        )
        for user, basket in train_baskets.items()
    )
    recs = learning.recommend_products(spark, medium).collect()
    assert (
        sum(row.product_id in full_baskets[row.user_id] for row in recs)
        > 2 * baseline_hits
        > 0
    )


def test_recommends_up_to_ten_unseen_products_per_user(spark):
    power_user_events = [event(user="most", product=product) for product in PRODUCTS]
    power_user_events += [
        event(user="all", product=row["product_id"]) for row in EDGE_CASE_EVENTS
    ]
    events = history(spark, EDGE_CASE_EVENTS + power_user_events)
    baskets = build_baskets(events)
    recs_by_user = defaultdict(list)
    catalogue = set().union(*baskets.values())
    for user, *recs in sorted(recommend(events).collect()):
        recs_by_user[user].append(recs)
    assert recs_by_user.keys() == baskets.keys() - {"all"}
    for user, recs in recs_by_user.items():
        ranks, products, scores = zip(*recs)
        unseen = catalogue - baskets[user]
        assert list(ranks) == list(range(1, min(10, len(unseen)) + 1))
        assert len(unseen.intersection(products)) == len(products)
        assert list(scores) == sorted(scores, reverse=True)


def test_conversion_model_meets_auc_and_calibration_thresholds(spark, medium):
    intents = learning.predict_intent_conversion(spark, medium).toPandas()
    probabilities = intents.probability.values
    purchased = intents.purchased.values
    assert np.mean(probabilities[purchased, None] > probabilities[~purchased]) > 0.68
    assert abs(intents.probability.mean() - intents.purchased.mean()) < 0.03


@pytest.mark.parametrize("cutoff", [at(0), at(3 * SECONDS_PER_DAY)])
def test_conversion_labels_are_exact_and_future_events_do_not_leak(spark, cutoff):
    times = defaultdict(lambda: defaultdict(list))
    for row in EDGE_CASE_EVENTS:
        if None not in (row["user_id"], row["product_id"], row["event_time"]):
            times[row["user_id"], row["product_id"]][row["action_type"]].append(
                row["event_time"]
            )
    expected = [
        (
            *pair,
            intent_time,
            any(
                0 <= (time - intent_time).total_seconds() <= SECONDS_PER_DAY
                for time in action_times["ACHAT"]
            ),
        )
        for pair, action_times in times.items()
        if action_times["VOUT"] and (intent_time := min(action_times["VOUT"])) >= cutoff
    ]
    events = history(spark, EDGE_CASE_EVENTS)
    as_of_time = at(8 * SECONDS_PER_DAY + 10)
    predicted = predict_conversions(events, cutoff)
    assert_rows_equal(
        predicted.where("probability BETWEEN 0 AND 1").drop("probability"), expected
    )
    predicted_as_of = predict_conversions(
        events.where(events.event_time <= as_of_time), cutoff
    )
    expected_as_of = predicted.where(F.col("intent_time") <= as_of_time)
    assert_rows_equal(
        predicted_as_of.drop("purchased"),
        collect_sorted_rows(expected_as_of.drop("purchased")),
    )


def test_segments_have_low_variance_and_are_ordered_by_activity(spark, medium):
    users = learning.segment_users(spark, medium).toPandas()
    features = np.log1p(users[["nb_likes", "nb_intents", "nb_purchases"]].values)
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == users.segment) > 0.99
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert (
        (features - centroids[users.segment]) ** 2
    ).sum() < 0.3 * total_sum_of_squares
    assert np.all(np.diff(centroids.sum(axis=1)) > 0)


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    rows = [
        event(user="a"),
        event(user=""),
        event(user="b", action=None),
        event(user=None),
    ]
    expected = [("a", 1, 0, 0, 1), ("", 1, 0, 0, 1), ("b", 0, 0, 0, 0)]
    assert_rows_equal(behaviour_segments(history(spark, rows)), expected)


def test_price_estimates_beat_median_baseline_including_cold_start_products(
    spark, medium
):
    train_df = filter_priced_offers(read_table(spark, medium, "event_history"))
    train_df = (
        train_df.where(train_df.event_time < CUTOFF)
        .select("product_id", "price")
        .toPandas()
    )
    offers = learning.estimate_offer_prices(spark, medium).toPandas()
    offers = offers.dropna(subset="observed_price")
    for rows, max_ratio in (
        (offers, 0.1),
        (offers[~offers.product_id.isin(train_df.product_id)], 0.55),
    ):
        error = np.abs(np.log(rows.predicted_price / rows.observed_price)).mean()
        assert (
            error
            < max_ratio
            * np.abs(np.log(train_df.price.median() / rows.observed_price)).mean()
        )


def test_observed_prices_are_exact_and_do_not_leak_into_estimates(spark):
    cutoff = at(3 * SECONDS_PER_DAY)
    prices = defaultdict(list)
    for row in EDGE_CASE_EVENTS:
        offer = row["seller_id"], row["product_id"], row["product_cat"]
        if None not in (*offer[:2], row["event_time"]) and row["event_time"] >= cutoff:
            prices[offer] += (
                [row["price"]] if 0 < (row["price"] or 0) < math.inf else []
            )
    expected = [
        (*key, statistics.median(observed) if observed else None)
        for key, observed in prices.items()
    ]
    events = history(spark, EDGE_CASE_EVENTS)
    estimated = estimate_prices(events, cutoff)
    in_range = estimated.where("predicted_price BETWEEN 0.01 AND 1e10")
    assert_rows_equal(in_range.drop("predicted_price"), expected)
    masked_events = events.withColumn(
        "price", F.when(events.event_time < cutoff, events.price)
    )
    masked_estimates = estimate_prices(masked_events, cutoff)
    assert_rows_equal(
        masked_estimates.drop("observed_price"),
        collect_sorted_rows(estimated.drop("observed_price")),
    )


def test_forecast_beats_mean_baseline(spark, medium):
    events = read_table(spark, medium, "event_history")
    train_df = events.where(events.event_time < CUTOFF)
    train_counts = dict(train_df.groupBy("action_type").count().collect())
    forecasts = learning.forecast_hourly_actions(spark, medium).collect()
    baseline_error = sum(
        abs(row.nb_actions - train_counts[row.action_type] / (21 * 24))
        for row in forecasts
    )
    assert (
        sum(abs(row.nb_actions - row.forecast) for row in forecasts)
        < 0.6 * baseline_error
    )


def test_forecast_captures_seasonality_and_ignores_spikes_and_future_events(spark):
    noon = SECONDS_PER_DAY // 2
    rows = [event(day * SECONDS_PER_DAY + noon) for day in range(14) for _ in range(10)]
    rows += [event(3 * SECONDS_PER_DAY + noon)] * 500 + [
        event(14 * SECONDS_PER_DAY)
    ] * 7
    rows += [event(None), event(action=None)]
    forecasts = collect_sorted_rows(
        forecast_actions(history(spark, rows), at(14 * SECONDS_PER_DAY), hours=24)
    )
    assert len(forecasts) == 72
    assert {row for row in forecasts if any(row[2:])} == {
        (at(14 * SECONDS_PER_DAY), "AIME", 7, 0.0),
        (at(14 * SECONDS_PER_DAY + noon), "AIME", 0, max(row[3] for row in forecasts)),
    }
    assert max(row[3] for row in forecasts) == pytest.approx(10, abs=0.5)


def test_flags_injected_anomalous_accounts(spark):
    rng = random.Random(0)
    rows = [
        event(
            rng.randrange(SECONDS_PER_DAY),
            f"usr_{user}",
            f"prod_{rng.randrange(900)}",
            f"sel_{rng.randrange(150)}",
            rng.choices(ACTIONS, [6, 3, 1])[0],
        )
        for user in range(300)
        for _ in range(rng.randint(5, 25))
    ]
    rows += [event(n / 10, "crawler", f"prod_{n}", f"sel_{n}") for n in range(100)]
    rows += [event(n * 999, "shill", "prod_x", "pushed", "ACHAT") for n in range(25)]
    rows += [event(None, "usr_0", None, None, None), event(user=None, seller=None)]
    accounts = score_accounts(history(spark, rows)).collect()
    assert len(accounts) == 453
    flagged = {row.account_id for row in accounts if row.is_anomalous}
    assert flagged == {"crawler", "shill", "pushed"}
    (crawler,) = (row for row in accounts if row.account_id == "crawler")
    assert crawler.peak_per_minute == 100 and crawler.main_signal in ("burst", "pace")
