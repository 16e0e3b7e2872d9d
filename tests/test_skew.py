"""Skew handling for hot keys preserves results and produces the expected query plans."""

import random
import statistics
from itertools import accumulate as prefix_sums

import pytest
from pyspark.sql import functions as F

from marketgraph.operators import (
    journeys,
    ordering,
    overlap,
    pruning,
    signatures,
    similarity,
    skew,
)
from marketgraph.plans import graph
from marketgraph.plans.overlap import CO_INTEREST_PRODUCTS_SQL
from marketgraph.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    event,
    history,
    table,
    write_tables,
)
from tests.test_jobs import JOBS, SQL_STATEMENTS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_fan_out_join_distributes_hot_key_across_partitions(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(skew, "MIN_SHARD_ROWS", 500)
    configure(NO_BROADCAST_CONF)
    left_df = table(spark, [("hot", n) for n in range(1000)], "key string, id bigint")
    joined_df = skew.fan_out_join(
        left_df, left_df.filter("id < 100").toDF("key", "other"), "key"
    )
    counts = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(counts) == 100_000 and max(counts) < 25_000


def test_lookup_against_aggregate_allows_aqe_skew_join(spark, configure, capsys):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 4 > 0, -1, id % 1000) AS key", "id"
    )
    joined_df = skew.lookup_join(df, df.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(F.sum(joined_df.id * joined_df["count"]))
    totals_df.collect()
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_top_nodes_plan_uses_four_columns_two_shuffles_and_no_sort(
    spark, small, capsys
):
    graph.top_connected_nodes(spark, small).explain()
    plan = capsys.readouterr().out
    assert (
        "struct<user_id:string,product_id:string,seller_id:string,action_type:string>"
        in plan
    )
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2
    assert "TakeOrderedAndProject" in plan and "Join" not in plan


def test_top_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(0, 100, 1, 4).withColumn("key", F.col("id") % 2)
    ordering.top_per_group(df, ["key"], ["id"], 3, "place").explain()
    assert "3, Partial" in capsys.readouterr().out


@pytest.mark.parametrize(
    "hyperactive, bits", [(0, 63), (6, 63), (30, 63), (0, 0), (4, 2)]
)
def test_heavy_user_handling_preserves_neighbours(
    spark, tmp_path, monkeypatch, hyperactive, bits
):
    monkeypatch.setattr(similarity, "SIGNATURE_BITS", bits)
    rng = random.Random(hyperactive)
    basket_sizes = [110, 100, 90, *rng.choices(range(1, 10), k=70)]
    edges = [
        (f"usr_{user}", f"prod_{product}", "AIME", 1)
        for user, size in enumerate(basket_sizes)
        for product in rng.sample(range(150), size)
    ]
    input_dir = write_tables(tmp_path, graph_edges=edges)
    interactions_df = overlap.interests(read_table(spark, input_dir, "graph_edges"))
    similar_df = similarity.similar_products(interactions_df, hyperactive=hyperactive)
    assert_matches_sql(similar_df, input_dir, CO_INTEREST_PRODUCTS_SQL)


def test_overlap_is_not_quadratic_with_two_bots_and_hot_product(spark):
    n = 50_000
    bots_df = spark.range(2 * n).selectExpr("'bot_' || id % 2", "'prod_' || id div 2")
    hot_product_df = spark.range(n).selectExpr("'usr_' || id", "'hit'")
    interactions_df = bots_df.union(hot_product_df).toDF("user_id", "product_id")
    assert_rows_equal(
        overlap.four_cycles(interactions_df).agg(F.sum("nb_cycles")), [(n * (n - 1),)]
    )
    assert_rows_equal(
        similarity.similar_users(interactions_df), [("bot_0", "bot_1", n, 1.0)]
    )
    assert (
        similarity.similar_products(interactions_df).filter("similarity = 1").count()
        == 10 * n
    )


def test_more_bots_than_signature_bits_do_not_cause_join_explosion(spark):
    user_expr = "explode(array('bot_' || id div 3000, 'usr_' || id div 2)) user_id"
    df = spark.range(100 * 3000).selectExpr(user_expr, "string(id) product_id")
    assert (
        similarity.similar_products(df).filter("shared_users = 2").count() == 100 * 3000
    )


def test_users_sharing_only_hot_products_are_not_paired(spark):
    basket = "array('hit_1', 'hit_2', 'hit_3', 'hit_4', 'own_' || greatest(id, 1))"
    df = spark.range(100_000).selectExpr(
        "string(id) user_id", f"explode({basket}) product_id"
    )
    assert_rows_equal(similarity.similar_users(df), [("0", "1", 5, 1.0)])


def test_similar_users_has_no_false_negatives_near_threshold(spark, tmp_path):
    rng = random.Random(0)
    base_baskets = [rng.sample(range(60), rng.randint(6, 24)) for _ in range(12)]
    edges = [
        (f"usr_{user}", f"prod_{product}", "AIME", 1)
        for user in range(400)
        for product in {rng.randrange(200), *rng.choice(base_baskets)}
        if rng.random() < 0.85
    ]
    input_dir = write_tables(tmp_path, graph_edges=edges)
    job = "approx_similar_users"
    assert (
        assert_matches_sql(JOBS[job](spark, input_dir), input_dir, SQL_STATEMENTS[job])
        > 1000
    )


@pytest.fixture
def joined_rows(monkeypatch):
    """Record the output row count of each many-to-many join in the similarity searches."""
    row_counts = []

    def spy_fan_out_join(left, right, key):
        counts_df = (
            left.groupBy(key)
            .count()
            .join(right.groupBy(key).count().toDF(key, "other"), key)
        )
        row_counts.append(
            counts_df.agg(F.sum(F.col("count") * F.col("other"))).first()[0] or 0
        )
        return skew.fan_out_join(left, right, key)

    monkeypatch.setattr(similarity, "fan_out_join", spy_fan_out_join)
    monkeypatch.setattr(signatures, "fan_out_join", spy_fan_out_join)
    return row_counts


def make_bot_interactions(spark, num_products):
    sample_df = spark.range(20 * num_products).filter("xxhash64(id) > 0")
    return sample_df.selectExpr(
        "'bot_' || id % 20 AS user_id", "'prod_' || id div 20 AS product_id"
    )


def test_bots_visiting_half_of_products_do_not_cause_join_explosion(spark, joined_rows):
    assert (
        similarity.similar_products(make_bot_interactions(spark, 20_000)).count()
        > 199_900
    )
    # A naive self-join on every shared bot would produce two billion rows.
    assert sum(joined_rows) < 40_000_000


def test_signature_pruning_preserves_neighbours(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(signatures, "FEW_PAIRS", 1)
    rng = random.Random(0)
    pairs = make_bot_interactions(spark, 1200).collect()
    pairs += {
        (f"usr_{rng.randrange(60)}", f"prod_{rng.randrange(300)}") for _ in range(900)
    }
    input_dir = write_tables(
        tmp_path, graph_edges=[(*pair, "AIME", 1) for pair in pairs]
    )
    similar_df = JOBS["co_interest_products"](spark, input_dir)
    assert_matches_sql(similar_df, input_dir, CO_INTEREST_PRODUCTS_SQL)


def test_baskets_without_rare_products_avoid_all_pairs_join(spark, joined_rows):
    rng = random.Random(0)
    baskets = [rng.sample(range(200), 8) for _ in range(30_000)]
    baskets += [
        [*basket[:7], min(set(range(200)) - set(basket))] for basket in baskets[:200]
    ]
    rows = [
        (f"{user:05}", str(item))
        for user, basket in enumerate(baskets)
        for item in basket
    ]
    similar_df = similarity.similar_users(
        table(spark, rows, "user_id string, product_id string")
    )
    expected = {(f"{n:05}", f"{n + 30_000}", 7, 7 / 9) for n in range(200)}
    assert expected >= (pairs := set(similar_df.collect())) and len(pairs) >= 198
    # Joining on the rarest products alone yields 2,000 rows per user here, and more at scale.
    assert sum(joined_rows) < 65 * len(baskets)


def test_intent_matching_distributes_hot_user_product_hour(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(skew, "MIN_SHARD_ROWS", 500)
    configure(NO_BROADCAST_CONF)
    df = history(
        spark, [event(n, action="VOUT" if n < 200 else "ACHAT") for n in range(400)]
    )
    matches_df = journeys.match_intents_to_purchases(df, df, 3600)
    counts = [
        row["count"]
        for row in matches_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(counts) == 40_000 and max(counts) < 12_000


@pytest.mark.parametrize(
    "slots, ranges, most", [(99, 99, 10), (99, 2, 60), (3, 99, 110)]
)
def test_range_filter_covers_values_and_is_selective(
    spark, monkeypatch, slots, ranges, most
):
    monkeypatch.setattr(pruning, "MAX_SLOTS", slots)
    monkeypatch.setattr(pruning, "MAX_RANGES", ranges)
    values = (-500, 0, 10, 9000)
    predicate = pruning.build_range_filter(
        table(spark, zip(values), "id bigint"), "id", 10, reach=10
    )
    matched_ids = {
        row.id for row in spark.range(-10_000, 10_000, 10).filter(predicate).collect()
    }
    assert matched_ids >= {
        value + offset for value in values for offset in (-10, 0, 10)
    }
    assert len(matched_ids) <= most


def test_attribution_preserves_and_distributes_duplicate_purchases(spark):
    events_df = history(spark, [event(0), event(200_000, action="ACHAT")])
    duplicates_df = events_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(40_001)))
    )
    result_df = journeys.attribute_purchases(duplicates_df).filter(
        "delay_seconds = 200000"
    )
    counts = [
        row["count"]
        for row in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(counts) == 40_001 and max(counts) < 12_000


def test_row_numbers_continue_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    groups = {"hot": range(0, 900, 3), None: range(40), "": range(1)}
    rows = [(key, value) for key, values in groups.items() for value in values]
    numbered_df = ordering.add_row_numbers(
        table(spark, rows, "key string, value bigint"),
        ["key"],
        [F.desc("value")],
        "place",
        "size",
    )
    expected = [
        (key, value, row_number, len(values))
        for key, values in groups.items()
        for row_number, value in enumerate(reversed(values))
    ]
    assert_rows_equal(numbered_df, expected)


def test_running_aggregates_continue_across_buckets(spark):
    values = [-12, -3, 0, 1, 9, 10, 47]
    df = table(
        spark, [(key, n) for key in ("a", None) for n in values], "key string, n bigint"
    )
    aggs = {"total": ordering.running_sum("n"), "highest": ordering.running_max("n")}
    bucket = F.floor(df.n / 10)
    result_df = ordering.add_running_aggregates(
        df, ["key"], ["n"], bucket, aggs, inclusive=False
    )
    expected = list(zip(values, prefix_sums([0, *values]), [None, *values]))
    assert_rows_equal(
        result_df, [(key, *row) for key in ("a", None) for row in expected]
    )


def test_medians_are_exact_within_and_across_buckets(spark):
    rng = random.Random(0)
    values = [-1e300, -5.0, 0.0, 10.0, 10.001, 10.002, 10.003, 250.0, 1e300]
    groups = {key: rng.choices(values, k=1 + key % 9) for key in range(200)}
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    medians_df = ordering.exact_median(
        table(spark, [*rows, (-1, None)], "key bigint, x double"),
        ["key"],
        F.col("x"),
        "median",
    )
    assert_rows_equal(
        medians_df, [(key, statistics.median(group)) for key, group in groups.items()]
    )
