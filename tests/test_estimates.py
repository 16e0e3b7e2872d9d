"""Check that sketch-based estimates are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from marketgraph.operators.sketches import PRICE_QUANTILES, find_heavy_hitters
from marketgraph.plans import estimates, streams
from tests.support import collect_sorted_rows, run_sql

pytestmark = pytest.mark.usefixtures("written_plans")


@pytest.fixture(params=["awkward", "medium"])
def tables(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, num_key_columns):
    by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(by_key) == len(rows) > 0
    return by_key


@pytest.mark.parametrize(
    "job, statement, exact_columns, error",
    [
        (estimates.approx_degree_centrality, estimates.EXACT_DEGREES_SQL, 1, 0.05),
        (estimates.approx_rolling_users, estimates.EXACT_ROLLING_USERS_SQL, 3, 0.05),
        (estimates.approx_two_hop_reach, estimates.EXACT_TWO_HOP_REACH_SQL, 2, 0.1),
        (streams.stream_window_audience, streams.EXACT_WINDOW_AUDIENCE_SQL, 4, 0.05),
    ],
    ids=["degrees", "rolling users", "two-hop reach", "window audience"],
)
def test_distinct_counts_are_within_tolerance(
    spark, tables, job, statement, exact_columns, error
):
    estimated = index_by_key(collect_sorted_rows(job(spark, tables)), exact_columns)
    exact = index_by_key(run_sql(tables, statement)[1], exact_columns)
    assert estimated.keys() == exact.keys()
    for key, exact_counts in exact.items():
        for estimate, exact_count in zip(estimated[key], exact_counts, strict=True):
            assert abs(estimate - exact_count) <= max(
                error * exact_count, min(exact_count, 1)
            )


def test_price_quantiles_are_within_rank_tolerance(spark, tables):
    estimated = index_by_key(
        collect_sorted_rows(estimates.approx_price_quantiles(spark, tables)), 2
    )
    exact = index_by_key(run_sql(tables, estimates.EXACT_PRICE_LISTS_SQL)[1], 2)
    assert estimated.keys() == exact.keys()
    for key, (prices,) in exact.items():
        count, *quantiles = estimated[key]
        assert count == len(prices) and quantiles == sorted(quantiles)
        for q, value in zip(PRICE_QUANTILES.values(), quantiles):
            min_rank = bisect_left(prices, value) + 1
            max_rank = bisect_right(prices, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * count <= max_rank + tolerance
            )


def test_heavy_hitters_include_frequent_nodes_and_exclude_rare_ones(spark, tables):
    estimated = index_by_key(
        collect_sorted_rows(estimates.approx_heavy_nodes(spark, tables)), 3
    )
    exact = index_by_key(run_sql(tables, estimates.EXACT_NODE_EVENTS_SQL)[1], 3)
    assert {
        key for key, (count,) in exact.items() if count >= 0.005 * key[2]
    } <= estimated.keys()
    for key, (estimate,) in estimated.items():
        (count,), total = exact[key], key[2]
        assert count >= 0.004 * total and abs(estimate - count) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_expr = "CASE WHEN id % 200 = 0 THEN '' WHEN id % 300 = 1 THEN 'light' ELSE 'usr_' || id END"
    events = spark.range(300_000).selectExpr(
        f"{user_expr} AS user_id",
        "string(NULL) AS seller_id",
        "string(id) AS product_id",
    )
    ((role, node_id, total, estimate),) = find_heavy_hitters(events).collect()
    assert (role, node_id, total) == ("user", "", 300_000) and abs(
        estimate - 1500
    ) <= 300
