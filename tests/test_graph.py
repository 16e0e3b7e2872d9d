"""Test window, graph and view operators against hand-computed results and general invariants."""

import pytest
from pyspark.sql import functions as F

from marketgraph.functions.times import SlidingWindow
from marketgraph.operators import graph, layout, view, windows
from marketgraph.sources.tables import read_table
from tests.support import (
    FIVE_EVENTS,
    assert_rows_equal,
    at,
    event,
    history,
    collect_sorted_rows,
)


@pytest.fixture
def events(spark):
    return history(spark, FIVE_EVENTS)


def test_each_event_is_in_three_windows(events):
    expected = [
        (at(start), at(start + 30), *totals)
        for starts, *totals in (
            ((-20, -10, 0), "AIME", 2, 30.0),
            ((10, 20, 30), "AIME", 1, 50.0),
            ((-10, 0, 10), "ACHAT", 1, 30.0),
            ((-10, 0, 10), "VOUT", 1, 40.0),
        )
        for start in starts
    ]
    assert_rows_equal(windows.window_stats(events), expected)


@pytest.mark.parametrize(
    "setting", [SlidingWindow(25, 10), SlidingWindow(7, 7), SlidingWindow(3600, 420)]
)
def test_pane_aggregation_matches_direct_window_aggregation(spark, setting):
    pre_epoch_offset = -55 * 365 * 86_400 - 0.5
    events = history(spark, [*FIVE_EVENTS, event(None), event(pre_epoch_offset)])
    direct_stats = events.groupBy(setting.window("event_time"), "action_type").agg(
        *windows.action_totals()
    )
    expected = collect_sorted_rows(
        direct_stats.select("window.*", *direct_stats.columns[1:])
    )
    assert_rows_equal(windows.window_stats(events, setting), expected)


def test_window_rejects_slide_larger_than_size():
    with pytest.raises(ValueError):
        SlidingWindow(size=10, slide=30)


def test_duplicate_edges_are_aggregated_into_weights(events):
    expected = [
        ("usr_1", "prod_1", "AIME", 2),
        ("usr_1", "prod_1", "ACHAT", 1),
        ("usr_2", "prod_1", "VOUT", 1),
        ("usr_2", "prod_2", "AIME", 1),
        ("sel_1", "prod_1", "PROPOSE", 3),
        ("sel_2", "prod_1", "PROPOSE", 1),
        ("sel_2", "prod_2", "PROPOSE", 1),
    ]
    assert_rows_equal(graph.aggregate_edges(events), expected)
    assert_rows_equal(graph.build_graph(events).edges, expected)


def test_degree_ranking_counts_distinct_edges_and_breaks_ties_by_id(events):
    assert_rows_equal(
        view.rank_top_nodes(graph.degree_centrality(events)),
        [
            (1, "prod_1", "product", 5, 0, 5),
            (2, "prod_2", "product", 2, 0, 2),
            (3, "sel_2", "seller", 0, 2, 2),
            (4, "usr_1", "user", 0, 2, 2),
            (5, "usr_2", "user", 0, 2, 2),
            (6, "sel_1", "seller", 0, 1, 1),
        ],
    )


def test_view_counters_and_top_three_layout(events):
    full_graph = graph.build_graph(events)
    assert_rows_equal(view.counters(full_graph), [(2, 2, 2, 6, 7)])
    assert_rows_equal(
        layout.build_node_view(full_graph.nodes, k=3).drop("x", "y"),
        [
            ("prod_1", "product", 5.5, 0.0, 10, "prod_1<br>Interactions: 5"),
            ("prod_2", "product", -5.5, 0.0, 8, "prod_2<br>Interactions: 2"),
            ("sel_2", "seller", 1.5, 0.0, 8, "sel_2<br>Interactions: 2"),
        ],
    )
    assert_rows_equal(
        layout.build_edge_view(full_graph, k=3),
        [
            ("sel_2", "prod_1", "PROPOSE", 1, 1.5, 0.0, 5.5, 0.0),
            ("sel_2", "prod_2", "PROPOSE", 1, 1.5, 0.0, -5.5, 0.0),
        ],
    )


def test_degrees_are_summed_across_roles_of_same_id(spark):
    events = history(
        spark, [event(user="both", seller="both"), event(user="idle", product=None)]
    )
    assert_rows_equal(
        graph.degree_centrality(events),
        [
            ("both", "user", 0, 2, 2),
            ("both", "seller", 0, 2, 2),
            ("prod_1", "product", 2, 0, 2),
            ("idle", "user", 0, 0, 0),
            ("sel_1", "seller", 0, 0, 0),
        ],
    )


def test_attach_degrees_matches_degree_centrality(spark, awkward):
    events = read_table(spark, awkward, "event_history")
    joined = graph.attach_degrees(
        graph.distinct_vertices(events), graph.aggregate_edges(events)
    )
    assert_rows_equal(graph.degree_centrality(events), collect_sorted_rows(joined))


def test_duplicating_events_doubles_weights_and_preserves_degrees(spark, awkward):
    events = read_table(spark, awkward, "event_history")
    original = graph.build_graph(events)
    doubled = graph.build_graph(events.union(events))
    assert_rows_equal(doubled.nodes, collect_sorted_rows(original.nodes))
    assert_rows_equal(
        doubled.edges,
        collect_sorted_rows(original.edges.withColumn("weight", 2 * F.col("weight"))),
    )
