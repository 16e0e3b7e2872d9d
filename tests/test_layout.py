"""Test layout jitter and edge sampling in the graph view."""

from collections import Counter

import numpy as np

from marketgraph.operators import layout, sketches
from marketgraph.plans import viewer
from marketgraph.schemas import EDGE_SCHEMA
from marketgraph.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, collect_sorted_rows, table


def test_node_view_matches_ring_layout_with_bounded_jitter(spark, awkward):
    nodes = viewer.dashboard_node_view(spark, awkward)
    assert_matches_sql(
        nodes.drop("x", "y"), awkward, viewer.NODE_VIEW_WITHOUT_JITTER_SQL
    )
    rows = nodes.collect()
    assert all(
        0 < abs(r.x - r.ring_x) <= 0.2 and 0 < abs(r.y - r.ring_y) <= 0.2 for r in rows
    )
    assert len({(r.node_id, r.x, r.y) for r in rows}) == len({r.node_id for r in rows})


def test_jitter_is_uniform_and_uncorrelated_between_axes(spark, medium):
    rows = viewer.jitter_positions(spark, medium).collect()
    offsets = np.array([(r.jittered_x - r.x, r.jittered_y - r.y) for r in rows]).T
    assert np.abs(offsets).max() <= 0.2
    assert abs(np.corrcoef(offsets)[0, 1]) < 0.05
    for axis in offsets:
        bin_fractions = np.histogram(axis, bins=4, range=(-0.2, 0.2))[0] / len(axis)
        assert np.all(np.abs(bin_fractions - 0.25) < 0.03)


def test_jitter_depends_only_on_id_and_seed(spark, awkward):
    positions = read_table(spark, awkward, "node_positions")
    all_rows = set(collect_sorted_rows(layout.add_jitter(positions)))
    assert (
        set(
            collect_sorted_rows(
                layout.add_jitter(positions.filter("x > 0").repartition(5))
            )
        )
        < all_rows
    )
    assert not all_rows & set(collect_sorted_rows(layout.add_jitter(positions, seed=1)))


def test_samples_up_to_ten_edges_per_target_regardless_of_row_order(spark, awkward):
    edges = [
        edge
        for edge in generate_edge_case_tables()["graph_edges"]
        if None not in edge[:2]
    ]
    in_degrees = Counter(dst for _, dst, *_ in edges)
    sample = collect_sorted_rows(viewer.sample_product_edges(spark, awkward))
    assert len(set(sample)) == len(sample)
    assert all(row[:4] in edges and row[4] == in_degrees[row[1]] for row in sample)
    assert Counter(row[1] for row in sample) == {
        dst: min(n, 10) for dst, n in in_degrees.items()
    }
    assert sample == collect_sorted_rows(
        sketches.sample_edges(table(spark, edges[::-1], EDGE_SCHEMA))
    )


def test_edge_sampling_is_uniform(spark):
    edge_types = ["AIME", "PROPOSE", "", None]
    edges = [
        (f"usr_{user}", f"prod_{product}", edge_type, 10**user)
        for product in range(500)
        for user in range(10)
        for edge_type in edge_types
    ]
    sample = sketches.sample_edges(table(spark, edges, EDGE_SCHEMA)).collect()
    sample_counts = Counter((row.src, row.edge_type) for row in sample)
    assert len(sample_counts) == 40 and all(
        abs(count - 125) < 40 for count in sample_counts.values()
    )
