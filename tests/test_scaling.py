"""Task count grows with the input, task size stays bounded, and redundant shuffles are avoided."""

import re
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketgraph import session
from marketgraph.algorithms import embeddings, modularity, network, structure
from marketgraph.schemas import EDGE_SCHEMA
from marketgraph.sources.history import HistoryStore
from marketgraph.sources.scratch import ScratchSpace
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    event,
    history,
    get_physical_plan,
    collect_sorted_rows,
    table,
    write_tables,
)
from tests.test_algorithms import make_chain_edges, make_niche_market
from tests.test_jobs import JOBS, SQL_STATEMENTS
from tests.test_skew import NO_BROADCAST_CONF


def test_partition_size_limit_is_scoped_and_keeps_smaller_setting(spark, configure):
    size_key = "spark.sql.files.maxPartitionBytes"
    count_key = "spark.sql.shuffle.partitions"
    for configured, expected in [("1g", session.TASK_BYTES), ("64KB", 65536)]:
        configure({size_key: configured})
        with session.limit_partition_size(spark, 100 * session.TASK_ROWS):
            assert (spark.conf.get(size_key), spark.conf.get(count_key)) == (
                str(expected),
                "100",
            )
        assert (spark.conf.get(size_key), spark.conf.get(count_key)) == (
            configured,
            "8",
        )


def test_each_embedding_step_is_checkpointed_with_shuffle_cleanup(spark, monkeypatch):
    cleanup_flags = []
    original_save = ScratchSpace.save

    def spy_save(scratch, df):
        if "InMemoryTableScan" in get_physical_plan(df):
            conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
            cleanup_flags.append(spark.conf.get(conf_key))
        return original_save(scratch, df)

    monkeypatch.setattr(ScratchSpace, "save", spy_save)
    embeddings.embed_nodes(
        table(spark, make_chain_edges(*"abcd"), EDGE_SCHEMA), dimensions=2, steps=4
    )
    assert cleanup_flags == ["true"] * 4


def test_partial_aggregation_preserves_hub_embeddings(spark, monkeypatch):
    edges_df = table(
        spark, [(str(n), "hit", "AIME", n + 1) for n in range(20)], EDGE_SCHEMA
    )

    def compute_embeddings():
        return [
            vector
            for _, vector in collect_sorted_rows(
                embeddings.embed_nodes(edges_df, 4, steps=2)
            )
        ]

    baseline = compute_embeddings()
    monkeypatch.setattr(network, "MIN_SHARD_ROWS", 8)
    assert np.allclose(compute_embeddings(), baseline, atol=1e-6)


def test_k_core_iterations_do_not_reshuffle_edges(spark, configure, written_plans):
    configure(NO_BROADCAST_CONF)
    core_df = structure.k_core(
        table(spark, make_chain_edges(*"abcadef"), EDGE_SCHEMA), k=2
    )
    assert_rows_equal(core_df, [("a", 3, 2), ("b", 2, 2), ("c", 2, 2)])
    assert core_df.columns == ["node_id", "nb_neighbours", "core_neighbours"]
    uses_cache = [
        "InMemoryTableScan" in plan for plan in written_plans if "stack(" in plan
    ]
    assert uses_cache == [False, True, True, True]


@pytest.mark.parametrize("tasks, is_shuffled", [(1, False), (4, True)])
def test_history_load_shuffles_only_to_avoid_small_files(
    spark, tmp_path, written_plans, tasks, is_shuffled
):
    events_df = history(spark, [event(n % 2 * 86400, f"usr_{n}") for n in range(40)])
    backfill_df = ScratchSpace(spark, "test").save(events_df.repartition(tasks))
    store = HistoryStore(spark, str(tmp_path))
    store.load(backfill_df, "earlier")
    assert ("Exchange" in written_plans[-1]) == is_shuffled
    assert len(store.read().inputFiles()) == 2
    assert_rows_equal(store.read(), collect_sorted_rows(events_df))


def test_rebuild_live_store_uses_one_shuffle(spark, awkward):
    assert (
        get_physical_plan(JOBS["rebuild_live_store"](spark, awkward)).count("Exchange")
        == 1
    )


def test_candidate_communities_are_shuffled_twice_only_for_hubs(spark, written_plans):
    edges_df = table(spark, make_niche_market(niches=2), EDGE_SCHEMA)
    candidate_shuffle = re.compile(
        r"hashpartitioning\(node#\d+L, turns#\d+L, community"
    )
    baseline = collect_sorted_rows(
        modularity.louvain_hierarchy(edges_df, tolerance=0.5)
    )
    assert not any(map(candidate_shuffle.search, written_plans))
    with (
        mock.patch.object(network, "MIN_SHARD_ROWS", 20),
        mock.patch.object(network, "count_arcs", return_value=0),
    ):
        assert_rows_equal(
            modularity.louvain_hierarchy(edges_df, tolerance=0.5), baseline
        )
    assert any(map(candidate_shuffle.search, written_plans))


def get_max_shuffle_partitions(spark, job_name, base_dir, plans):
    """Return the job's maximum shuffle partition count for inputs of 100 and 400 events."""
    max_partitions = []
    for num_events in (100, 400):
        (base_dir / str(num_events)).mkdir()
        events = [
            event(n, f"usr_{n // 2}", action=("VOUT", "ACHAT")[n % 2], batch_id=n)
            for n in range(num_events)
        ]
        input_dir = write_tables(base_dir / str(num_events), event_history=events)
        plans.clear()
        assert_matches_sql(
            JOBS[job_name](spark, input_dir), input_dir, SQL_STATEMENTS[job_name]
        )
        counts = re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), ", "\n".join(plans)
        )
        max_partitions.append(max(map(int, counts), default=0))
    return max_partitions


def test_daily_ranking_partitions_scale_with_input(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(session, "TASK_ROWS", 20)
    assert get_max_shuffle_partitions(
        spark, "daily_top_nodes", tmp_path, written_plans
    ) == [10, 40]


@pytest.mark.parametrize("name", ["stream_dedupe_events", "stream_intent_to_purchase"])
def test_lookup_partitions_scale_with_input(
    spark, tmp_path, monkeypatch, written_plans, name
):
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    assert get_max_shuffle_partitions(spark, name, tmp_path, written_plans) == [10, 40]
