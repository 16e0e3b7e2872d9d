"""Tests for versioned tables, event history, graph snapshots, layers and single-file documents."""

import json
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketgraph.operators.documents import summarise_documents
from marketgraph.operators.graph import build_graph
from marketgraph.operators.view import counters
from marketgraph.schemas import EDGE_SCHEMA
from marketgraph.sources import versions
from marketgraph.sources.documents import read_document
from marketgraph.sources.history import HistoryStore, compact_by_day
from marketgraph.sources.layers import LayerStore
from marketgraph.sources.scratch import ScratchSpace, temporary_work
from marketgraph.sources.snapshots import GraphStore, upsert_edges, upsert_graph
from marketgraph.sources.tables import read_graph, read_table
from marketgraph.sources.versions import Table, VersionedTables
from tests.awkward import EDGE_CASE_ACTIONS
from tests.support import assert_rows_equal, event, history, collect_sorted_rows, table

TOTALS_TABLE = Table(
    "totals",
    "key string, n bigint",
    lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
)


def add(store, batch_id, **options):
    part = store.new_part()
    store.write(
        part,
        TOTALS_TABLE,
        table(store.spark, [("a", 1), (None, batch_id)], TOTALS_TABLE.schema),
    )
    return store.publish(part, batch_id, **options)


def test_part_is_invisible_until_published(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path), TOTALS_TABLE)
    assert store.latest() is None and store.read(TOTALS_TABLE).isEmpty()
    first_version = add(store, 3)
    store.write(
        store.new_part(),
        TOTALS_TABLE,
        table(spark, [("unfinished", 1)], TOTALS_TABLE.schema),
    )
    reader = VersionedTables(spark, str(tmp_path), TOTALS_TABLE)
    assert reader.latest() == first_version
    assert_rows_equal(reader.read(TOTALS_TABLE), [("a", 1), (None, 3)])


def test_compaction_limits_part_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "PARTS_PER_FOLD", 2)
    monkeypatch.setattr(versions, "time", SimpleNamespace(time=count(step=60).__next__))
    store = VersionedTables(spark, str(tmp_path), TOTALS_TABLE, grace=60)
    published = [add(store, batch_id) for batch_id in range(6)]
    assert [len(version.parts) for version in published] == [1, 1, 2, 1, 2, 2]
    assert_rows_equal(store.read(TOTALS_TABLE), [("a", 6), (None, 15)])
    assert_rows_equal(store.read(TOTALS_TABLE, published[-2]), [("a", 5), (None, 10)])
    assert len(list((tmp_path / "parts").iterdir())) == 3


def test_writer_does_not_delete_parts_from_other_runs(spark, tmp_path):
    previous_version = add(VersionedTables(spark, str(tmp_path), TOTALS_TABLE), 0)
    store = VersionedTables(spark, str(tmp_path), TOTALS_TABLE, grace=0)
    for batch_id in (1, 2):
        add(store, batch_id, replace=True)
    assert_rows_equal(store.read(TOTALS_TABLE, previous_version), [("a", 1), (None, 0)])
    assert_rows_equal(store.read(TOTALS_TABLE), [("a", 1), (None, 2)])
    assert [location.name for location in store.reclaimable()] == list(
        previous_version.parts
    )


def test_scratch_dirs_use_checkpoint_dir_and_can_be_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    retained_df = ScratchSpace(spark, "kept").save(spark.range(3))
    with temporary_work():
        file_uri, *_ = ScratchSpace(spark, "freed").save(spark.range(3)).inputFiles()
    assert file_uri.startswith(f"file://{checkpoint_dir}/")
    assert not Path(file_uri.removeprefix("file://")).exists()
    assert retained_df.count() == 3


def test_history_append_ignores_replayed_batch(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "history"))
    assert store.is_empty() and store.read().isEmpty()
    batch_df = history(spark, [event(), event()]).drop("batch_id")
    for batch_id in (4, 4, 9):
        store.append(batch_df, batch_id)
    assert_rows_equal(
        store.read(), [tuple(event(batch_id=n).values()) for n in (4, 4, 9, 9)]
    )


def test_compaction_keeps_every_row_in_one_file_per_day(spark, awkward, tmp_path):
    events_df = read_table(spark, awkward, "event_history")
    for _ in range(2):
        compacted_df = compact_by_day(events_df.repartition(7), str(tmp_path))
    assert_rows_equal(compacted_df.drop("event_date"), collect_sorted_rows(events_df))
    assert (
        len(compacted_df.inputFiles())
        == compacted_df.select("event_date").distinct().count()
    )


def test_json_snapshot_uses_public_field_names(spark, tmp_path):
    GraphStore(spark, str(tmp_path), file_format="json").rebuild(
        history(spark, [event(seller=None, batch_id=7), event(seller=None, batch_id=2)])
    )

    def read_records(table_name):
        files = tmp_path.glob(f"parts/*/{table_name}/*.json")
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    assert GraphStore(spark, str(tmp_path)).snapshot().batch_id == 7
    expected_edge = {"source": "usr_1", "target": "prod_1", "type": "AIME", "weight": 2}
    assert read_records("edges") == [expected_edge]
    expected_node = {
        "id": "usr_1",
        "type": "user",
        "inDegree": 0,
        "outDegree": 1,
        "count": 1,
    }
    assert expected_node in read_records("nodes")


def test_incremental_graph_matches_full_rebuild(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "PARTS_PER_FOLD", 3)
    events_df = read_table(spark, awkward, "event_history")
    bucket = F.pmod(F.hash("batch_id", "user_id"), F.lit(5))
    store = GraphStore(spark, str(tmp_path))
    assert store.snapshot() is None
    for bucket_id in (0, 1, 1, 2, 3, 4):
        metadata = store.add_batch(
            events_df.filter(bucket == bucket_id), 10 * bucket_id
        ).notes
        full_graph = build_graph(events_df.filter(bucket <= bucket_id))
        assert metadata["sizes"] == counters(full_graph).first().asDict()
    for actual_df, expected_df in zip(store.snapshot().graph, full_graph):
        assert_rows_equal(actual_df, collect_sorted_rows(expected_df))


def test_incremental_and_repeated_upserts_match_single_upsert(spark, awkward, tmp_path):
    stored = read_graph(spark, awkward)
    events_df = read_table(spark, awkward, "event_history")
    expected = upsert_graph(str(tmp_path / "once"), stored, events_df, "all")
    for predicate in ("batch_id % 2 = 0", "batch_id % 2 <> 0", "batch_id % 2 = 0"):
        edges_df = upsert_edges(
            str(tmp_path / "edges"),
            stored.edges,
            events_df.filter(predicate),
            predicate,
        )
        nodes_df, _ = upsert_graph(
            str(tmp_path / "graph"), stored, events_df.filter(predicate), predicate
        )
    assert_rows_equal(
        edges_df.drop("change_type"),
        collect_sorted_rows(expected.edges.drop("change_type")),
    )
    assert_rows_equal(
        nodes_df.drop("is_new"), collect_sorted_rows(expected.nodes.drop("is_new"))
    )
    published = GraphStore(spark, str(tmp_path / "graph")).snapshot()
    assert_rows_equal(
        published.graph.edges, collect_sorted_rows(edges_df.drop("change_type"))
    )


def test_node_and_edge_upserts_share_one_scan(spark, awkward, tmp_path, written_plans):
    stored = read_graph(spark, awkward)
    events_df = read_table(spark, awkward, "event_history")
    upsert_graph(str(tmp_path), stored, events_df, "all")
    assert sum(plan.count("FileScan parquet [user_id") for plan in written_plans) == 1


def test_upsert_applies_only_new_history_batches(spark, tmp_path):
    initial_df = table(spark, [("usr_1", "prod_1", "AIME", 10)], EDGE_SCHEMA)
    for batch_ids, expected_weight in (
        ([], 10),
        ([0], 11),
        ([0, 5, 5], 13),
        ([0, 5, 5], 13),
    ):
        events_df = history(spark, [event(seller=None, batch_id=n) for n in batch_ids])
        edges_df = upsert_edges(str(tmp_path), initial_df, events_df, "shop")
        assert_rows_equal(edges_df.select("weight"), [(expected_weight,)])


def test_streamed_and_merged_graphs_cannot_share_directory(spark, empty, tmp_path):
    empty_graph = read_graph(spark, empty)
    events_df = history(spark, [event()])
    streamed_dir = str(tmp_path / "streamed")
    merged_dir = str(tmp_path / "merged")
    GraphStore(spark, streamed_dir).add_batch(events_df, 0)
    upsert_graph(merged_dir, empty_graph, events_df, "shop")
    with pytest.raises(ValueError, match="not made by merging"):
        upsert_graph(streamed_dir, empty_graph, events_df, "shop")
    with pytest.raises(ValueError, match="built from events"):
        GraphStore(spark, merged_dir).add_batch(events_df, 1)


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ScratchSpace(SimpleNamespace(conf={}, sparkContext=cluster_context), "anything")


def test_each_layer_can_be_read_independently(spark, awkward, tmp_path):
    graph = read_graph(spark, awkward)
    layers = LayerStore(spark, str(tmp_path))
    layers.write(graph)
    edge_types = {*EDGE_CASE_ACTIONS, "AIME", "VOUT", "ACHAT"}
    partition_dirs = {
        path.name.lower() for path in tmp_path.glob("parts/*/edges/layer=*")
    }
    assert len(partition_dirs) == len(edge_types)
    for edge_type in edge_types:
        expected = collect_sorted_rows(
            graph.edges.filter(F.col("edge_type").eqNullSafe(edge_type))
        )
        assert_rows_equal(layers.edges(edge_type), expected)
    assert_rows_equal(
        layers.nodes("seller"),
        collect_sorted_rows(graph.nodes.filter("node_type = 'seller'")),
    )


# The truncated documents are synthetic test data.
@pytest.mark.parametrize("content", [None, "", '{"batch_id": 3, "nodes": [{"id"', "[]"])
def test_missing_or_malformed_document_returns_none(spark, tmp_path, content):
    if content is not None:
        (tmp_path / "graph.json").write_text(content)
    assert read_document(spark, str(tmp_path / "graph.json")) is None


def test_read_document_tolerates_missing_keys(spark, tmp_path):
    path = tmp_path / "graph.json"
    path.write_text(json.dumps({"nodes": [{"id": "usr_1", "count": 2}]}, indent=2))
    snapshot = read_document(spark, str(path))
    path.write_text("")
    assert snapshot.batch_id is None and snapshot.graph.edges.isEmpty()
    assert_rows_equal(snapshot.graph.nodes, [("usr_1", None, None, None, 2)])


def test_non_object_entries_do_not_affect_valid_entries(spark):
    # The malformed document is synthetic test data.
    nodes = [1, {"id": "b", "type": "user"}]
    edges = [{"source": "b", "target": "b"}, []]
    text = json.dumps({"nodes": nodes, "edges": edges})
    summary_df = summarise_documents(
        table(spark, [(1, text)], "snapshot_id bigint, doc_text string")
    )
    assert_rows_equal(summary_df, [(1, True, None, 1, 0, 0, 2, 1, 1)])
