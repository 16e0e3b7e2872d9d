"""Streaming, rebuilding, merging and compacting on one store never drop or duplicate an event."""

import shutil

import pytest
from pyspark.sql import functions as F

from marketgraph.operators import layout, merging, pruning, view
from marketgraph.operators.events import parse_events
from marketgraph.operators.graph import Graph, build_graph, aggregate_edges_with_roles
from marketgraph.plans import graph, ingest, streams
from marketgraph.schemas import TABLE_SCHEMAS
from marketgraph.sources import versions
from marketgraph.sources.history import DAILY_HISTORY
from marketgraph.sources.replay import replay
from marketgraph.sources.snapshots import EDGES, NODES, GraphStore
from marketgraph.sources.tables import read_table, resolve_table_location
from marketgraph.sources.versions import VersionedTables
from marketgraph.streaming.live_graph import HistoryWriter, LiveGraph
from marketgraph.streaming.live_view import LiveView
from marketgraph.streaming.sinks import TRIGGER_AVAILABLE_NOW
from tests.support import (
    FIVE_EVENTS,
    StreamInputDirectory,
    assert_rows_equal,
    at,
    event,
    history,
    to_json_line,
    get_physical_plan,
    collect_sorted_rows,
    table,
    write_tables,
)

EARLIER_EVENTS = [event(user="usr_9", batch_id=1000), event(batch_id=1000)]


def assert_graph_matches_events(spark, root, events):
    published = GraphStore(spark, f"{root}/graph").snapshot().graph
    for actual_df, expected_df in zip(published, build_graph(history(spark, events))):
        assert_rows_equal(actual_df, collect_sorted_rows(expected_df))


@pytest.fixture
def stream(spark, tmp_path):
    """Return a function that runs events through the streaming application rooted at ``live``."""

    def ingest_events(events):
        rows = [(0, at(0), to_json_line(record)) for record in events]
        lines_df = table(spark, rows, TABLE_SCHEMAS["event_lines"])
        lines_df.write.parquet(f"{tmp_path}/inbox/event_lines.parquet", "append")
        streams.marketplace_stream_app(spark, f"{tmp_path}/inbox", f"{tmp_path}/live")

    return ingest_events


@pytest.mark.parametrize("before", [0, 2])
def test_stream_updates_graph_rebuilt_from_higher_batch_ids(
    spark, tmp_path, stream, before
):
    root = tmp_path / "live"
    backfill_dir = write_tables(tmp_path, event_history=EARLIER_EVENTS)
    stream(FIVE_EVENTS[:before])
    graph.rebuild_graph_snapshot(spark, backfill_dir, f"{root}/graph")
    stream(FIVE_EVENTS[before:])
    assert_graph_matches_events(spark, root, EARLIER_EVENTS + FIVE_EVENTS)


def test_rebuild_from_streamed_events_does_not_double_count(spark, tmp_path, stream):
    root = tmp_path / "live"
    stream(FIVE_EVENTS[:2])
    renumbered = [{**row, "batch_id": 77} for row in FIVE_EVENTS[:2]]
    copy_dir = write_tables(tmp_path, event_history=renumbered)
    graph.rebuild_graph_snapshot(spark, copy_dir, f"{root}/graph")
    stream(FIVE_EVENTS[2:4])
    graph.rebuild_graph_snapshot(spark, root.as_uri(), f"{root}/graph/")
    stream(FIVE_EVENTS[4:])
    partial_dir = write_tables(tmp_path, event_history=FIVE_EVENTS[:2])
    with pytest.raises(ValueError, match="cannot tell"):
        graph.rebuild_graph_snapshot(spark, partial_dir, f"{root}/graph")
    assert_graph_matches_events(spark, root, FIVE_EVENTS)


def test_graph_catches_up_on_batches_written_only_to_history(spark, tmp_path):
    source = StreamInputDirectory(spark, tmp_path / "inbox")
    root = str(tmp_path / "live")
    for writer_cls, row in zip((LiveGraph, HistoryWriter, LiveGraph), FIVE_EVENTS[2:]):
        source.send(row)
        writer_cls(spark, root).follow(
            source.events(), TRIGGER_AVAILABLE_NOW
        ).awaitTermination()
    assert_graph_matches_events(spark, root, FIVE_EVENTS[2:])


def test_batch_replay_is_idempotent_after_compaction_and_rebuild(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "PARTS_PER_FOLD", 3)
    source = StreamInputDirectory(spark, tmp_path / "inbox")
    root = str(tmp_path / "live")
    backfill_events = [*EARLIER_EVENTS, event(None, batch_id=0)]
    for _ in range(2):
        LiveGraph(spark, root).load(history(spark, backfill_events), "old shop")
    source.send(*FIVE_EVENTS[:2])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(GraphStore, "add_batch", lambda *_: 1 / 0)
        LiveGraph(spark, root).follow(
            source.events(), TRIGGER_AVAILABLE_NOW
        ).awaitTermination()
    live = LiveGraph(spark, root, grace=0)
    live.history.compact()
    live.rebuild()
    (obsolete_part,) = live.history.reclaimable()
    shutil.rmtree(obsolete_part.path)
    source.send(*FIVE_EVENTS[2:])
    live.follow(source.events(), TRIGGER_AVAILABLE_NOW).awaitTermination()
    live.history.compact()
    assert_graph_matches_events(spark, root, backfill_events + FIVE_EVENTS)
    assert_rows_equal(
        live.history.read().select("batch_id"), zip([1000, 1000, 0, 0, 0, 1, 1, 1])
    )


@pytest.mark.parametrize("job", [graph.merge_graph_edges, graph.merge_graph_degrees])
def test_merge_is_idempotent_regardless_of_batch_ids_and_paths(spark, tmp_path, job):
    store_dir = f"{tmp_path}/store"
    increments = [[5], [3, 5], [8]]

    def merge(batch_ids, input_dir=str(tmp_path), **options):
        write_tables(
            tmp_path, event_history=[event(seller=None, batch_id=n) for n in batch_ids]
        )
        job(spark, input_dir, store_dir, **options)
        return GraphStore(spark, store_dir).read(EDGES).first().weight

    (tmp_path / "link").symlink_to(tmp_path)
    assert merge(increments[0]) == 1
    assert (
        merge(increments[0], tmp_path.as_uri())
        == merge(increments[0], f"{tmp_path}/link/./")
        == 1
    )
    with pytest.raises(ValueError, match="a name of its own"):
        merge(increments[1])
    assert (
        merge(increments[1], piece="second")
        == merge(increments[1], piece="second")
        == 3
    )
    assert merge(increments[2]) == merge(increments[0]) == merge([5, 8]) == 4


def test_compaction_reruns_delete_only_their_own_expired_parts(spark, tmp_path):
    input_dir = write_tables(tmp_path, event_history=FIVE_EVENTS)
    parts = tmp_path / "store" / "parts"
    unmanaged = {"notes", f"parquet-{'0' * 32}"}
    for name in unmanaged:
        (parts / name).mkdir(parents=True)
    for grace_seconds, expected_copies in ((3600, 1), (3600, 2), (0, 1)):
        ingest.compact_history(spark, input_dir, str(parts.parent), grace_seconds)
        names = {part.name for part in parts.iterdir()}
        assert names > unmanaged and len(names - unmanaged) == expected_copies


@pytest.fixture(scope="module")
def large_graph(spark, tmp_path_factory):
    store = GraphStore(spark, str(tmp_path_factory.mktemp("large")))
    id_exprs = (
        "'usr_' || id user_id",
        "'prod_' || id % 50000 product_id",
        "string(NULL) seller_id",
    )
    store.rebuild(
        spark.range(400_000).selectExpr(*id_exprs, "'AIME' action_type", "0L batch_id")
    )
    return store


def test_small_batch_uses_predicate_pushdown(
    spark, large_graph, configure, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batch_df = history(
        spark, [event(user="usr_7", product="prod_7", seller="it's \\ odd")]
    )
    assert large_graph.add_batch(batch_df, 0).notes["sizes"]["nb_edges"] == 400_001
    scans = [line for line in written_plans[-1].splitlines() if "FileScan" in line]
    assert any("PushedFilters: [In(id," in scan for scan in scans)
    assert any("In(source," in scan.partition("PushedFilters")[2] for scan in scans)
    pruned_df = large_graph.scan(EDGES, large_graph.latest()).filter(
        pruning.build_in_filter("src", ["usr_7"])
    )
    pruned_df.collect()
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 20_000


def test_larger_batch_prunes_stored_graph_before_shuffle(spark, large_graph):
    events = [
        event(user=f"usr_{n}", product=f"prod_{n}", seller=None)
        for n in range(10, 3010)
    ]
    stored = Graph(
        *(large_graph.scan(spec, large_graph.latest()) for spec in (NODES, EDGES))
    )
    nodes_df, edges_df = merging.prune_graph_for_batch(
        stored, aggregate_edges_with_roles(history(spark, events)), 3000, 400_000
    )
    assert "Join" not in get_physical_plan(edges_df)
    assert 6000 <= nodes_df.count() < 25_000 and 3000 <= edges_df.count() < 20_000
    sizes_before = large_graph.latest().notes["sizes"]
    assert (
        large_graph.add_batch(history(spark, events), 1).notes["sizes"] == sizes_before
    )


def test_view_ranks_only_displayed_and_changed_nodes(spark, tmp_path):
    store = GraphStore(spark, f"{tmp_path}/graph")
    live_view = LiveView(store, f"{tmp_path}/view", k=1)
    store.add_batch(
        history(spark, [event(user=f"usr_{n}", seller=None) for n in range(9)]), 0
    )
    live_view.refresh()
    store.add_batch(
        history(spark, [event(user="new", product="newer", seller=None)]), 1
    )
    candidates_df = live_view.contenders(store.latest(), live_view.store.latest())
    assert_rows_equal(
        candidates_df.select("node_id"), [("prod_1",), ("new",), ("newer",)]
    )
    store.rebuild(history(spark, [event(product="only", batch_id=50)]))
    assert_rows_equal(live_view.refresh().graph.nodes, [("only", "product", 2, 0, 2)])


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_incremental_dashboard_view_matches_full_recompute(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    views_df = streams.stream_dashboard_view(spark, input_dir)
    events_df = parse_events(read_table(spark, input_dir, "event_lines"), "received_at")
    time_bucket = F.floor(F.unix_seconds("received_at") / 1800)
    buckets = sorted(
        bucket for (bucket,) in events_df.select(time_bucket).distinct().collect()
    )
    assert views_df.filter("kind = 'counters'").count() == len(buckets)
    for delivery_no in {1, len(buckets)}:
        rebuilt = build_graph(events_df.filter(time_bucket <= buckets[delivery_no - 1]))
        nodes_df = table(spark, rebuilt.nodes.collect(), NODES.schema)
        full_graph = Graph(
            nodes_df, table(spark, rebuilt.edges.collect(), EDGES.schema)
        )
        expected = (
            layout.build_node_view(full_graph.nodes),
            layout.build_edge_view(full_graph),
            view.counters(full_graph),
        )
        for kind, expected_df in zip(("marker", "segment", "counters"), expected):
            actual_df = views_df.filter(
                f"delivery_no = {delivery_no} AND kind = '{kind}'"
            )
            assert_rows_equal(
                actual_df.select(expected_df.columns), collect_sorted_rows(expected_df)
            )


def test_user_erasure_preserves_rows_and_is_idempotent(spark, tmp_path):
    end_time = 20 * 86_400
    rows = [
        event(end_time),
        event(end_time - 14 * 86_400, "edge"),
        event(None, "untimed"),
    ]
    rows += [event(0, "gone"), event(None, "gone"), event(0, None, seller="gone")]
    ingest.erase_inactive_users(
        spark, write_tables(tmp_path, event_history=rows), f"{tmp_path}/a"
    )
    erased_df = (
        VersionedTables(spark, f"{tmp_path}/a/events")
        .read(DAILY_HISTORY)
        .drop("event_date")
    )
    null_fields = {"user_id": None, "user_city": None}
    expected = [
        {**row, **null_fields} if row["user_id"] == "gone" else row for row in rows
    ]
    assert_rows_equal(erased_df, [tuple(row.values()) for row in expected])
    rerun_df = ingest.erase_inactive_users(
        spark, write_tables(tmp_path, event_history=expected)
    )
    assert_rows_equal(rerun_df.select("lost_degree").distinct(), [(0,)])


def test_replay_batch_count_scales_with_table_size(spark, small):
    batch_bytes = resolve_table_location(spark, small, "event_lines").size() // 5 + 1
    assert (
        len(list(replay(spark, small, "event_lines", delivery_bytes=batch_bytes))) == 5
    )
