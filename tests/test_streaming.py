"""Micro-batch streaming tests for late events, restarts, batch replay and state expiry."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from marketgraph.operators import pruning
from marketgraph.sources import versions
from marketgraph.sources.lines import spool_lines
from marketgraph.sources.snapshots import EDGES
from marketgraph.sources.versions import VersionedTables
from marketgraph.streaming import offers, repeats, sessions, trending
from marketgraph.streaming.app import MarketplaceApp
from marketgraph.streaming.conversions import Conversions
from marketgraph.streaming.live_graph import LiveGraph
from marketgraph.streaming.live_view import LiveView
from marketgraph.streaming.recent_graph import RecentGraph
from marketgraph.streaming.sinks import TRIGGER_AVAILABLE_NOW, UpsertTable
from marketgraph.streaming.trending import TrendingProducts
from marketgraph.streaming.window_stats import LiveWindowStats
from tests.support import (
    FIVE_EVENTS,
    StreamInputDirectory,
    assert_rows_equal,
    at,
    event,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path / "inbox")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(params=["before publishing", "after publishing"])
def crash(request, monkeypatch):
    """Return a runner that fails a stream's next batch before or after publishing, forcing a replay."""
    original_publish = VersionedTables.publish

    def failing_publish(*args, **kwargs):
        if request.param == "after publishing":
            original_publish(*args, **kwargs)
        raise RuntimeError("planned crash")

    def run_until_crash(start_query):
        with monkeypatch.context() as patch:
            patch.setattr(VersionedTables, "publish", failing_publish)
            with pytest.raises(StreamingQueryException, match="planned crash"):
                start_query().awaitTermination()

    return run_until_crash


def test_app_restarts_without_reprocessing_batches(spark, inbox, root):
    inbox.send(*FIVE_EVENTS[:2])
    inbox.send(*FIVE_EVENTS[2:])
    for _ in range(2):
        app = MarketplaceApp(spark, root)
        app.start(inbox.lines(), TRIGGER_AVAILABLE_NOW).wait()
        assert_rows_equal(app.summary(), [(5, 12, 15, 6, 7, 10)])
        assert app.graph.store.latest().number == 1


def test_app_defaults_to_processing_time_triggers(spark, inbox, root):
    app = MarketplaceApp(spark, root)
    inbox.send(event(5))
    queries = app.start(inbox.lines())
    try:
        for query in queries:
            query.processAllAvailable()
        assert all(query.isActive for query in queries)
        triggers = [query._jsq.streamingQuery().trigger() for query in queries]
        assert [trigger.intervalMs() for trigger in triggers] == [0, 5000]
    finally:
        queries.stop()
    assert_rows_equal(app.summary(), [(1, 3, 3, 3, 2, 2)])


def test_spooled_lines_persist_across_connections(spark, tmp_path, root):
    app = MarketplaceApp(spark, root)
    for index, events in enumerate(([], FIVE_EVENTS[:2], FIVE_EVENTS[2:])):
        connection = StreamInputDirectory(spark, tmp_path / f"connection-{index}")
        connection.send(*events)
        spool_query, lines_df = spool_lines(connection.lines(), f"{root}/spool")
        spool_query.processAllAvailable()
        spool_query.stop()
        app.start(lines_df, TRIGGER_AVAILABLE_NOW).wait()
    assert_rows_equal(app.summary(), [(5, 12, 15, 6, 7, 10)])


def test_late_event_is_dropped_from_window_stats_but_updates_graph(spark, inbox, root):
    app = MarketplaceApp(spark, root)
    for second in (100, 5):
        inbox.send(event(second))
        app.start(inbox.lines(), TRIGGER_AVAILABLE_NOW).wait()
    assert_rows_equal(app.summary(), [(2, 3, 3, 3, 2, 4)])


def test_batches_emit_only_updated_windows_and_evict_closed_window_state(
    spark, inbox, root
):
    stats = LiveWindowStats(spark, root)
    batches = [
        ([5], {-20: 1, -10: 1, 0: 1}, 3),
        ([6, 21], {-20: 2, -10: 2, 0: 3, 10: 1, 20: 1}, 4),
        ([65], {40: 1, 50: 1, 60: 1}, 3),
        ([7, 35], {30: 1}, 4),
    ]
    final_counts = {}
    for seconds, updated_counts, num_open_windows in batches:
        inbox.send(*map(event, seconds))
        query = stats.follow(inbox.events(), TRIGGER_AVAILABLE_NOW)
        query.awaitTermination()
        *_, part = stats.table.store.latest().parts
        emitted_df = spark.read.parquet(f"{root}/parts/{part}/*").select(
            "window_start", "nb_actions"
        )
        assert_rows_equal(
            emitted_df, [(at(start), count) for start, count in updated_counts.items()]
        )
        assert (
            query.lastProgress["stateOperators"][0]["numRowsTotal"] == num_open_windows
        )
        final_counts |= updated_counts
    expected = [
        (at(start), at(start + 30), "AIME", n, 10.0 * n)
        for start, n in final_counts.items()
    ]
    assert_rows_equal(stats.read(), expected)


def test_pre_epoch_events_are_counted_and_close_their_windows(spark, inbox, root):
    stats = LiveWindowStats(spark, root, state_partitions=3)
    pre_epoch = -100 * 365 * SECONDS_PER_DAY
    for seconds in ([pre_epoch, pre_epoch + 100], [pre_epoch + 1, 5]):
        inbox.send(*map(event, seconds))
        query = stats.follow(inbox.events(), TRIGGER_AVAILABLE_NOW)
        query.awaitTermination()
    starts = [
        second - offset
        for second in (pre_epoch, pre_epoch + 100, 0)
        for offset in (0, 10, 20)
    ]
    assert_rows_equal(
        stats.read(), [(at(start), at(start + 30), "AIME", 1, 10.0) for start in starts]
    )
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 3


def test_window_stats_recover_from_crash(spark, inbox, root, crash):
    def start_query():
        return LiveWindowStats(spark, root).follow(
            inbox.events(), TRIGGER_AVAILABLE_NOW
        )

    inbox.send(event(5))
    crash(start_query)
    inbox.send(event(6))
    start_query().awaitTermination()
    assert_rows_equal(
        LiveWindowStats(spark, root).read().select("nb_actions"), [(2,)] * 3
    )


def test_history_and_graph_recover_from_crash(spark, inbox, root, crash):
    def start_query():
        return LiveGraph(spark, root).follow(inbox.events(), TRIGGER_AVAILABLE_NOW)

    inbox.send(event(seller=None))
    start_query().awaitTermination()
    inbox.send(event(seller=None), event(seller=None))
    crash(start_query)
    inbox.send(event(seller=None))
    start_query().awaitTermination()
    live_graph = LiveGraph(spark, root)
    assert_rows_equal(
        live_graph.history.read().select("batch_id"), [(0,), (1,), (1,), (2,)]
    )
    assert_rows_equal(live_graph.store.read(EDGES), [("usr_1", "prod_1", "AIME", 4)])


def test_offers_recover_from_crash_and_keep_latest_values(spark, inbox, root, crash):
    def start_query():
        table = UpsertTable(spark, root, offers.OFFERS)
        return table.follow(inbox.events(), offers.offers_seen, TRIGGER_AVAILABLE_NOW)

    inbox.send(event(50, price=8.0, product_cat=None))
    crash(start_query)
    inbox.send(event(10, price=1.0), event(50, price=9.0), event(50, price=8.0))
    start_query().awaitTermination()
    expected = ("sel_1", "prod_1", 8.0, "Vélos", at(10), at(50), 4)
    assert_rows_equal(UpsertTable(spark, root, offers.OFFERS).read(), [expected])


def test_empty_batch_leaves_history_snapshot_and_view_unchanged(
    spark, inbox, root, caplog
):
    caplog.set_level("INFO", "marketgraph")
    live_graph = LiveGraph(spark, root)
    view = LiveView(live_graph.store, f"{root}/view", k=3)
    assert view.refresh() is None
    for batch in (FIVE_EVENTS[:1], [], FIVE_EVENTS[1:], []):
        inbox.send(*batch)
    live_graph.follow(
        inbox.events(), TRIGGER_AVAILABLE_NOW, view.refresh
    ).awaitTermination()
    assert sorted(os.listdir(f"{root}/history")) == ["batch_id=0", "batch_id=2"]
    assert caplog.messages[1:] == [
        "batch 0: 3 nodes, 2 edges",
        "batch 2: 6 nodes, 7 edges",
    ]
    snapshot = view.refresh()
    assert snapshot.batch_id == 2 and view.store.latest().number == 1
    assert_rows_equal(
        snapshot.graph.edges, [("sel_2", f"prod_{n}", "PROPOSE", 1) for n in (1, 2)]
    )


def test_app_rejects_existing_output_without_checkpoint(spark, inbox, root):
    app = MarketplaceApp(spark, root)
    app.graph.history.append(spark.range(1), batch_id=0)
    with pytest.raises(ValueError, match="no checkpoint"):
        app.start(inbox.lines())
    assert not spark.streams.active


def test_outranked_product_is_removed_from_top_k(spark, inbox, root):
    rankings = TrendingProducts(spark, root, k=1)
    inbox.send(
        event(5, product="early"),
        event(5, product="early"),
        event(15, product="rising"),
    )
    inbox.send(event(25, product="rising"), event(25, product="rising"))
    rankings.follow(inbox.events(), TRIGGER_AVAILABLE_NOW).awaitTermination()
    top_by_window = dict.fromkeys([-20, -10], ("early", 2))
    top_by_window |= {0: ("rising", 3), 10: ("rising", 3), 20: ("rising", 2)}
    assert_rows_equal(
        rankings.read(),
        [(at(s), at(s + 30), 1, *top) for s, top in top_by_window.items()],
    )


def test_very_late_event_reranks_only_affected_windows(spark, inbox, root, monkeypatch):
    rankings = TrendingProducts(spark, root)
    ranked_windows = []
    top_per_group = trending.top_per_group

    def spy_top_per_group(totals_df, *args):
        ranked_windows.append(
            sorted(row.start - at(0).timestamp() for row in totals_df.collect())
        )
        return top_per_group(totals_df, *args)

    monkeypatch.setattr(trending, "top_per_group", spy_top_per_group)
    inbox.send(*map(event, range(0, 7200, 10)))
    inbox.send(event(105), event(7205))
    rankings.follow(inbox.events(), TRIGGER_AVAILABLE_NOW).awaitTermination()
    assert ranked_windows[1] == [80, 90, 100, 7180, 7190, 7200]
    late_event_windows_df = (
        rankings.read().filter("nb_actions = 4").select("window_start")
    )
    assert_rows_equal(late_event_windows_df, [(at(80),), (at(90),), (at(100),)])


def test_late_event_merges_two_sessions(spark, inbox, root):
    table = UpsertTable(spark, root, sessions.SESSIONS)
    inbox.send(event(0), event(3600, action="ACHAT"), event(5400.001))
    inbox.send(event(1800))
    table.follow(
        inbox.events(), sessions.visits, TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    assert_rows_equal(
        table.read(),
        [
            ("usr_1", at(0), at(3600), 3, 1, 10.0),
            ("usr_1", at(5400.001), at(5400.001), 1, 0, None),
        ],
    )


def test_expired_days_are_evicted_from_stored_state(spark, inbox, root):
    recent_graph = RecentGraph(spark, root, days=2, grace=0)
    for day in (0, 1, 2, 0, 1):
        inbox.send(event(day * SECONDS_PER_DAY, seller=None))
    recent_graph.follow(inbox.events(), TRIGGER_AVAILABLE_NOW).awaitTermination()
    assert_rows_equal(
        recent_graph.edges(), [("usr_1", "prod_1", "AIME", 3, at(2 * SECONDS_PER_DAY))]
    )
    stored_df = (
        spark.read.parquet(f"{root}/parts/*/daily_edges").select("last_seen").distinct()
    )
    assert_rows_equal(stored_df, [(at(SECONDS_PER_DAY),), (at(2 * SECONDS_PER_DAY),)])


@pytest.mark.parametrize("grace, kept", [(0, [40]), (3600, [0, 20, 40])])
def test_cleanup_deletes_expired_days_across_restarts(spark, inbox, root, grace, kept):
    for day in (0, 20, 40):
        inbox.send(event(day * SECONDS_PER_DAY, seller=None))
        recent_graph = RecentGraph(spark, root, grace=grace, clean_up=True)
        recent_graph.follow(inbox.events(), TRIGGER_AVAILABLE_NOW).awaitTermination()
    stored_df = spark.read.parquet(f"{root}/parts/*/daily_edges").select("last_seen")
    assert_rows_equal(stored_df, [(at(day * SECONDS_PER_DAY),) for day in kept])


@pytest.mark.parametrize("listed_hours", [1, 100])
def test_events_are_deduplicated_across_restarts(
    spark, inbox, root, monkeypatch, listed_hours
):
    monkeypatch.setattr(pruning, "MAX_SLOTS", listed_hours)
    monkeypatch.setattr(versions, "PARTS_PER_FOLD", 2)
    for seconds in (
        [0, 0, 9 * SECONDS_PER_DAY],
        [9 * SECONDS_PER_DAY, 0, 1, None],
        [1],
        [None],
    ):
        inbox.send(*(event(second, seller=None) for second in seconds))
        deduped = repeats.DeduplicatedEvents(spark, root)
        deduped.follow(inbox.events(), TRIGGER_AVAILABLE_NOW).awaitTermination()
    assert_rows_equal(
        deduped.read().select("event_time"),
        [(at(0),), (at(1),), (at(9 * SECONDS_PER_DAY),)],
    )


def test_conversions_match_out_of_order_events_and_recover_from_crash(
    spark, inbox, root, crash
):
    def start_query():
        return Conversions(spark, root).follow(inbox.events(), TRIGGER_AVAILABLE_NOW)

    inbox.send(event(5000, action="ACHAT"))
    start_query().awaitTermination()
    inbox.send(
        *(event(second, action="VOUT") for second in (1399.5, 1400, 1400, 5000, 5000.5))
    )
    crash(start_query)
    inbox.send(event(5000, action="ACHAT"), event(8600.25, action="ACHAT"))
    start_query().awaitTermination()
    conversions_df = (
        Conversions(spark, root).read().select("intent_time", "delay_seconds")
    )
    assert_rows_equal(
        conversions_df, [(at(1400), 3600), (at(5000), 0), (at(5000.5), 3599)]
    )
