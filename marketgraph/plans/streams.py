"""Jobs that run a streaming query over all available data in a table and return its output.

Some read the table in place as a single micro-batch. The others replay it in batches in arrival
order, resuming from the checkpoint for each batch as a scheduled job would.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.operators import audit
from marketgraph.operators.events import parse_events
from marketgraph.operators.view import MAX_VISIBLE_NODES
from marketgraph.plans import sql
from marketgraph.sources.replay import replay_by_half_hour, replay
from marketgraph.sources.scratch import ScratchSpace, allocate_scratch_dir
from marketgraph.sources.snapshots import EDGES, NODES
from marketgraph.sources.tables import read_table, stream_table, resolve_table_location
from marketgraph.streaming import alerts, offers, sessions
from marketgraph.streaming.app import MarketplaceApp
from marketgraph.streaming.conversions import Conversions
from marketgraph.streaming.live_graph import HistoryWriter, LiveGraph
from marketgraph.streaming.live_view import LiveView
from marketgraph.streaming.recent_graph import RecentGraph
from marketgraph.streaming.repeats import DeduplicatedEvents
from marketgraph.streaming.sinks import TRIGGER_AVAILABLE_NOW, AppendTable, UpsertTable
from marketgraph.streaming.trending import TrendingProducts
from marketgraph.streaming.window_stats import (
    AUDIENCE_MEASURES,
    LiveWindowStats,
    WindowChangelog,
)


def marketplace_stream_app(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Run the full application on the event lines; return window, history and graph counts."""
    root = store or allocate_scratch_dir(spark, "marketplace").path
    app = MarketplaceApp(spark, root, state_partitions=state_partitions)
    app.start(stream_table(spark, tables, "event_lines"), TRIGGER_AVAILABLE_NOW).wait()
    return app.summary()


MARKETPLACE_STREAM_APP_SQL = f"""
WITH {sql.PARSED_LINES}, {sql.WINDOWED}, {sql.GRAPH}
SELECT (SELECT count(*) FROM events) AS history_rows,
       (SELECT count(DISTINCT (window_start, action_type)) FROM windowed) AS window_rows,
       (SELECT count(*) FROM windowed) AS window_actions,
       (SELECT count(*) FROM nodes) AS nb_nodes, (SELECT count(*) FROM edges) AS nb_edges,
       (SELECT count(*) FROM occurrences) AS total_weight
"""


def stream_window_stats(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate event counts and price totals per action type over sliding 30-second windows."""
    root = store or allocate_scratch_dir(spark, "stats").path
    stats = LiveWindowStats(spark, root, state_partitions=state_partitions)
    events = parse_events(stream_table(spark, tables, "event_lines"))
    stats.follow(events, TRIGGER_AVAILABLE_NOW).awaitTermination()
    return stats.read()


STREAM_WINDOW_STATS_SQL = f"""
WITH {sql.PARSED_LINES}, {sql.WINDOWED}
SELECT window_start, window_end, action_type, count(*) AS nb_actions,
       sum(finite_price) AS total_price
FROM windowed GROUP BY ALL
"""


def stream_window_stats_late(
    spark: SparkSession, tables: str, state_partitions: int | None = None
) -> DataFrame:
    """Update window stats per 30-minute arrival batch, dropping late events for closed windows."""
    stats = LiveWindowStats(
        spark,
        allocate_scratch_dir(spark, "stats").path,
        state_partitions=state_partitions,
    )
    for lines in replay_by_half_hour(spark, tables):
        stats.follow(parse_events(lines), TRIGGER_AVAILABLE_NOW).awaitTermination()
    return stats.read()


_DELIVERIES_CTE = """
deliveries AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, received_at) AS delivery,
           (row_number() OVER (ORDER BY delivery))::INT AS delivery_no,
           max(max(event_time)) OVER earlier - INTERVAL 10 SECOND AS closed_until
    FROM events GROUP BY delivery
    WINDOW earlier AS (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

_ON_TIME_EVENTS_CTE = f"""
{sql.PARSED_LINES}, {sql.WINDOWED}, {_DELIVERIES_CTE}, counted AS (
    FROM windowed JOIN deliveries ON delivery = time_bucket(INTERVAL 30 MINUTE, received_at)
    WHERE closed_until IS NULL OR window_end > closed_until
)"""

STREAM_WINDOW_STATS_LATE_SQL = f"""
WITH {_ON_TIME_EVENTS_CTE}
SELECT window_start, window_end, action_type, count(*) AS nb_actions,
       sum(finite_price) AS total_price
FROM counted GROUP BY ALL
"""


def stream_window_changes(
    spark: SparkSession, tables: str, state_partitions: int | None = None
) -> DataFrame:
    """Write a changelog of running totals for windows updated by each 30-minute arrival batch."""
    changelog = WindowChangelog(
        spark,
        allocate_scratch_dir(spark, "changes").path,
        state_partitions=state_partitions,
    )
    for delivery_no, lines in enumerate(replay_by_half_hour(spark, tables), 1):
        changelog.follow(
            parse_events(lines), TRIGGER_AVAILABLE_NOW, delivery_no
        ).awaitTermination()
    return changelog.read()


STREAM_WINDOW_CHANGES_SQL = f"""
WITH {_ON_TIME_EVENTS_CTE}
SELECT delivery_no, window_start, window_end, action_type,
       (sum(count(*)) OVER so_far)::BIGINT AS nb_actions,
       sum(sum(finite_price)) OVER so_far AS total_price
FROM counted GROUP BY delivery_no, window_start, window_end, action_type
WINDOW so_far AS (PARTITION BY window_start, action_type ORDER BY delivery_no)
"""


def stream_window_audience(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain approximate distinct user and product counts per action type and window."""
    root = store or allocate_scratch_dir(spark, "audience").path
    audience_stats = LiveWindowStats(
        spark, root, AUDIENCE_MEASURES, state_partitions=state_partitions
    )
    events = parse_events(stream_table(spark, tables, "event_lines"))
    audience_stats.follow(events, TRIGGER_AVAILABLE_NOW).awaitTermination()
    return audience_stats.read()


EXACT_WINDOW_AUDIENCE_SQL = f"""
WITH {sql.PARSED_LINES}, {sql.WINDOWED}
SELECT window_start, window_end, action_type, count(*) AS nb_actions,
       count(DISTINCT user_id) AS nb_users, count(DISTINCT product_id) AS nb_products
FROM windowed GROUP BY ALL
"""


def stream_history_ingest(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Ingest each line as a typed event exactly once; return the stored history."""
    writer = HistoryWriter(spark, store or allocate_scratch_dir(spark, "ingest").path)
    events = parse_events(stream_table(spark, tables, "event_lines"))
    writer.follow(events, TRIGGER_AVAILABLE_NOW).awaitTermination()
    return writer.history.read().drop("batch_id")


STREAM_HISTORY_INGEST_SQL = (
    f"WITH {sql.PARSED_LINES} SELECT {sql.EVENT_COLUMNS} FROM events"
)


def stream_graph_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Publish a graph snapshot after each micro-batch; return the latest snapshot's nodes."""
    live_graph = LiveGraph(spark, allocate_scratch_dir(spark, "live-graph").path)
    for lines in replay(spark, tables, "event_lines"):
        live_graph.follow(parse_events(lines), TRIGGER_AVAILABLE_NOW).awaitTermination()
    return live_graph.store.read(NODES)


STREAM_GRAPH_SNAPSHOT_SQL = (
    f"WITH {sql.PARSED_LINES}, {sql.GRAPH} SELECT * FROM central"
)


def stream_live_top_subgraph(spark: SparkSession, tables: str) -> DataFrame:
    """Keep the links among the 80 most connected nodes current as lines arrive."""
    root = allocate_scratch_dir(spark, "live-view")
    live_graph = LiveGraph(spark, root.path)
    view = LiveView(live_graph.store, (root / "view").path)
    view.refresh()
    for lines in replay(spark, tables, "event_lines"):
        live_graph.follow(
            parse_events(lines), TRIGGER_AVAILABLE_NOW, view.refresh
        ).awaitTermination()
    return view.store.read(EDGES)


STREAM_LIVE_TOP_SUBGRAPH_SQL = f"""
WITH {sql.PARSED_LINES}, {sql.GRAPH}, {sql.TOP_EDGES} SELECT * FROM top_edges
"""


def stream_dashboard_view(spark: SparkSession, tables: str) -> DataFrame:
    """Run the application end to end; return a dashboard snapshot per 30-minute arrival batch."""
    root = allocate_scratch_dir(spark, "dashboard").path
    scratch = ScratchSpace(spark, "drawings")
    app = MarketplaceApp(spark, root, file_format="json", top=MAX_VISIBLE_NODES)

    def save_view_snapshot(delivery_no: int) -> DataFrame:
        return scratch.save(
            app.view.drawing().select(F.lit(delivery_no).alias("delivery_no"), "*")
        )

    app.view.refresh()
    snapshots = [save_view_snapshot(0)]
    for lines in replay_by_half_hour(spark, tables):
        app.start(lines, TRIGGER_AVAILABLE_NOW).wait()
        snapshots.append(save_view_snapshot(len(snapshots)))
    return scratch.union(snapshots)


def rebuild_live_store(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill, then stream with a mid-run compaction and rebuild; reconcile graph and history."""
    root = allocate_scratch_dir(spark, "live-store").path
    source = resolve_table_location(spark, tables, "event_history").qualified()
    LiveGraph(spark, root).load(read_table(spark, tables, "event_history"), source)
    for batch_index, lines in enumerate(
        replay(spark, tables, "event_lines", at_least=2)
    ):
        live_graph = LiveGraph(spark, root)
        live_graph.follow(parse_events(lines), TRIGGER_AVAILABLE_NOW).awaitTermination()
        if batch_index == 0:
            live_graph.history.compact()
            live_graph.rebuild()
    live_graph = LiveGraph(spark, root)
    # Scan the snapshot's parts unmerged: reconciliation aggregates them, avoiding a second shuffle.
    published_edges = live_graph.store.scan(EDGES, live_graph.store.latest())
    return audit.reconcile_edge_weights(published_edges, live_graph.history.read())


REBUILD_LIVE_STORE_SQL = f"""
WITH streamed AS (WITH {sql.PARSED_LINES}, {sql.GRAPH} FROM edges),
     earlier AS (WITH {sql.HISTORY}, {sql.GRAPH} FROM edges)
SELECT src, dst, edge_type, sum(e.weight)::BIGINT AS weight, sum(e.weight)::BIGINT AS history_weight
FROM (FROM streamed UNION ALL FROM earlier) e GROUP BY src, dst, edge_type
"""


def stream_trending_products(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Maintain the top five products by event count in each sliding window."""
    trending = TrendingProducts(
        spark, store or allocate_scratch_dir(spark, "trending").path
    )
    events = parse_events(stream_table(spark, tables, "event_lines"))
    trending.follow(events, TRIGGER_AVAILABLE_NOW).awaitTermination()
    return trending.read()


STREAM_TRENDING_PRODUCTS_SQL = f"""
WITH {sql.PARSED_LINES}, {sql.WINDOWED}
SELECT window_start, window_end, (row_number() OVER ranking)::INT AS product_rank, product_id,
       count(*) AS nb_actions
FROM windowed WHERE product_id IS NOT NULL GROUP BY window_start, window_end, product_id
WINDOW ranking AS (PARTITION BY window_start ORDER BY count(*) DESC, product_id)
QUALIFY product_rank <= 5
"""


def stream_price_alerts(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Emit an alert when an event's price is outside its category's range or no range exists."""
    sink = AppendTable(
        spark, store or allocate_scratch_dir(spark, "alerts").path, alerts.ALERT_SCHEMA
    )
    events = parse_events(stream_table(spark, tables, "event_lines"), "line_id")
    alerts_df = alerts.detect_price_alerts(
        events, read_table(spark, tables, "category_ranges")
    )
    sink.follow(alerts_df, TRIGGER_AVAILABLE_NOW).awaitTermination()
    return sink.read()


STREAM_PRICE_ALERTS_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT line_id, product_id, product_cat, price, min_price, max_price,
       CASE WHEN min_price IS NULL THEN 'unknown_category' WHEN price < min_price THEN 'too_low'
            WHEN price > max_price THEN 'too_high' END AS alert
FROM events LEFT JOIN category_ranges USING (product_cat)
WHERE isfinite(price) AND product_cat IS NOT NULL AND alert IS NOT NULL
"""


def stream_dedupe_events(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the event stream, including duplicates that arrive after a restart."""
    deduplicated = DeduplicatedEvents(
        spark, allocate_scratch_dir(spark, "distinct-events").path
    )
    for events in replay(spark, tables, "event_history", at_least=2):
        deduplicated.follow(events, TRIGGER_AVAILABLE_NOW).awaitTermination()
    return deduplicated.read()


STREAM_DEDUPE_EVENTS_SQL = f"""
WITH {sql.HISTORY} SELECT DISTINCT {sql.EVENT_COLUMNS} FROM events WHERE event_time IS NOT NULL
"""


def stream_user_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize each user's events, merging sessions that a late event connects."""
    sink = UpsertTable(
        spark, allocate_scratch_dir(spark, "visits").path, sessions.SESSIONS
    )
    for events in replay(spark, tables, "event_history", *sessions.INPUT_COLUMNS):
        sink.follow(events, sessions.visits, TRIGGER_AVAILABLE_NOW).awaitTermination()
    return sink.read()


STREAM_USER_SESSIONS_SQL = f"""
WITH {sql.HISTORY}, paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM paused
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS last_event_time,
       count(*) AS nb_actions, count(*) FILTER (action_type = 'ACHAT') AS nb_purchases,
       sum(finite_price) FILTER (action_type = 'ACHAT') AS spent
FROM numbered GROUP BY user_id, visit
"""


def stream_intent_to_purchase(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Join the intent and purchase streams to find conversions within one hour of the intent."""
    conversions = Conversions(
        spark, store or allocate_scratch_dir(spark, "conversions").path
    )
    conversions.follow(
        stream_table(spark, tables, "event_history"), TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return conversions.read()


STREAM_INTENT_TO_PURCHASE_SQL = f"""
WITH {sql.HISTORY}
SELECT DISTINCT user_id, product_id, i.event_time AS intent_time, p.event_time AS purchase_time,
       (epoch_us(p.event_time) - epoch_us(i.event_time)) // 1000000 AS delay_seconds
FROM events i JOIN events p USING (user_id, product_id)
WHERE i.action_type = 'VOUT' AND p.action_type = 'ACHAT'
  AND p.event_time BETWEEN i.event_time AND i.event_time + INTERVAL 1 HOUR
"""


def stream_offer_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert each offer's latest price and category, handling out-of-order events."""
    sink = UpsertTable(spark, allocate_scratch_dir(spark, "offers").path, offers.OFFERS)
    for events in replay(spark, tables, "event_history", *offers.INPUT_COLUMNS):
        sink.follow(
            events, offers.offers_seen, TRIGGER_AVAILABLE_NOW
        ).awaitTermination()
    return sink.read()


STREAM_OFFER_UPSERT_SQL = f"""
WITH {sql.HISTORY}
SELECT seller_id, product_id, price, product_cat, min(event_time) OVER offer AS first_seen,
       event_time AS last_seen, count(*) OVER offer AS nb_events
FROM events
WHERE seller_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
  AND finite_price > 0
WINDOW offer AS (PARTITION BY seller_id, product_id)
QUALIFY row_number() OVER (offer ORDER BY event_time DESC, price, product_cat NULLS LAST) = 1
"""


def stream_recent_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain the graph over a rolling seven-day window, expiring older interactions."""
    recent_graph = RecentGraph(
        spark, allocate_scratch_dir(spark, "recent-graph").path, clean_up=True
    )
    for events in replay(spark, tables, "event_history", *RecentGraph.INPUT_COLUMNS):
        recent_graph.follow(events, TRIGGER_AVAILABLE_NOW).awaitTermination()
    return recent_graph.edges()


STREAM_RECENT_GRAPH_SQL = f"""
WITH {sql.HISTORY}, {sql.GRAPH}
SELECT src, dst, edge_type, count(*) AS weight, max(event_time) AS last_seen FROM occurrences
WHERE event_time::DATE >= (SELECT max(event_time)::DATE - 6 FROM events) GROUP BY ALL
"""
