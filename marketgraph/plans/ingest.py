"""Jobs that ingest and validate events and maintain the event history."""

from pyspark.sql import DataFrame, SparkSession

from marketgraph.functions.times import HOUR
from marketgraph.operators import audit, erasure, feed
from marketgraph.operators.events import check_lines, encode_events, parse_events
from marketgraph.plans import sql
from marketgraph.sources.folders import Location
from marketgraph.sources.history import compact_by_day
from marketgraph.sources.lines import read_lines, write_lines
from marketgraph.sources.quarantine import publish_validated_lines
from marketgraph.sources.scratch import allocate_scratch_dir
from marketgraph.sources.snapshots import NODES, GraphStore
from marketgraph.sources.tables import read_table


def parse_event_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each raw line into a typed event without failing on malformed input."""
    return parse_events(read_table(spark, tables, "event_lines"), "line_id")


PARSE_EVENT_LINES_SQL = (
    f"WITH {sql.PARSED_LINES} SELECT line_id, {sql.EVENT_COLUMNS} FROM events"
)


def validate_event_lines(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Publish valid events and quarantine invalid lines; return the quarantine table."""
    validated_df = check_lines(read_table(spark, tables, "event_lines"))
    return publish_validated_lines(
        validated_df, store or allocate_scratch_dir(spark, "validated").path
    ).quarantine


VALIDATE_EVENT_LINES_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT line_id, CASE
    WHEN body IS NULL THEN 'not_object'
    WHEN event_time IS NULL THEN 'bad_time'
    WHEN '' IN (coalesce(user_id, ''), coalesce(product_id, ''), coalesce(seller_id, ''))
        THEN 'missing_id'
    WHEN NOT (user_id ^@ 'usr_' AND product_id ^@ 'prod_' AND seller_id ^@ 'sel_')
        THEN 'bad_prefix'
    WHEN coalesce(action_type, '') NOT IN ('AIME', 'VOUT', 'ACHAT') THEN 'bad_action'
    WHEN coalesce(finite_price, 0) <= 0 THEN 'bad_price' END AS reason, line_text
FROM events WHERE reason IS NOT NULL
"""


def export_event_lines(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Export the history as replayable JSON lines; return the written lines and parsed fields."""
    output_path = store or allocate_scratch_dir(spark, "lines").path
    write_lines(encode_events(read_table(spark, tables, "event_history")), output_path)
    return parse_events(read_lines(spark, output_path), "line_text").drop("event_time")


def compact_history(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    grace_seconds: float = HOUR,
) -> DataFrame:
    """Compact the history into daily partitions of a few files each; return daily volumes.

    Earlier versions written by this process are deleted once superseded for ``grace_seconds``.
    """
    history = read_table(spark, tables, "event_history")
    root = store or allocate_scratch_dir(spark, "daily").path
    return audit.daily_volumes(
        compact_by_day(history, root, grace=grace_seconds, clean_up=True)
    )


COMPACT_HISTORY_SQL = f"""
WITH {sql.HISTORY}
SELECT event_time::DATE AS event_date, count(*) AS nb_rows, count(DISTINCT batch_id) AS nb_batches,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       sum(finite_price) AS total_price
FROM events GROUP BY ALL
"""


def history_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count duplicate, incomplete and invalid history records per day."""
    return audit.daily_quality(
        read_table(spark, tables, "event_history"),
        read_table(spark, tables, "category_ranges"),
    )


HISTORY_QUALITY_REPORT_SQL = f"""
WITH {sql.HISTORY}
SELECT event_time::DATE AS event_date, count(*) AS nb_rows,
       count(*) - count(DISTINCT ({sql.EVENT_COLUMNS})) AS nb_repeats,
       count(*) FILTER ('' IN (coalesce(user_id, ''), coalesce(product_id, ''),
                               coalesce(seller_id, ''))) AS nb_missing_id,
       count(*) - count(*) FILTER (action_type IN ('AIME', 'VOUT', 'ACHAT')) AS nb_bad_action,
       count(*) - count(*) FILTER (product_cat IN (SELECT product_cat FROM category_ranges))
           AS nb_bad_category,
       count(*) - count(*) FILTER (finite_price > 0) AS nb_bad_price
FROM events GROUP BY event_date
"""


def feed_health_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report line count, ingestion latency and the longest gap between arrivals per minute."""
    lines = read_table(spark, tables, "event_lines")
    return feed.health_by_minute(parse_events(lines, "received_at"))


FEED_HEALTH_REPORT_SQL = f"""
WITH {sql.PARSED_LINES}, silences AS (
    SELECT received_at,
           epoch_us(received_at) - lag(epoch_us(received_at)) OVER (ORDER BY received_at) AS silence
    FROM (SELECT DISTINCT received_at FROM events)
), delays AS (
    SELECT date_trunc('minute', received_at) AS minute_start, silence,
           (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay,
           count(delay) OVER (PARTITION BY minute_start ORDER BY delay) AS so_far,
           count(delay) OVER (PARTITION BY minute_start) AS timed
    FROM events JOIN silences USING (received_at)
)
SELECT minute_start, count(*) AS nb_lines, count(*) - count(delay) AS nb_untimed,
       count(*) FILTER (delay > 10) AS nb_delayed,
       min(delay) FILTER (2 * so_far >= timed) AS median_delay,
       min(delay) FILTER (100 * so_far >= 99 * timed) AS p99_delay, max(delay) AS max_delay,
       max(silence) / 1e6 AS longest_silence
FROM delays GROUP BY minute_start
"""


def erase_inactive_users(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    inactive_days: int = erasure.INACTIVE_DAYS,
) -> DataFrame:
    """Publish the history and graph with inactive users erased; return the impact per node."""
    root = Location(spark, store) if store else allocate_scratch_dir(spark, "erased")
    original_df = read_table(spark, tables, "event_history")
    redacted_df = compact_by_day(
        erasure.erase_inactive(original_df, inactive_days), (root / "events").path
    )
    graph_store = GraphStore(spark, (root / "graph").path)
    graph_store.rebuild(redacted_df)
    return erasure.erasure_report(original_df, redacted_df, graph_store.read(NODES))


ERASE_INACTIVE_USERS_SQL = f"""
WITH inactive AS (
    SELECT user_id FROM event_history WHERE user_id IS NOT NULL GROUP BY user_id
    HAVING max(epoch_us(event_time))
           < (SELECT max(epoch_us(event_time)) FROM event_history) - 14 * 86400000000
), original AS (
    WITH {sql.HISTORY}, {sql.GRAPH} SELECT node_id, node_type, total_degree AS was FROM central
), events AS (
    SELECT * REPLACE (if(user_id IN (FROM inactive), NULL, user_id) AS user_id,
                      if(user_id IN (FROM inactive), NULL, user_city) AS user_city)
    FROM event_history
), {sql.GRAPH}
SELECT node_id, node_type, total_degree, was - total_degree AS lost_degree, count(*) AS nb_events,
       count(user_city) AS nb_with_city
FROM central JOIN original USING (node_id, node_type) JOIN sightings USING (node_id, node_type)
GROUP BY node_id, node_type, total_degree, was
"""
