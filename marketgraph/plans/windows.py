"""Jobs that compute window statistics over the stored history."""

from pyspark.sql import DataFrame, SparkSession

from marketgraph.functions.times import DAY, HOUR, MINUTE, SlidingWindow
from marketgraph.operators import windows
from marketgraph.plans import sql
from marketgraph.sources.tables import read_table

COARSE_SCALES = (
    SlidingWindow(MINUTE, MINUTE),
    SlidingWindow(3 * HOUR, HOUR),
    SlidingWindow(DAY, 10 * MINUTE),
)


def window_stats_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute the 30-second window statistics over the full history, including late events."""
    return windows.window_stats(read_table(spark, tables, "event_history"))


WINDOW_STATS_BACKFILL_SQL = f"""
WITH {sql.HISTORY}, {sql.WINDOWED}
SELECT window_start, window_end, action_type, count(*) AS nb_actions,
       sum(finite_price) AS total_price
FROM windowed GROUP BY ALL
"""


def window_stats_multi_scale(spark: SparkSession, tables: str) -> DataFrame:
    """Compute statistics over 1-minute tumbling windows and 3-hour and 1-day sliding windows."""
    return windows.compute_multi_scale_stats(
        read_table(spark, tables, "event_history"), COARSE_SCALES
    )


WINDOW_STATS_MULTI_SCALE_SQL = f"""
WITH {sql.HISTORY}, scaled AS (
    SELECT action_type, finite_price, event_time, unnest([60, 10800, 86400]) AS window_seconds,
           unnest([60, 3600, 600]) AS slide_seconds
    FROM events WHERE event_time IS NOT NULL
), windowed AS (
    SELECT *, time_bucket(to_seconds(slide_seconds), event_time)
              - to_seconds(unnest(range(0, window_seconds, slide_seconds))) AS window_start
    FROM scaled
)
SELECT window_seconds, slide_seconds, window_start,
       window_start + to_seconds(window_seconds) AS window_end, action_type,
       count(*) AS nb_actions, sum(finite_price) AS total_price
FROM windowed GROUP BY ALL
"""


def late_event_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find the windows whose streaming statistics omit late events dropped by the watermark."""
    return windows.summarize_dropped_late_events(
        read_table(spark, tables, "event_history")
    )


LATE_EVENT_AUDIT_SQL = f"""
WITH {sql.HISTORY}, {sql.WINDOWED}, limits AS (
    SELECT batch_id, max(max(event_time)) OVER earlier - INTERVAL 10 SECOND AS closed_until
    FROM events GROUP BY batch_id
    WINDOW earlier AS (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT window_start, window_end, action_type, count(*) AS nb_actions,
       count(*) FILTER (window_end <= closed_until) AS nb_dropped,
       sum(finite_price) FILTER (window_end <= closed_until) AS dropped_price
FROM windowed JOIN limits USING (batch_id) GROUP BY ALL HAVING nb_dropped > 0
"""


def window_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Flag the 30-second windows where an action's rate far exceeds that of the previous hour."""
    return windows.detect_spikes(read_table(spark, tables, "event_history"))


WINDOW_SPIKES_SQL = f"""
WITH {sql.HISTORY}, {sql.WINDOWED}, busy AS (
    SELECT window_start, window_end, action_type, count(*) AS nb_actions
    FROM windowed GROUP BY ALL HAVING nb_actions >= 5
), compared AS (
    SELECT *, (SELECT count(*) FROM events e
               WHERE e.action_type IS NOT DISTINCT FROM busy.action_type
                 AND event_time >= window_start - INTERVAL 1 HOUR
                 AND event_time < window_start) AS previous_hour_actions
    FROM busy
)
SELECT * FROM compared WHERE 24 * nb_actions > previous_hour_actions
"""
