"""Common table expressions (CTEs) shared by the ``*_SQL`` statements, in DuckDB's dialect.

They favour readability over performance. Timestamps are normalized to timezone-naive UTC.
"""

HISTORY = """
events AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time),
           CASE WHEN isfinite(price) THEN price END AS finite_price
    FROM event_history
)"""

PARSED_LINES = r"""
objects AS (
    SELECT line_id, line_text, make_timestamp(epoch_us(received_at)) AS received_at,
           CASE WHEN json_valid(line_text) THEN
               CASE WHEN json_type(line_text) = 'OBJECT' THEN line_text END END AS body
    FROM event_lines
), fields AS (
    SELECT *, body ->> 'timestamp' AS timestamp_text, body ->> 'user_id' AS user_id,
           body ->> 'user_city' AS user_city, body ->> 'product_id' AS product_id,
           body ->> 'product_cat' AS product_cat, body ->> 'seller_id' AS seller_id,
           body ->> 'action_type' AS action_type,
           CASE WHEN json_type(body, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(body ->> 'price' AS DOUBLE) END AS price
    FROM objects
), extended AS (
    SELECT *, replace(regexp_replace(timestamp_text, '^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)',
                                     '\1-\2-\3T\4:\5:\6'), ',', '.') AS stamp
    FROM fields
), events AS (
    SELECT *, CASE WHEN isfinite(price) THEN price END AS finite_price,
           make_timestamp(epoch_us(TRY_CAST(CASE
               WHEN stamp SIMILAR TO '\d{4}-\d\d-\d\dT[\d:.]+' THEN stamp || 'Z'
               WHEN stamp SIMILAR TO '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)'
               THEN stamp END AS TIMESTAMPTZ))) AS event_time
    FROM extended
)"""

EVENT_COLUMNS = """
timestamp_text, user_id, user_city, product_id, product_cat, seller_id, action_type, price,
event_time"""

# Requires the ``events`` CTE.
WINDOWED = """
windowed AS (
    SELECT *, window_start + INTERVAL 30 SECOND AS window_end
    FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, event_time)
                    - to_seconds(unnest([0, 10, 20])) AS window_start
          FROM events WHERE event_time IS NOT NULL)
)"""

# Requires the ``events`` CTE.
GRAPH = """
occurrences AS (
    SELECT * FROM (
        SELECT user_id AS src, product_id AS dst, action_type AS edge_type, * FROM events
        UNION ALL SELECT seller_id, product_id, 'PROPOSE', * FROM events)
    WHERE src IS NOT NULL AND dst IS NOT NULL
), sightings AS (
    SELECT * FROM (
        SELECT user_id AS node_id, 'user' AS node_type, * FROM events
        UNION ALL SELECT seller_id, 'seller', * FROM events
        UNION ALL SELECT product_id, 'product', * FROM events)
    WHERE node_id IS NOT NULL
), edges AS (
    SELECT src, dst, edge_type, count(*) AS weight FROM occurrences GROUP BY ALL
), nodes AS (
    SELECT node_id, node_type,
           (SELECT count(*) FROM edges WHERE dst = node_id) AS in_degree,
           (SELECT count(*) FROM edges WHERE src = node_id) AS out_degree
    FROM (SELECT DISTINCT node_id, node_type FROM sightings)
), central AS (
    SELECT *, in_degree + out_degree AS total_degree FROM nodes
)"""

# Requires the ``GRAPH`` CTEs.
TOP_EDGES = """
visible AS (
    SELECT node_id FROM central ORDER BY total_degree DESC, node_id, node_type LIMIT 80
), top_edges AS (
    SELECT * FROM edges
    WHERE src IN (SELECT node_id FROM visible) AND dst IN (SELECT node_id FROM visible)
)"""

INTERESTS = """
interests AS (
    SELECT DISTINCT src AS user_id, dst AS product_id FROM graph_edges
    WHERE edge_type IN ('AIME', 'VOUT', 'ACHAT') AND src IS NOT NULL AND dst IS NOT NULL
)"""

OFFERS = """
offers AS (
    SELECT src AS seller_id, dst AS product_id, weight FROM graph_edges
    WHERE edge_type = 'PROPOSE' AND src IS NOT NULL AND dst IS NOT NULL
)"""

# Requires the ``events`` CTE.
USER_ACTIONS = """
acted AS (
    SELECT * FROM events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
)"""
