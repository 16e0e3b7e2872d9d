"""Erase the personal data of long-inactive users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.functions.times import DAY, MICROS_PER_SECOND
from marketgraph.operators.graph import degree_centrality, raw_vertices
from marketgraph.operators.skew import lookup_join
from marketgraph.schemas import NODE_KEY
from marketgraph.sources.scratch import ScratchSpace

INACTIVE_DAYS = 14


def erase_inactive(history: DataFrame, days: int = INACTIVE_DAYS) -> DataFrame:
    """Null out ``user_id`` and ``user_city`` for users inactive for more than ``days`` days.

    All rows are kept. Inactivity is measured against the latest event in the history, not today, so
    the operation is idempotent. Users with no timestamped events are not considered inactive.
    """
    last_seen = F.max(F.unix_micros("event_time")).alias("last_seen")
    users, metrics = ScratchSpace(history.sparkSession, "erasure").save_measuring(
        history.groupBy("user_id").agg(last_seen), end=F.max("last_seen")
    )
    cutoff = (metrics["end"] or 0) - days * DAY * MICROS_PER_SECOND
    inactive = users.dropna().filter(F.col("last_seen") < cutoff)
    is_retained = F.col("last_seen").isNull()
    return (
        lookup_join(history, inactive, ["user_id"], "left")
        .withColumns(
            {
                name: F.when(is_retained, F.col(name))
                for name in ("user_id", "user_city")
            }
        )
        .drop("last_seen")
    )


def erasure_report(before: DataFrame, after: DataFrame, nodes: DataFrame) -> DataFrame:
    """Report each node's decrease in degree and remaining event counts after erasure."""
    old_degrees = degree_centrality(before).select(
        *NODE_KEY, F.col("total_degree").alias("old_degree")
    )
    events = raw_vertices(after, "user_city").groupBy(*NODE_KEY)
    counts = events.agg(
        F.count("*").alias("nb_events"), F.count("user_city").alias("nb_with_city")
    )
    lost_degree = (F.col("old_degree") - F.col("total_degree")).alias("lost_degree")
    joined = nodes.join(old_degrees, list(NODE_KEY)).join(counts, list(NODE_KEY))
    return joined.select(
        *NODE_KEY, "total_degree", lost_degree, "nb_events", "nb_with_city"
    )
