"""Sessionization: split each user's events into sessions at inactivity gaps over 30 minutes.

Each micro-batch produces session fragments that can be merged with the stored ones in any order.
A late event can therefore merge two sessions however late it is, which a watermark would prevent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.functions.checks import is_action, revenue
from marketgraph.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    time_bucket_start,
)
from marketgraph.schemas import PURCHASE
from marketgraph.sources.versions import Table

SESSION_GAP = 30 * MINUTE
INPUT_COLUMNS = ("user_id", "action_type", "price", "event_time")


def build_session_fragments(events: DataFrame) -> DataFrame:
    """Pre-aggregate events per user and 30-minute bucket, which never spans two sessions.

    This leaves at most 48 rows per user per day for :func:`join_fragments` to sort.
    """
    return (
        events.dropna(subset=["user_id", "event_time"])
        .groupBy("user_id", time_bucket_start("event_time", SESSION_GAP).alias("slot"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("last_event_time"),
            F.count("*").alias("nb_actions"),
            F.count_if(is_action(PURCHASE)).alias("nb_purchases"),
            F.sum(revenue()).alias("spent"),
        )
        .drop("slot")
    )


def join_fragments(fragments: DataFrame) -> DataFrame:
    """Merge each user's session fragments that overlap or are at most ``SESSION_GAP`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    previous_end = F.max("last_event_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn("pause", micros_between(previous_end, "session_start"))
        .withColumn(
            "visit",
            F.count_if(F.col("pause") > SESSION_GAP * MICROS_PER_SECOND).over(
                user_window
            ),
        )
        .groupBy("user_id", "visit")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_event_time").alias("last_event_time"),
            *(
                F.sum(name).alias(name)
                for name in ("nb_actions", "nb_purchases", "spent")
            ),
        )
        .drop("visit")
    )


def visits(events: DataFrame) -> DataFrame:
    """Sessionize a single table or micro-batch of events."""
    return join_fragments(build_session_fragments(events))


SESSIONS = Table(
    "visits",
    "user_id string, session_start timestamp, last_event_time timestamp, nb_actions bigint, "
    "nb_purchases bigint, spent double",
    join_fragments,
)
