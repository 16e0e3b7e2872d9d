"""Sliding-window statistics over stored events.

Events are pre-aggregated into panes: time buckets that never cross a window boundary. Only the
panes are then exploded into their overlapping windows, so the cost per event does not depend on how
many windows contain it. Events with a null timestamp are excluded.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.functions.checks import finite_price
from marketgraph.functions.times import (
    DAY,
    HOUR,
    ALLOWED_LATENESS_SECONDS,
    LIVE_WINDOWS,
    SlidingWindow,
    floor_to_multiple,
    time_bucket_start,
)
from marketgraph.operators.ordering import add_running_aggregates, running_max
from marketgraph.operators.skew import lookup_join

BATCHES_PER_BLOCK = 4096


def window_stats(events: DataFrame, windows: SlidingWindow = LIVE_WINDOWS) -> DataFrame:
    """Count events and sum their finite prices, per window and action."""
    return _merge_panes_into_windows(_aggregate_panes(events, windows.pane), windows)


def compute_multi_scale_stats(
    events: DataFrame, scales: Sequence[SlidingWindow]
) -> DataFrame:
    """Compute :func:`window_stats` for several window settings in one pass over the events.

    All settings are rolled up from the same fine-grained panes, whose shuffle Spark reuses.
    """
    fine_panes = _aggregate_panes(events, math.gcd(*(scale.pane for scale in scales)))

    def aggregate_at_scale(scale: SlidingWindow) -> DataFrame:
        coarse_panes = fine_panes.groupBy(
            floor_to_multiple(F.col("pane"), scale.pane).alias("pane"), "action_type"
        )
        return _merge_panes_into_windows(
            coarse_panes.agg(*_pane_sum_exprs()), scale
        ).select(
            F.lit(scale.size).alias("window_seconds"),
            F.lit(scale.slide).alias("slide_seconds"),
            "*",
        )

    return reduce(DataFrame.union, map(aggregate_at_scale, scales))


def detect_spikes(
    events: DataFrame,
    windows: SlidingWindow = LIVE_WINDOWS,
    min_actions: int = 5,
    factor: int = 5,
) -> DataFrame:
    """Find windows where an action's rate exceeds ``factor`` times its rate in the preceding hour.

    Rows are partitioned by action and day, with the preceding hour replicated into each partition,
    so that the most frequent action does not end up in a single task.
    """
    pane, start = F.col("pane"), F.col("start")
    window_starts = windows.starts(pane)
    timeline = (
        _aggregate_panes(events, math.gcd(windows.pane, HOUR))
        .withColumn("start", F.explode(F.array_union(window_starts, F.array(pane))))
        .groupBy("start", "action_type")
        .agg(
            F.sum(F.when(start == pane, F.col("nb_actions"))).alias("in_pane"),
            F.sum(F.when(start % windows.slide == 0, F.col("nb_actions"))).alias(
                "nb_actions"
            ),
        )
    )
    days = F.array_distinct(
        F.array(floor_to_multiple(start, DAY), floor_to_multiple(start + HOUR, DAY))
    )
    day_window = Window.partitionBy("action_type", "day").orderBy("start")

    def running_total(offset: int) -> Column:
        frame = day_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum("in_pane").over(frame), F.lit(0))

    current = F.col("nb_actions")
    baseline = F.col("previous_hour_actions")
    return (
        timeline.withColumn("day", F.explode(days))
        .withColumn(
            "previous_hour_actions", running_total(-1) - running_total(-HOUR - 1)
        )
        .filter(start >= F.col("day"))
        .filter(
            (current >= min_actions)
            & (current * HOUR > baseline * (factor * windows.size))
        )
        .select(*windows.bounds(start), "action_type", current, baseline)
    )


def summarize_dropped_late_events(
    history: DataFrame,
    windows: SlidingWindow = LIVE_WINDOWS,
    lateness: int = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Return the count and total price of dropped late events per affected window and action.

    A window is closed for a batch once it ends at or before the watermark: the latest event time
    of earlier batches minus ``lateness`` seconds. An event can be dropped from some of its windows
    and still count in the others.
    """
    batch_max_times = history.groupBy("batch_id").agg(
        F.max(F.unix_seconds("event_time")).alias("newest")
    )
    prior_max_times = add_running_aggregates(
        batch_max_times,
        keys=[],
        order=["batch_id"],
        block=floor_to_multiple(F.col("batch_id"), BATCHES_PER_BLOCK),
        columns={"seen_before": running_max("newest")},
        inclusive=False,
    ).drop("newest")
    is_closed = F.col("start") + windows.size <= F.col("seen_before") - lateness
    return (
        lookup_join(
            _aggregate_panes(history, windows.pane, "batch_id"),
            prior_max_times,
            ["batch_id"],
        )
        .withColumn("start", F.explode(windows.starts(F.col("pane"))))
        .groupBy("start", "action_type")
        .agg(
            F.sum("nb_actions").alias("nb_actions"),
            F.sum(F.when(is_closed, F.col("nb_actions"))).alias("nb_dropped"),
            F.sum(F.when(is_closed, F.col("total_price"))).alias("dropped_price"),
        )
        .filter(F.col("nb_dropped") > 0)
        .select(
            *windows.bounds(F.col("start")),
            "action_type",
            "nb_actions",
            "nb_dropped",
            "dropped_price",
        )
    )


def action_totals() -> list[Column]:
    """Return the ``nb_actions`` and ``total_price`` aggregate expressions for events."""
    return [
        F.count("*").alias("nb_actions"),
        F.sum(finite_price()).alias("total_price"),
    ]


def _aggregate_panes(events: DataFrame, pane_seconds: int, *keys: str) -> DataFrame:
    return (
        events.filter(F.col("event_time").isNotNull())
        .groupBy(
            time_bucket_start("event_time", pane_seconds).alias("pane"),
            "action_type",
            *keys,
        )
        .agg(*action_totals())
    )


def _merge_panes_into_windows(panes: DataFrame, windows: SlidingWindow) -> DataFrame:
    return (
        panes.withColumn("start", F.explode(windows.starts(F.col("pane"))))
        .groupBy("start", "action_type")
        .agg(*_pane_sum_exprs())
        .select(
            *windows.bounds(F.col("start")), "action_type", "nb_actions", "total_price"
        )
    )


def _pane_sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("nb_actions", "total_price")]
