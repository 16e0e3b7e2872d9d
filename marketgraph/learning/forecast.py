"""Forecast hourly activity from daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.functions.checks import is_action
from marketgraph.functions.times import DAY, HOUR, floor_to_multiple, time_bucket_start
from marketgraph.schemas import ACTIONS
from marketgraph.sources.scratch import ScratchSpace

WEEK = 7 * DAY
# Hourly counts are clipped at the median plus this many median absolute deviations.
SPIKE_CLIP_THRESHOLD = 5
# Pseudo-count of average days per weekday, so a few noisy weeks are not mistaken for seasonality.
WEEKDAY_PRIOR = 2


def forecast_actions(
    events_df: DataFrame, cutoff: datetime, hours: int = WEEK // HOUR
) -> DataFrame:
    """Return actual and forecast hourly counts per action, from an hour-aligned ``cutoff`` onwards.

    The forecast is the baseline count for that hour of the day, with spikes clipped, multiplied by
    a weekday factor. The events are scanned once; all later steps use hourly aggregates.
    """
    start = int(cutoff.timestamp())
    counts_df = ScratchSpace(events_df.sparkSession, "forecast").save(
        events_df.filter(is_action(*ACTIONS) & F.col("event_time").isNotNull())
        .groupBy(time_bucket_start("event_time", HOUR).alias("hour"), "action_type")
        .agg(F.count("*").alias("nb_actions"))
    )
    day_start = floor_to_multiple(F.col("hour"), DAY)
    history_hours_df = (
        counts_df.select(
            F.explode(F.sequence(day_start, day_start + DAY - 1, F.lit(HOUR))).alias(
                "hour"
            )
        )
        .filter(F.col("hour") < start)
        .distinct()
    )
    history_df = _with_baseline_count(_fill_hourly_counts(history_hours_df, counts_df))
    daily_profile_df = history_df.groupBy("action_type", "time_of_day").agg(
        F.max("usual").alias("usual")
    )
    nb_days = F.count_distinct(day_start)
    ratio = F.coalesce(F.try_divide(F.sum("clipped"), F.sum("usual")), F.lit(1.0))
    weekday_factors_df = history_df.groupBy("weekday").agg(
        ((nb_days * ratio + WEEKDAY_PRIOR) / (nb_days + WEEKDAY_PRIOR)).alias("factor")
    )
    forecast_hours_df = events_df.sparkSession.range(
        start, start + hours * HOUR, HOUR, 1
    ).toDF("hour")
    return (
        _fill_hourly_counts(forecast_hours_df, counts_df)
        .join(daily_profile_df, ["action_type", "time_of_day"], "left")
        .join(weekday_factors_df, "weekday", "left")
        .select(
            F.timestamp_seconds("hour").alias("hour_start"),
            "action_type",
            "nb_actions",
            (F.zeroifnull("usual") * F.coalesce("factor", F.lit(1.0))).alias(
                "forecast"
            ),
        )
    )


def _fill_hourly_counts(hours_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return zero-filled counts for every hour and action, with the time of day and weekday."""
    return (
        hours_df.withColumn("action_type", F.explode(F.lit(list(ACTIONS))))
        .join(counts_df, ["hour", "action_type"], "left")
        .fillna(0, ["nb_actions"])
        .withColumn("time_of_day", F.pmod("hour", F.lit(DAY)))
        .withColumn("weekday", floor_to_multiple(F.pmod("hour", F.lit(WEEK)), DAY))
    )


def _with_baseline_count(history_df: DataFrame) -> DataFrame:
    time_of_day_window = Window.partitionBy("action_type", "time_of_day")

    def window_median(value: Column) -> Column:
        return F.median(value).over(time_of_day_window)

    count = F.col("nb_actions")
    median_count = F.col("middle")
    return (
        history_df.withColumn("middle", window_median(count))
        .withColumn(
            "spread", F.greatest(window_median(F.abs(count - median_count)), F.lit(1.0))
        )
        .withColumn(
            "clipped",
            F.least(count, median_count + SPIKE_CLIP_THRESHOLD * F.col("spread")),
        )
        .withColumn("usual", F.avg("clipped").over(time_of_day_window))
    )
