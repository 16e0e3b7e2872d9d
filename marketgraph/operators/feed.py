"""Feed health metrics: ingestion latency and gaps between arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgraph.functions.times import (
    DAY,
    ALLOWED_LATENESS_SECONDS,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    time_bucket_start,
)
from marketgraph.operators.ordering import (
    add_running_aggregates,
    running_max,
    running_sum,
    log_bucket,
)
from marketgraph.operators.skew import lookup_join
from marketgraph.sources.scratch import ScratchSpace


def health_by_minute(
    events: DataFrame, lateness_seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Compute line counts, exact delays and the longest gap per UTC minute of ``received_at``.

    Delay is the time from ``event_time`` to arrival, and a gap is the time since the previous
    arrival, both in seconds. Percentiles use the nearest-rank method. Lines are pre-aggregated by
    arrival and delay, and each minute is sorted in buckets, so a burst cannot overload one task.
    """
    scratch = ScratchSpace(events.sparkSession, "feed")
    delay = F.col("delay")
    arrival = F.col("arrival")
    line_count = F.col("lines")
    counts = scratch.save(
        events.groupBy(
            time_bucket_start("received_at", MINUTE).alias("minute"),
            F.unix_micros("received_at").alias("arrival"),
            micros_between("event_time", "received_at").alias("delay"),
        ).agg(F.count("*").alias("lines"))
    )

    def count_lines_if(condition: Column) -> Column:
        return F.sum(F.when(condition, line_count).otherwise(0))

    minute_stats = scratch.save(
        counts.groupBy("minute").agg(
            F.sum(line_count).alias("nb_lines"),
            count_lines_if(delay.isNull()).alias("nb_untimed"),
            count_lines_if(delay > lateness_seconds * MICROS_PER_SECOND).alias(
                "nb_delayed"
            ),
            (F.max(delay) / MICROS_PER_SECOND).alias("max_delay"),
            F.min(arrival).alias("first"),
            F.max(arrival).alias("last"),
        )
    )

    def delay_percentile(percent: int) -> Column:
        rank_reached = 100 * F.col("so_far") >= percent * (
            F.col("nb_lines") - F.col("nb_untimed")
        )
        return F.min(F.when(rank_reached, delay)) / MICROS_PER_SECOND

    delays = (
        counts.dropna().groupBy("minute", delay).agg(F.sum(line_count).alias("lines"))
    )
    running_aggs = {"so_far": running_sum(line_count)}
    ranked = add_running_aggregates(
        delays, ["minute"], ["delay"], log_bucket(delay), running_aggs
    )
    percentiles = (
        lookup_join(ranked, minute_stats, ["minute"])
        .groupBy("minute")
        .agg(
            delay_percentile(50).alias("median_delay"),
            delay_percentile(99).alias("p99_delay"),
        )
    )

    def add_previous_time(
        df: DataFrame, keys: list[str], time_col: str, bucket_seconds: int
    ) -> DataFrame:
        bucket = F.floor(F.col(time_col) / (bucket_seconds * MICROS_PER_SECOND))
        aggs = {"previous": running_max(time_col)}
        return add_running_aggregates(
            df, keys, [time_col], bucket, aggs, inclusive=False
        )

    gaps = (
        add_previous_time(
            counts.select("minute", arrival).distinct(), ["minute"], "arrival", 1
        )
        .groupBy("minute")
        .agg(F.max(arrival - F.col("previous")).alias("within"))
    )
    max_gap = (
        F.greatest("within", F.col("first") - F.col("previous")) / MICROS_PER_SECOND
    )
    return (
        add_previous_time(minute_stats, [], "last", DAY)
        .join(gaps, "minute")
        .join(percentiles, "minute", "left")
        .select(
            F.timestamp_seconds("minute").alias("minute_start"),
            *(
                "nb_lines",
                "nb_untimed",
                "nb_delayed",
                "median_delay",
                "p99_delay",
                "max_delay",
            ),
            max_gap.alias("longest_silence"),
        )
    )
