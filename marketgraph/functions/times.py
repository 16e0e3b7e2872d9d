"""Timestamp, UTC date and sliding window helpers, all independent of the session time zone."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_BASIC_FORMAT_PATTERN = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)"
_MINUTE_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECOND_PATTERN = rf"{_MINUTE_PATTERN}:\d\d(?:\.\d+)?"
_OFFSET_PATTERN = rf"{_SECOND_PATTERN}(?:Z|[+-]\d\d(?::?\d\d)?)\z"
# Applied in order, these rules normalise the other formats to one with seconds and an offset.
_NORMALISATION_RULES = (
    (rf"{_BASIC_FORMAT_PATTERN}(\d\d)", "$1-$2-$3T$4:$5:$6"),
    (_BASIC_FORMAT_PATTERN, "$1-$2-$3T$4:$5"),
    (",", "."),
    (rf"{_MINUTE_PATTERN}(?=[Z+-]|\z)", "$0:00"),
    (rf"{_SECOND_PATTERN}\z", "$0Z"),
)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid input returns null.

    Also supports the basic format (no dashes or colons) and a decimal comma. A plain cast would
    accept "2025" or "12:30", and would interpret timestamps without an offset as local time.
    """
    # Reference each step once: duplicating the chain makes the generated code too large to compile.
    normalised = text
    for pattern, replacement in _NORMALISATION_RULES:
        normalised = F.regexp_replace(normalised, pattern, replacement)
    normalised_match = F.get(
        F.regexp_extract_all(normalised, F.lit(_OFFSET_PATTERN), 0), 0
    )
    return (
        F.when(text.rlike(_OFFSET_PATTERN), text)
        .otherwise(normalised_match)
        .try_cast("timestamp")
    )


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def time_bucket_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the start, in epoch seconds, of the time bucket containing the timestamp."""
    return floor_to_multiple(F.unix_seconds(timestamp), bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date((time_bucket_start(timestamp, DAY) / DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the duration from ``start`` to ``end`` in whole seconds, rounded down."""
    return F.unix_seconds(F.timestamp_micros(micros_between(start, end)))


@dataclass(frozen=True)
class SlidingWindow:
    """Windows of ``size`` seconds that start every ``slide`` seconds from the epoch.

    The start is inclusive and the end is exclusive. Equal size and slide give tumbling windows.
    """

    size: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size:
            raise ValueError(f"slide must be above 0 and at most the size, got {self}")

    @property
    def pane(self) -> int:
        """The pane size in seconds: the largest bucket that never spans a window boundary."""
        return math.gcd(self.size, self.slide)

    def starts(self, epoch_second: Column) -> Column:
        """Return an array of the starts, in epoch seconds, of all windows containing the second."""
        return F.sequence(
            floor_to_multiple(epoch_second, self.slide),
            epoch_second - self.size + 1,
            F.lit(-self.slide),
        )

    def bounds(self, start: Column) -> list[Column]:
        """Return the ``window_start`` and ``window_end`` columns for a start in epoch seconds."""
        return [
            F.timestamp_seconds(start).alias("window_start"),
            F.timestamp_seconds(start + self.size).alias("window_end"),
        ]

    def window(self, time_col: str) -> Column:
        """Return Spark's native window key, which lets a watermark evict streaming state."""
        return F.window(time_col, f"{self.size} seconds", f"{self.slide} seconds")


# Window definition and allowed event lateness for the live statistics.
LIVE_WINDOWS = SlidingWindow(size=30, slide=10)
ALLOWED_LATENESS_SECONDS = 10
