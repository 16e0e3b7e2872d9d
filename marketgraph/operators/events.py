"""Convert between JSON lines and typed events, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgraph.functions import checks
from marketgraph.functions.strict_json import with_json_object
from marketgraph.functions.times import parse_iso_timestamp
from marketgraph.schemas import WIRE_FIELDS

# Wire-format timestamps are UTC with second precision.
_WIRE_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "timeZone": "UTC",
}
_PASSTHROUGH_FIELDS = [key for key in WIRE_FIELDS if key != "timestamp"]


def parse_events(lines: DataFrame, *keep: str) -> DataFrame:
    """Parse ``line_text`` into one event per line, with the ``keep`` columns first.

    Never fails or drops rows: a line that is not one complete JSON object produces null event
    columns, and an unparseable timestamp produces a null ``event_time``.
    """
    return _parse_json_lines(lines).select(*keep, *_event_columns())


def check_lines(lines: DataFrame) -> DataFrame:
    """Add the event columns and ``reason``: the first failed validation rule, or null if valid."""
    events = _parse_json_lines(lines).select("*", *_event_columns())
    reason = (
        F.when(F.col("event").isNull(), "not_object")
        .when(F.col("event_time").isNull(), "bad_time")
        .when(checks.has_missing_id(), "missing_id")
        .when(checks.has_invalid_id_prefix(), "bad_prefix")
        .when(checks.has_unknown_action(), "bad_action")
        .when(~checks.has_valid_price(), "bad_price")
    )
    return events.withColumn("reason", reason).drop("event")


def encode_events(events: DataFrame) -> DataFrame:
    """Encode each event as one ``line_text`` in the wire format. Null fields are omitted."""
    wire = events.withColumns(
        {"timestamp": F.col("event_time"), "price": checks.finite_price()}
    )
    return wire.select(
        F.to_json(F.struct(*WIRE_FIELDS), _WIRE_TIMESTAMP_OPTIONS).alias("line_text")
    )


def _parse_json_lines(lines: DataFrame) -> DataFrame:
    return with_json_object(lines, "line_text", WIRE_FIELDS, "event")


def _event_columns() -> list[Column]:
    raw_timestamp = F.col("event.timestamp")
    return [
        raw_timestamp.alias("timestamp_text"),
        *(F.col(f"event.{key}") for key in _PASSTHROUGH_FIELDS),
        parse_iso_timestamp(raw_timestamp).alias("event_time"),
    ]
