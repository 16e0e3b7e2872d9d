"""Publish accepted events and quarantined lines together."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.schemas import EVENT_SCHEMA
from marketgraph.sources.versions import Table, publish_table

_VALIDATED_LINES = Table(
    "lines",
    f"line_id bigint, {EVENT_SCHEMA}, reason string, line_text string, status string",
    partition_by=("status",),
)


class ValidatedLines(NamedTuple):
    """Typed events and rejected lines with their ``reason``. Each line is in exactly one output."""

    accepted: DataFrame
    quarantine: DataFrame


def publish_validated_lines(validated_df: DataFrame, root: str) -> ValidatedLines:
    """Write validated lines to the ``status=accepted`` and ``status=quarantine`` partitions.

    A single write populates both, so each line is parsed once. Only rejected lines keep their
    raw text.
    """
    is_rejected = F.col("reason").isNotNull()
    routed_df = validated_df.withColumns(
        {
            "status": F.when(is_rejected, "quarantine").otherwise("accepted"),
            "line_text": F.when(is_rejected, F.col("line_text")),
        }
    )
    stored_df = publish_table(routed_df, root, _VALIDATED_LINES)
    return ValidatedLines(
        stored_df.filter(F.col("status") == "accepted").drop(
            "status", "reason", "line_text"
        ),
        stored_df.filter(F.col("status") == "quarantine").select(
            "line_id", "reason", "line_text"
        ),
    )
