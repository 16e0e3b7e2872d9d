"""Column expressions for rendering nodes: marker size and hover label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker sizes in pixels, and the separator between ID and degree in a hover label.
MIN_MARKER_SIZE = 8
MAX_MARKER_SIZE = 30
PIXELS_PER_EDGE = 2
LABEL_SEPARATOR = "<br>Interactions: "


def marker_size(degree: Column) -> Column:
    """Scale the marker size by degree, clamped to the size limits. A null degree defaults to 1."""
    pixels = F.coalesce(degree, F.lit(1)).cast("double") * PIXELS_PER_EDGE
    return F.least(
        F.greatest(pixels, F.lit(MIN_MARKER_SIZE)), F.lit(MAX_MARKER_SIZE)
    ).cast("int")


def hover_label(node_id: Column, degree: Column) -> Column:
    """Format the node ID and degree as a hover label. A null degree is shown as 0."""
    return F.concat(
        node_id, F.lit(LABEL_SEPARATOR), F.coalesce(degree, F.lit(0)).cast("string")
    )
