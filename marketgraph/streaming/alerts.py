"""Stateless alerts for price outliers within a product category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketgraph.functions.checks import finite_price

ALERT_SCHEMA = (
    "line_id bigint, product_id string, product_cat string, price double, min_price double, "
    "max_price double, alert string"
)


def detect_price_alerts(events: DataFrame, price_ranges: DataFrame) -> DataFrame:
    """Return alerts for events priced outside their category's range, or with no range defined."""
    price = F.col("price")
    alert = (
        F.when(F.col("min_price").isNull(), "unknown_category")
        .when(price < F.col("min_price"), "too_low")
        .when(price > F.col("max_price"), "too_high")
    )
    return (
        events.filter(finite_price().isNotNull() & F.col("product_cat").isNotNull())
        .join(price_ranges, "product_cat", "left")
        .withColumn("alert", alert)
        .filter(F.col("alert").isNotNull())
        .select(*StructType.fromDDL(ALERT_SCHEMA).names)
    )
