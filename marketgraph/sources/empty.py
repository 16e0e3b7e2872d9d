"""Empty DataFrames for readers to return before any data has been written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema)
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    # With range(0), the optimizer would drop the redundant limit and not infer an empty relation.
    return spark.range(1).select(*null_columns).limit(0)
