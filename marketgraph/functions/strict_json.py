"""Strict JSON parsing that accepts only a single complete object."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flawed",
}


def with_json_object(
    df: DataFrame, json_col: str, fields: Mapping[str, str], output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, or null unless it is one complete object.

    A field with a type mismatch becomes null without affecting the other fields.

    ``from_json`` alone ignores trailing content and returns the same nulls for ``{}`` as for
    truncated input. The input is therefore wrapped in an array, followed by a sentinel holding its
    hash: the parser finds the sentinel in second position only after exactly one value. Only the
    few records marked as corrupt are parsed again, to tell type mismatches from syntax errors.
    """
    fields_ddl = ", ".join(f"`{key}` {data_type}" for key, data_type in fields.items())
    envelope_schema = f"items array<struct<{fields_ddl}, _seal bigint>>, _flawed string"
    sentinel = F.xxhash64(json_col)
    wrapped_json = F.concat(
        F.lit('{"items":['),
        json_col,
        F.lit(',{"_seal":'),
        sentinel.cast("string"),
        F.lit("}]}"),
    )
    items = F.col(f"{output_col}.items")
    corrupt_record = F.col(f"{output_col}._flawed")
    syntax_error = F.from_json(
        json_col, "_seal string, _flawed string", _STRICT_JSON_OPTIONS
    )["_flawed"]
    is_complete = (
        (F.size(items) == 2)
        & (F.get(items, 1)["_seal"] == sentinel)
        & (corrupt_record.isNull() | syntax_error.isNull())
    )
    # The generator blocks predicate pushdown, so downstream filters cannot repeat the parse.
    parsed_df = df.withColumn(
        output_col,
        F.explode(
            F.array(F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS))
        ),
    )
    return parsed_df.withColumn(output_col, F.when(is_complete, F.get(items, 0)))
