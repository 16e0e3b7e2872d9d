"""Helpers that build small tables and compare results."""

import json
import math
import os
import re
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketgraph.operators.events import parse_events
from marketgraph.schemas import HISTORY_SCHEMA, TABLE_SCHEMAS
from marketgraph.sources.lines import stream_lines

START = datetime(2024, 1, 1, tzinfo=UTC)
SLOW_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InArrow",
    "InPandas",
)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2024-01-01 00:00 UTC."""
    return START + timedelta(seconds=seconds)


def event(
    seconds=0, user="usr_1", product="prod_1", seller="sel_1", action="AIME", **more
) -> dict:
    """Build an event history row, using defaults for unspecified fields."""
    event_time = None if seconds is None else at(seconds)
    return {
        "timestamp_text": event_time and event_time.isoformat().replace("+00:00", "Z"),
        "user_id": user,
        "user_city": "Lyon",
        "product_id": product,
        "product_cat": "Vélos",
        "seller_id": seller,
        "action_type": action,
        "price": 10.0,
        "event_time": event_time,
        "batch_id": 0,
        **more,
    }


FIVE_EVENTS = [
    event(5, "usr_1", "prod_1", "sel_1", "AIME", price=10.0),
    event(9, "usr_1", "prod_1", "sel_1", "AIME", price=20.0),
    event(10, "usr_1", "prod_1", "sel_1", "ACHAT", price=30.0),
    event(15, "usr_2", "prod_1", "sel_2", "VOUT", price=40.0),
    event(30, "usr_2", "prod_2", "sel_2", "AIME", price=50.0),
]


def to_json_line(row: dict) -> str:
    """Convert a history row back to its raw JSON input line."""
    fields = {key: row[key] for key in row if key not in ("event_time", "batch_id")}
    return json.dumps({"timestamp": fields.pop("timestamp_text"), **fields})


class StreamInputDirectory:
    """A streaming source directory that tests populate with one text file per micro-batch."""

    def __init__(self, spark, input_dir):
        self._spark = spark
        self._folder = input_dir
        self._sent = 0
        input_dir.mkdir()

    def send(self, *events):
        self._sent += 1
        file = self._folder / f"{self._sent}.jsonl"
        file.write_text("".join(f"{to_json_line(row)}\n" for row in events))
        os.utime(file, (self._sent, self._sent))

    def lines(self):
        return stream_lines(self._spark, path=str(self._folder), maxFilesPerTrigger="1")

    def events(self):
        return parse_events(self.lines())


def table(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries and a DDL schema."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable) -> str:
    """Write every input table to ``data_dir`` as Parquet. Unspecified tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        parquet.write_table(
            _to_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _to_arrow_table(rows: Iterable, schema: str) -> pyarrow.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pyarrow.Table.from_pylist(records, arrow_schema)


def history(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a history DataFrame from :func:`event` rows."""
    return table(spark, rows, HISTORY_SCHEMA)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_metrics_before_shuffle(plan: str) -> None:
    """Assert that no sum or count metric is collected upstream of a shuffle.

    Those tasks are rerun when an executor is lost, which would double-count rows.
    """
    upstream_plan = plan.partition("Exchange")[2]
    assert not re.search(r"CollectMetrics.*\b(sum|count)\(", upstream_plan), plan


def assert_no_slow_operator(plan: str) -> None:
    """Assert that the plan has no cross joins, nested loop joins or Python UDFs."""
    assert [name for name in SLOW_OPERATORS if name in plan] == []


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps converted to UTC."""

    def to_utc(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return sort_rows(tuple(map(to_utc, row)) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    """Sort by non-float columns first, so that floating-point error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return column names and sorted rows."""

    def localize_to_utc(value):
        return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value

    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, sort_rows(
            tuple(map(localize_to_utc, row)) for row in result.fetchall()
        )


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order.

    Floats are compared with a tolerance because summation order can vary.
    """

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return repr(left) == repr(right) or math.isclose(left, right, rel_tol=1e-9)
        return left == right

    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> int:
    """Assert that ``df`` matches the DuckDB query's columns and rows, and return the row count."""
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns, (df.columns, columns)
    assert_rows_equal(df, expected)
    return len(expected)
