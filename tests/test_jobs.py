"""Test jobs against their reference SQL and on empty input tables."""

import inspect

import pytest

from marketgraph.cli import jobs
from marketgraph.sources.tables import read_table, get_table_path
from tests.support import assert_matches_sql, assert_no_slow_operator, get_physical_plan

JOBS = jobs()
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}
EMPTY_INPUT_ROW_COUNTS = {
    "dashboard_counters": 1,
    "marketplace_stream_app": 1,
    "forecast_hourly_actions": 504,
}


@pytest.mark.parametrize("tables", ["small", "awkward"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(spark, request, written_plans, name, tables):
    input_dir = request.getfixturevalue(tables)
    result = JOBS[name](spark, input_dir)
    assert_no_slow_operator(get_physical_plan(result))
    assert assert_matches_sql(result, input_dir, SQL_STATEMENTS[name]) > 0


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty, name):
    result = JOBS[name](spark, empty)
    assert_no_slow_operator(get_physical_plan(result))
    rows = result.collect()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert all(value is not None for row in rows for value in row)


@pytest.mark.parametrize(
    "name", ["stream_price_alerts", "stream_history_ingest", "merge_graph_degrees"]
)
def test_rerun_on_same_store_is_idempotent(spark, awkward, tmp_path, name):
    JOBS[name](spark, awkward, store=str(tmp_path))
    assert_matches_sql(
        JOBS[name](spark, awkward, store=str(tmp_path)), awkward, SQL_STATEMENTS[name]
    )


def test_job_reads_multi_file_table(spark, awkward, tmp_path):
    lines = read_table(spark, awkward, "event_lines")
    name = "stream_window_stats"
    lines.repartition(5).write.parquet(get_table_path(str(tmp_path), "event_lines"))
    assert_matches_sql(
        JOBS[name](spark, tmp_path.as_uri()), awkward, SQL_STATEMENTS[name]
    )
