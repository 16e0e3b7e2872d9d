"""End-to-end CLI tests covering history export, streaming and the graph view."""

import json
import shutil

import pytest

from marketgraph import cli
from marketgraph.cli import main
from marketgraph.operators.graph import build_graph
from marketgraph.plans import graph
from marketgraph.sources.snapshots import GraphStore
from marketgraph.streaming.app import MarketplaceApp, Queries
from tests.conftest import TIME_ZONE
from tests.support import (
    FIVE_EVENTS,
    StreamInputDirectory,
    assert_matches_sql,
    assert_rows_equal,
    event,
    history,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def restore_time_zone(configure):
    configure({"spark.sql.session.timeZone": TIME_ZONE})


def test_streaming_exported_history_reproduces_graph(spark, awkward, tmp_path, capsys):
    lines_dir, root, view_dir = (
        str(tmp_path / name) for name in ("lines", "live", "view")
    )
    main(["view", f"{root}/graph"])
    assert "No data yet" in capsys.readouterr().out
    main(["run", "export_event_lines", awkward, "--store", lines_dir])
    main(["stream", root, f"path={lines_dir}", "--once", "--console"])
    main(["view", f"{root}/graph", "--top", "10", "--output", view_dir])
    nodes, edges = GraphStore(spark, f"{root}/graph").snapshot().graph
    assert_matches_sql(nodes, awkward, graph.REBUILD_GRAPH_SNAPSHOT_SQL)
    assert_matches_sql(edges, awkward, graph.WEIGHTED_EDGES_SQL)
    assert spark.read.json(f"{view_dir}/nodes").count() == 10
    assert spark.read.json(f"{view_dir}/counters").first().nb_edges == edges.count()


def test_console_sink_prints_updated_windows_without_truncation(spark, tmp_path):
    StreamInputDirectory(spark, tmp_path / "inbox").send(event(5), event(6, price=2.5))
    console = spark._jvm.scala.Console
    buffer = spark._jvm.java.io.ByteArrayOutputStream()
    redirect = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$").setOutDirect
    original_stdout = console.out()
    redirect(spark._jvm.java.io.PrintStream(buffer, True))
    try:
        main(
            [
                "stream",
                f"{tmp_path}/live",
                f"path={tmp_path}/inbox",
                "--once",
                "--console",
            ]
        )
    finally:
        redirect(original_stdout)
    output_lines = buffer.toString().splitlines()
    rows = [[cell.strip() for cell in row.split("|")[1:-1]] for row in output_lines]
    assert ["2024-01-01 00:00:00", "2024-01-01 00:00:30", "AIME", "2", "12.5"] in rows
    assert sum("AIME" in row for row in rows) == 3


def test_stream_compact_rebuild_and_report_on_same_root(spark, tmp_path, capsys):
    input_dir = StreamInputDirectory(spark, tmp_path / "inbox")
    root = str(tmp_path / "live")
    stream_args = [
        "stream",
        root,
        f"path={tmp_path}/inbox",
        "--once",
        "--format",
        "json",
        "--top",
        "3",
    ]
    input_dir.send(*FIVE_EVENTS[:3])
    main(stream_args)
    (counters_file,) = tmp_path.glob("live/view/parts/*/counters/*.json")
    assert json.loads(counters_file.read_text())["nb_edges"] == 3
    main(["compact", root])
    main(["rebuild", root])
    main(["leftovers", root])
    assert capsys.readouterr().out == ""
    reclaimable_dirs = MarketplaceApp(spark, root, grace=0).reclaimable()
    assert sorted(directory.name[:5] for directory in reclaimable_dirs) == [
        "batch",
        "json-",
    ]
    for directory in reclaimable_dirs:
        shutil.rmtree(directory.path)
    input_dir.send(*FIVE_EVENTS[3:])
    main(stream_args)

    app = MarketplaceApp(spark, root)
    expected_graph = build_graph(history(spark, FIVE_EVENTS))
    for actual, expected in zip(app.graph.store.snapshot().graph, expected_graph):
        assert_rows_equal(actual, collect_sorted_rows(expected))
    assert_rows_equal(
        app.view.drawing().selectExpr(
            "kind", "coalesce(node_id, src || dst, string(nb_edges))"
        ),
        [("marker", node_id) for node_id in ("prod_1", "prod_2", "sel_2")]
        + [("segment", "sel_2prod_1"), ("segment", "sel_2prod_2"), ("counters", "7")],
    )
    reports = ("compact_history", "nb_rows", 5), ("dashboard_counters", "nb_nodes", 6)
    for job, column, total in reports:
        main(["run", job, root, "--output", f"{tmp_path}/{job}"])
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/{job}").select(column), [(total,)]
        )


def test_run_forwards_job_parameters_and_rejects_unknown_ones(spark, awkward, tmp_path):
    main(
        [
            "run",
            "erase_inactive_users",
            awkward,
            "days=9999999",
            "--output",
            f"{tmp_path}/kept",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/kept").filter("lost_degree > 0").isEmpty()
    with pytest.raises(SystemExit, match="takes no days"):
        main(["run", "weighted_edges", awkward, "days=1"])


def test_socket_source_is_read_through_spool(spark, tmp_path, monkeypatch):
    def drain_and_stop(queries):
        for query in queries:
            query.processAllAvailable()
        queries.stop()

    # Replace the socket with a file source so the test does not open a port.
    fake_socket = StreamInputDirectory(spark, tmp_path / "connection")
    root = tmp_path / "live"
    fake_socket.send(event(5))
    monkeypatch.setattr(
        cli, "stream_lines", lambda *args, **options: fake_socket.lines()
    )
    monkeypatch.setattr(Queries, "wait", drain_and_stop)
    main(["stream", str(root), "host=feed.example", "port=1", "--source", "socket"])
    assert list(root.glob("spool/lines/*/*.txt"))
    assert_rows_equal(MarketplaceApp(spark, str(root)).summary(), [(1, 3, 3, 3, 2, 2)])


def test_view_accepts_single_json_file(tmp_path, capsys):
    graph_file = tmp_path / "graph.json"
    graph_file.write_text('{"nodes": [{"id": "usr_1", "type": "user", "count": 3}]}')
    main(["view", str(graph_file)])
    output = capsys.readouterr().out
    assert "as of batch unknown" in output and "usr_1<br>Interactions: 3" in output


def test_output_is_readable_after_scratch_cleanup(spark, awkward, tmp_path):
    main(["run", "merge_graph_edges", awkward, "--output", str(tmp_path / "result")])
    result = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(result, awkward, graph.MERGE_GRAPH_EDGES_SQL)


def test_non_publishing_job_rejects_store_option(awkward, tmp_path):
    with pytest.raises(SystemExit, match="takes no --store"):
        main(["run", "weighted_edges", awkward, "--store", str(tmp_path)])


def test_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    assert (
        "top_connected_nodes         Find the 80 most connected"
        in capsys.readouterr().out
    )
