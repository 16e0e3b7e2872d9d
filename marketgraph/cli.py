"""Command-line interface to run and maintain the application, view a graph, or run a single job."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from marketgraph import plans
from marketgraph.operators import layout, view
from marketgraph.session import session_builder
from marketgraph.sources.documents import read_document
from marketgraph.sources.folders import Location
from marketgraph.sources.lines import spool_lines, stream_lines
from marketgraph.sources.scratch import temporary_work
from marketgraph.sources.snapshots import GraphStore
from marketgraph.sources.tables import read_table, resolve_table_location
from marketgraph.sources.versions import VersionedTables
from marketgraph.streaming.app import MarketplaceApp, Queries
from marketgraph.streaming.live_graph import LiveGraph
from marketgraph.streaming.sinks import TRIGGER_AVAILABLE_NOW


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("marketgraph").setLevel(logging.INFO)
    with temporary_work():
        arguments.command(arguments)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the :mod:`marketgraph.plans` modules, keyed by name."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketgraph", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument(
        "root", help="folder for all outputs and checkpoints; reuse it to resume"
    )
    stream_parser.add_argument(
        "options", nargs="+", metavar="KEY=VALUE", help="such as path=/inbox"
    )
    stream_parser.add_argument(
        "--source", default="text", help="Spark source: text, socket or kafka"
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="stop when no line is waiting"
    )
    stream_parser.add_argument(
        "--console", action="store_true", help="also print changed window rows"
    )
    stream_parser.add_argument(
        "--top", type=int, default=view.MAX_VISIBLE_NODES, help="nodes to view, or 0"
    )
    stream_parser.add_argument(
        "--state-partitions", type=int, help="tasks that hold the open windows"
    )

    load_parser = add_command("load", _load)
    compact_parser = add_command("compact", _compact)
    rebuild_parser = add_command("rebuild", _rebuild)
    for command_parser in (load_parser, compact_parser, rebuild_parser):
        command_parser.add_argument("root", help="folder of the application's outputs")
    load_parser.add_argument(
        "tables", help="folder with the earlier events as event_history"
    )
    for command_parser in (stream_parser, load_parser, rebuild_parser):
        command_parser.add_argument(
            "--format", choices=("parquet", "json"), default="parquet"
        )
    add_command("leftovers", _leftovers).add_argument(
        "root", help="an application's root or a job's store"
    )

    view_parser = add_command("view", _view)
    view_parser.add_argument(
        "graph", help="folder of a published graph, or one .json graph document"
    )
    view_parser.add_argument(
        "--top", type=int, default=view.MAX_VISIBLE_NODES, help="nodes to keep"
    )
    view_parser.add_argument(
        "--output", help="new folder for the tables as JSON; default: print"
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=sorted(jobs()), metavar="job", help="see the command 'jobs'"
    )
    run_parser.add_argument("tables", help="folder of the input tables")
    run_parser.add_argument(
        "options", nargs="*", metavar="KEY=VALUE", help="further job parameters"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result as Parquet; default: print"
    )
    run_parser.add_argument(
        "--store", help="folder for what the job publishes; default: a temporary one"
    )

    add_command("jobs", _list_jobs)
    return parser


def _stream(arguments: argparse.Namespace) -> None:
    """Process a stream of JSON lines into window statistics, event history, a graph and its view."""
    if arguments.once and arguments.source == "socket":
        raise SystemExit("a socket has no end to catch up with; leave out --once")
    spark = session_builder().getOrCreate()
    options = dict(option.partition("=")[::2] for option in arguments.options)
    lines = stream_lines(spark, arguments.source, **options)
    queries = Queries()
    if arguments.source == "socket":
        spool_query, lines = spool_lines(
            lines, (Location(spark, arguments.root) / "spool").path
        )
        queries.append(spool_query)
    trigger = TRIGGER_AVAILABLE_NOW if arguments.once else None
    app = MarketplaceApp(
        spark,
        arguments.root,
        file_format=arguments.format,
        top=arguments.top,
        state_partitions=arguments.state_partitions,
    )
    queries += app.start(lines, trigger, console=arguments.console)
    queries.wait()


def _load(arguments: argparse.Namespace) -> None:
    """Backfill a stopped application's event history and rebuild its graph."""
    spark = session_builder().getOrCreate()
    LiveGraph(spark, arguments.root, file_format=arguments.format).load(
        read_table(spark, arguments.tables, "event_history"),
        resolve_table_location(spark, arguments.tables, "event_history").qualified(),
    )


def _compact(arguments: argparse.Namespace) -> None:
    """Compact an application's event history batches into a few files per day."""
    LiveGraph(session_builder().getOrCreate(), arguments.root).history.compact()


def _rebuild(arguments: argparse.Namespace) -> None:
    """Rebuild a stopped application's graph from its event history."""
    spark = session_builder().getOrCreate()
    LiveGraph(spark, arguments.root, file_format=arguments.format).rebuild()


def _leftovers(arguments: argparse.Namespace) -> None:
    """List stale folders that are safe to delete while no writer is active."""
    spark = session_builder().getOrCreate()
    for store in (
        MarketplaceApp(spark, arguments.root),
        VersionedTables(spark, arguments.root),
    ):
        for folder in store.reclaimable():
            print(folder.path)


def _view(arguments: argparse.Namespace) -> None:
    """Print or export the counter, node and edge tables used to visualise the latest graph."""
    spark = session_builder().getOrCreate()
    if arguments.graph.endswith(".json"):
        snapshot = read_document(spark, arguments.graph)
    else:
        snapshot = GraphStore(spark, arguments.graph).snapshot()
    if snapshot is None:
        print("No data yet.")
        return
    print(
        f"Graph as of batch {'unknown' if snapshot.batch_id is None else snapshot.batch_id}"
    )
    tables = {
        "counters": view.counters(snapshot.graph),
        "nodes": layout.build_node_view(snapshot.graph.nodes, arguments.top),
        "edges": layout.build_edge_view(snapshot.graph, arguments.top),
    }
    for name, df in tables.items():
        if arguments.output:
            df.write.json((Location(spark, arguments.output) / name).path)
        else:
            df.show(arguments.top, truncate=False)


def _run(arguments: argparse.Namespace) -> None:
    """Run a single job on a folder of input tables."""
    job = jobs()[arguments.job]
    parameters = inspect.signature(job).parameters
    options = {"store": arguments.store} if arguments.store else {}
    if options and "store" not in parameters:
        raise SystemExit(f"{arguments.job} takes no --store")
    for key, _, value in (option.partition("=") for option in arguments.options):
        if key not in parameters:
            raise SystemExit(f"{arguments.job} takes no {key}")
        accepts_str = issubclass(str, parameters[key].annotation)
        options[key] = value if accepts_str else json.loads(value)
    result = job(session_builder().getOrCreate(), arguments.tables, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the available jobs with a one-line description of each."""
    for name, job in sorted(jobs().items()):
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
