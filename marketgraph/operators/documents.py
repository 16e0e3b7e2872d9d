"""Parse the viewer's graph snapshots: single JSON documents that may be partially written."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgraph.functions.strict_json import with_json_object
from marketgraph.operators.graph import Graph, has_both_endpoints
from marketgraph.operators.ordering import add_row_numbers, top_per_group
from marketgraph.operators.skew import lookup_join
from marketgraph.operators.view import MAX_VISIBLE_NODES
from marketgraph.schemas import (
    EDGE_KEY,
    PUBLISHED_EDGE_NAMES,
    PUBLISHED_NODE_NAMES,
    ROLES,
)
from marketgraph.sources.scratch import ScratchSpace

# Top-level schema of a graph document.
DOCUMENT_FIELDS = {
    "batch_id": "bigint",
    "nodes": "array<struct<id string, type string, inDegree long, outDegree long, count long>>",
    "edges": "array<struct<source string, target string, type string, weight long>>",
}


def summarise_documents(documents: DataFrame, k: int = MAX_VISIBLE_NODES) -> DataFrame:
    """Compute the viewer's total and visible node and edge counts for each ``doc_text``.

    Each document is already one row, so no shuffle is needed. For malformed documents,
    ``has_data`` is false and the counts are null.
    """
    has_data = F.col("document").isNotNull()
    nodes = F.col("document.nodes")
    edges = F.col("document.edges")
    visible = F.col("visible")

    def count_entries(entries: Column) -> Column:
        return F.when(has_data, F.coalesce(F.array_size(entries), F.lit(0))).cast(
            "long"
        )

    def filter_by_role(role: str) -> Column:
        return F.filter(nodes, lambda node: node["type"] == role)

    def sort_key(node: Column, position: Column) -> Column:
        degree_desc = F.bitwise_not(F.coalesce(node["count"], F.lit(0)))
        return F.struct(
            degree_desc.alias("key"), position.alias("at"), node["id"].alias("id")
        )

    def is_visible(edge: Column) -> Column:
        return F.array_contains(visible, edge["source"]) & F.array_contains(
            visible, edge["target"]
        )

    nodes_with_id = F.filter(nodes, lambda node: node["id"].isNotNull())
    return (
        _decode_documents(documents, *DOCUMENT_FIELDS)
        .withColumn(
            "visible",
            F.slice(F.sort_array(F.transform(nodes_with_id, sort_key)), 1, k).id,
        )
        .select(
            "snapshot_id",
            has_data.alias("has_data"),
            "document.batch_id",
            *(
                count_entries(filter_by_role(role)).alias(f"nb_{role}s")
                for role in ROLES
            ),
            count_entries(edges).alias("nb_edges"),
            count_entries(visible).alias("visible_nodes"),
            count_entries(F.filter(edges, is_visible)).alias("visible_edges"),
        )
    )


def latest_documents(documents: DataFrame) -> DataFrame:
    """Return each run's latest valid document, parsed into ``batch_id``, ``nodes`` and ``edges``."""
    valid_docs = parse_valid_documents(documents, *DOCUMENT_FIELDS)
    newest_first = [F.desc("saved_at"), F.desc("snapshot_id")]
    return top_per_group(valid_docs, ["run_id"], newest_first, 1, "age").drop(
        "age", "saved_at"
    )


def parse_valid_documents(documents: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose ``doc_text`` is one complete JSON object, replacing it with its ``keys``."""
    passthrough_cols = [name for name in documents.columns if name != "doc_text"]
    return (
        _decode_documents(documents, *keys)
        .filter(F.col("document").isNotNull())
        .select(*passthrough_cols, *(f"document.{key}" for key in keys))
    )


def document_graph(decoded: DataFrame, *keep: str) -> Graph:
    """Explode the ``nodes`` and ``edges`` arrays into rows with the graph tables' column names."""
    return Graph(
        _explode_entries(decoded, "nodes", PUBLISHED_NODE_NAMES, keep),
        _explode_entries(decoded, "edges", PUBLISHED_EDGE_NAMES, keep),
    )


def edge_changes(documents: DataFrame) -> DataFrame:
    """Return the edges added, removed or reweighted since a run's previous valid document.

    Each edge list is used twice: as the new state in its own comparison and as the old state in
    the next. A single aggregation by comparison and edge then pivots the old and new weights.
    """
    edge_lists = parse_valid_documents(
        documents.select("snapshot_id", "doc_text"), "edges"
    )
    comparisons = ScratchSpace(documents.sparkSession, "comparisons").save(
        _pair_consecutive_documents(documents)
    )
    joined = lookup_join(edge_lists.toDF("member", "edges"), comparisons, ["member"])
    comparison_keys = ("run_id", "snapshot_id", "previous_snapshot_id")
    weight = F.coalesce("weight", F.lit(0))
    is_new = F.col("member") == F.col("snapshot_id")
    old = F.col("old_weight")
    new = F.col("new_weight")
    change = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("reweighted")
    )
    return (
        _explode_entries(
            joined, "edges", PUBLISHED_EDGE_NAMES, (*comparison_keys, "member")
        )
        .filter(has_both_endpoints())
        .groupBy(*comparison_keys, *EDGE_KEY)
        .agg(
            F.sum(F.when(~is_new, weight)).alias("old_weight"),
            F.sum(F.when(is_new, weight)).alias("new_weight"),
        )
        .filter(~old.eqNullSafe(new))
        .select(*comparison_keys, *EDGE_KEY, change.alias("change_type"), old, new)
    )


def _pair_consecutive_documents(documents: DataFrame) -> DataFrame:
    """Pair each run's consecutive valid documents, returning one row per pair and ``member``."""
    valid_docs = parse_valid_documents(documents, "batch_id").select(
        "run_id", "snapshot_id", "saved_at"
    )
    numbered = add_row_numbers(
        valid_docs, ["run_id"], ["saved_at", "snapshot_id"], "place", "run_size"
    )
    previous = numbered.select(
        "run_id",
        (F.col("place") + 1).alias("place"),
        F.col("snapshot_id").alias("previous_snapshot_id"),
    )
    snapshot_cols = ("snapshot_id", "previous_snapshot_id")
    return numbered.join(previous, ["run_id", "place"]).select(
        "run_id", *snapshot_cols, F.explode(F.array(*snapshot_cols)).alias("member")
    )


def _decode_documents(documents: DataFrame, *keys: str) -> DataFrame:
    """Parse ``doc_text``, falling back to per-entry parsing when a non-object nulls its array."""
    fields = {key: DOCUMENT_FIELDS[key] for key in keys}
    document = F.col("document")
    for key in sorted(fields.keys() - {"batch_id"}):
        document = document.withField(
            key, F.coalesce(f"document.{key}", _parse_entries_individually(key))
        )
    decoded = with_json_object(documents, "doc_text", fields, "document")
    return decoded.withColumn("document", F.explode(F.array(document)))


def _parse_entries_individually(key: str) -> Column:
    entry_schema = DOCUMENT_FIELDS[key].removeprefix("array<").removesuffix(">")
    raw_entries = F.from_json("doc_text", f"{key} array<string>")[key]
    return F.transform(raw_entries, lambda text: F.from_json(text, entry_schema))


def _explode_entries(
    decoded: DataFrame, key: str, names: dict[str, str], keep: tuple
) -> DataFrame:
    renamed = (
        F.col("entry")[json_field].alias(name) for name, json_field in names.items()
    )
    return decoded.select(*keep, F.explode(key).alias("entry")).select(*keep, *renamed)
