"""Approximate cosine nearest-neighbour search with a permutation index (Amato et al., 2014).

Nearby vectors rank the pivots in a similar order. Each vector is added to the posting lists of its
nearest pivots, along with their ranks. A query scans the lists of its own nearest pivots to compute
Spearman footrule distances, and the closest candidates are reranked by exact cosine similarity.

The index is sharded by id, with one inverted index per shard, so no pivot, cluster or duplicate
vector can cause task skew. Queries are grouped into blocks, which are replicated to every shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.llm import arrays, documents, vectors
from marketgraph.operators.ordering import top_per_group
from marketgraph.operators.skew import get_shuffle_partitions

_QUERIES_PER_BLOCK = 512
_BLOCKS_PER_TASK = 16
_SHARD_SCHEMA = "number int, ids binary, vectors binary, list_sizes binary, rows binary, weights binary"
_BLOCK_SCHEMA = "block int, query_ids binary, queries binary, nearest_pivots binary"
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, depth double"


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded nearest-neighbour index over a table of embeddings.

    ``depth`` is the fraction of each shard that a query reranks, ordered by footrule distance.
    """

    pivots: np.ndarray
    prefix: int
    shards: DataFrame
    shard_count: int
    depth: float = 1.0

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        k: int = 5,
        recall: float = 0.99,
        pivots: int = 2048,
        prefix: int = 128,
        num_trials: int = 200,
        shard_rows: int = 4096,
    ) -> PermutationIndex:
        """Index each valid ``vec_id, embedding`` row under its ``prefix`` nearest pivots.

        Only a hash-based sample of ``pivots + num_trials`` rows is collected. Trial queries use
        brute-force search to calibrate ``depth`` for the target ``recall`` at ``k``. Vectors that
        do not have the most common dimension are excluded. Rows are deduplicated by id, keeping
        the vector that sorts first. Other columns are ignored.
        """
        workspace = documents.Workspace(embeddings.sparkSession, "permutations")
        valid_vectors = vectors.filter_valid_vectors(embeddings)
        dimensions, vector_count = vectors.most_common_size(
            valid_vectors, F.size("embedding")
        )
        index_rows = workspace.save(_filter_by_dimensions(valid_vectors, dimensions))
        sample_hash = F.xxhash64("vec_id", F.lit("sample"))
        sample = _to_scaled_matrix(
            documents.hash_sample(index_rows, sample_hash, pivots).toArrow(), dimensions
        )
        pivot_vectors = np.unique(
            sample / np.linalg.norm(sample, axis=1, keepdims=True), axis=0
        )
        prefix = max(1, min(prefix, len(pivot_vectors) // 2))
        shard_count = max(1, math.ceil(vector_count / shard_rows))
        shards = _pack_hash_buckets(
            index_rows,
            shard_count,
            partial(_shard, pivot_vectors, prefix),
            _SHARD_SCHEMA,
        )
        index = cls(pivot_vectors, prefix, workspace.save(shards), shard_count)
        exact_matches = index._ranked(
            documents.hash_sample(index_rows, F.bitwise_not(sample_hash), num_trials), k
        )
        required_depth = exact_matches.agg(F.percentile("depth", recall)).first()[0]
        workspace.discard(index_rows)
        return replace(index, depth=required_depth or 1.0)

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id, rank, vec_id, score`` rows.

        The score is the exact cosine similarity, with ties broken by ascending id. The query's own
        id is excluded; if fewer than ``k`` other rows exist, all are returned. Queries are filtered
        and deduplicated like indexed rows. An empty index or query table produces an empty result.
        """
        return self._ranked(queries, k).select("query_id", "rank", "vec_id", "score")

    def _ranked(self, queries: DataFrame, k: int) -> DataFrame:
        workspace = documents.Workspace(queries.sparkSession, "queries")
        valid_queries = _filter_by_dimensions(
            vectors.filter_valid_vectors(queries), self.pivots.shape[1]
        )
        valid_queries, count = workspace.save_counting(
            valid_queries if len(self.pivots) else valid_queries.limit(0)
        )
        block_count = max(1, math.ceil(count / _QUERIES_PER_BLOCK))
        num_salts = math.ceil(block_count / _BLOCKS_PER_TASK)
        blocks = _pack_hash_buckets(
            valid_queries,
            block_count,
            partial(_block, self.pivots, self.prefix),
            _BLOCK_SCHEMA,
        )
        shard_ids = F.explode(F.sequence(F.lit(0), F.lit(self.shard_count - 1)))
        salted_blocks = (
            blocks.withColumn("number", shard_ids)
            .withColumn("lane", F.col("block") % num_salts)
            .repartition(get_shuffle_partitions(queries), "number", "lane")
        )
        salted_shards = self.shards.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        matches = salted_blocks.join(
            salted_shards.hint("merge"), ["number", "lane"]
        ).mapInArrow(partial(_search, k=k, depth=self.depth), _MATCH_SCHEMA)
        return top_per_group(
            matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )


def footrule_distance(
    query_pivots: np.ndarray,
    list_sizes: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
):
    """Compute the footrule distance between the pivot rankings of a query and each indexed vector.

    A pivot's weight is the prefix length minus its rank, or zero outside the prefix. The distance is
    the sum of both weight totals minus twice the overlap, so only the query's posting lists are read.
    """
    prefix = len(query_pivots)
    lengths = list_sizes[query_pivots]
    postings = arrays.expand_ranges(
        arrays.lengths_to_offsets(list_sizes)[query_pivots], lengths
    )
    query_weights = np.repeat(np.arange(prefix, 0, -1, dtype=weights.dtype), lengths)
    overlap = np.bincount(
        rows[postings],
        np.minimum(weights[postings], query_weights),
        len(rows) // prefix,
    )
    return prefix * (prefix + 1) - 2 * overlap.astype(np.int64)


def build_inverted_index(
    nearest_pivots: np.ndarray, pivots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pivot's posting list size and the concatenated rows and weights of all lists."""
    row, rank = np.divmod(
        np.argsort(nearest_pivots, axis=None, kind="stable"), nearest_pivots.shape[1]
    )
    list_sizes = np.bincount(nearest_pivots.ravel(), minlength=pivots)
    return (
        list_sizes,
        row.astype(np.int32),
        (nearest_pivots.shape[1] - rank).astype(np.int16),
    )


def _filter_by_dimensions(df: DataFrame, dimensions: int) -> DataFrame:
    return vectors.deduplicate_by_id(
        df.filter(F.size("embedding") == dimensions), "embedding"
    )


def _pack_hash_buckets(
    df: DataFrame, num_buckets: int, build_arrays: Callable, schema: str
) -> DataFrame:
    """Pack each hash bucket into one row: its number, ids, vectors and ``build_arrays`` output."""
    column_names = [column.split()[0] for column in schema.split(",")]

    def pack_bucket(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        matrix = _to_scaled_matrix(group, len(group["embedding"][0]))
        fields = group["vec_id"].to_numpy(), matrix, *build_arrays(matrix)
        return pa.table(
            [group["number"][:1], *([field.tobytes()] for field in fields)],
            column_names,
        )

    bucketed = df.withColumn(
        "number", F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")
    )
    return documents.group_by_partition_id(bucketed, "number").applyInArrow(
        pack_bucket, schema
    )


def _to_scaled_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    """Stack the vectors, scaling each exactly by a power of two to avoid overflow when squared."""
    values = (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _nearest_pivots(pivots: np.ndarray, prefix: int, matrix: np.ndarray) -> np.ndarray:
    def rank_pivots(batch: np.ndarray) -> np.ndarray:
        distance = -(batch @ pivots.T)
        nearest = np.argpartition(distance, prefix - 1, axis=1)[:, :prefix]
        order = np.argsort(np.take_along_axis(distance, nearest, 1), axis=1)
        return np.take_along_axis(nearest, order, 1).astype(np.int32)

    return np.vstack(
        [
            rank_pivots(matrix[start : start + 256])
            for start in range(0, len(matrix), 256)
        ]
    )


def _shard(
    pivots: np.ndarray, prefix: int, matrix: np.ndarray
) -> tuple[np.ndarray, ...]:
    return build_inverted_index(_nearest_pivots(pivots, prefix, matrix), len(pivots))


def _block(
    pivots: np.ndarray, prefix: int, matrix: np.ndarray
) -> tuple[np.ndarray, ...]:
    return (_nearest_pivots(pivots, prefix, matrix),)


def _search(
    batches: Iterator[pa.RecordBatch], k: int, depth: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            yield _search_shard(batch[row : row + 1], k, depth)


def _search_shard(shard_block: pa.RecordBatch, k: int, depth: float) -> pa.RecordBatch:
    """Return a shard's top ``k`` matches for each query in a block, with their rerank depths."""

    def read_array(column: str, dtype: type) -> np.ndarray:
        return np.frombuffer(shard_block[column][0].as_py(), dtype)

    ids = read_array("ids", np.int64)
    query_ids = read_array("query_ids", np.int64)
    matrix = read_array("vectors", float).reshape(len(ids), -1)
    queries = read_array("queries", float).reshape(len(query_ids), -1)
    prefixes = read_array("nearest_pivots", np.int32).reshape(len(query_ids), -1)
    postings = (
        read_array("list_sizes", np.int64),
        read_array("rows", np.int32),
        read_array("weights", np.int16),
    )
    norms = np.linalg.norm(matrix, axis=1)
    rerank_count = max(math.ceil(depth * len(ids)), 4 * (k + 1))
    matches = []
    for query_id, query, query_pivots in zip(query_ids, queries, prefixes):
        sort_keys = np.sort(
            footrule_distance(query_pivots, *postings) << 32 | np.arange(len(ids))
        )
        candidates = sort_keys[:rerank_count] & 0xFFFFFFFF
        candidates = candidates[ids[candidates] != query_id]
        scores = (matrix[candidates] * query).sum(axis=1) / (
            norms[candidates] * np.linalg.norm(query)
        )
        top_k = np.lexsort((candidates, -scores))[:k]
        match_depths = (top_k + 2) / len(ids)
        matches.append(
            (
                np.full(len(top_k), query_id),
                ids[candidates[top_k]],
                scores[top_k],
                match_depths,
            )
        )
    columns = [np.concatenate(column) for column in zip(*matches)]
    return pa.record_batch(columns, ["query_id", "vec_id", "score", "depth"])
