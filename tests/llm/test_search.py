"""Test Hamming and permutation-index search against brute-force nearest neighbours."""

import numpy as np
import pytest

from marketgraph.llm import jobs, vectors
from marketgraph.llm.hamming_search import nearest_codes
from marketgraph.llm.permutation_index import (
    PermutationIndex,
    footrule_distance,
    build_inverted_index,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, table

CODE_SCHEMA = "vec_id bigint, code binary"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def brute_force_hamming_knn(codes: dict, query_ids, k):
    int_codes = {vec_id: int.from_bytes(code) for vec_id, code in codes.items()}
    for query_id in query_ids:
        query_code = int_codes[query_id]
        candidates = sorted(
            ((query_code ^ n).bit_count(), i)
            for i, n in int_codes.items()
            if i != query_id
        )
        yield from (
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(candidates[:k], 1)
        )


def assert_recall(result_df, matrix, query_ids, min_recall):
    """Assert that cosine scores are exact and sorted, and recall@5 is at least ``min_recall``."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = result_df.orderBy("query_id", "rank").collect()
    hits = 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    for i, query_id in enumerate(query_ids):
        query_rows, cosines = rows[5 * i : 5 * i + 5], (
            unit_vectors * unit_vectors[query_id]
        ).sum(axis=1)
        cosines[query_id] = -np.inf
        assert [row.score for row in query_rows] == pytest.approx(
            cosines[[r.vec_id for r in query_rows]], 1e-12
        )
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        hits += len(
            {row.vec_id for row in query_rows}
            & set(np.argsort(-cosines, kind="stable")[:5])
        )
    assert hits >= min_recall * len(rows)


def load_embedding_matrix(spark, data_dir):
    rows = jobs.read(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    return np.array([row.embedding for row in rows])


def test_sign_code_job_matches_brute_force(spark, medium):
    codes = dict(
        enumerate(
            map(bytes, np.packbits(load_embedding_matrix(spark, medium) > 0, axis=1))
        )
    )
    expected = brute_force_hamming_knn(codes, range(0, len(codes), 20), 10)
    assert_rows_equal(jobs.nearest_sign_codes(spark, medium), expected)


def test_hamming_search_is_exact_across_cells_with_duplicates_and_skew(spark):
    rng = np.random.default_rng(0)
    bits = rng.random((40, 72))[rng.integers(40, size=1500)] < 0.5
    bits ^= rng.random(bits.shape) < 0.1
    bits[::3, :24], bits[1::5] = False, bits[1]
    codes = dict(enumerate(map(bytes, np.packbits(bits, axis=1))))
    codes_df = table(spark, codes.items(), CODE_SCHEMA).repartition(3)
    result_df = nearest_codes(
        codes_df, codes_df.filter("vec_id % 7 = 0"), k=4, cell_rows=100
    )
    assert_rows_equal(result_df, brute_force_hamming_knn(codes, range(0, 1500, 7), 4))


def test_hamming_search_handles_edge_cases_and_fewer_than_k_rows(spark):
    valid_codes = {-1: b"\x00", 2: b"\x01", 3: b"\x02"}
    edge_cases = [
        (None, b"\x00"),
        (4, None),
        (5, b""),
        (6, b"\x00\x00"),
        (2, b"\x01"),
        (3, b"\xff"),
    ]
    codes_df = with_conflicting_columns(
        table(spark, [*valid_codes.items(), *edge_cases], CODE_SCHEMA)
    )
    assert_rows_equal(
        nearest_codes(codes_df, codes_df),
        brute_force_hamming_knn(valid_codes, valid_codes, 10),
    )


def test_sign_codes_skips_invalid_vectors(spark):
    rows = [*enumerate(INVALID_EMBEDDINGS), (None, [1.0]), (9, [1.0, -1.0, 0.0] * 3)]
    embeddings_df = table(spark, rows, EMBEDDING_SCHEMA)
    assert_rows_equal(
        vectors.sign_codes(embeddings_df).selectExpr("vec_id", "hex(code)"),
        [(9, "9200")],
    )


def test_inverted_index_gives_footrule_distances():
    permutations = np.argsort(np.random.default_rng(0).random((30, 12)), axis=1)
    ranks = np.minimum(np.argsort(permutations, axis=1), 5)
    distances = footrule_distance(
        permutations[0, :5], *build_inverted_index(permutations[:, :5], 12)
    )
    assert distances.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()


def test_embedding_job_meets_recall_target(spark, medium):
    matrix = load_embedding_matrix(spark, medium)
    assert_recall(
        jobs.nearest_embeddings(spark, medium), matrix, range(0, len(matrix), 50), 0.9
    )


def test_sharded_index_reranks_small_fraction_of_skewed_data(spark):
    matrix = np.random.default_rng(0).normal(size=(6000, 32))
    matrix[::3] = matrix[0]
    embeddings_df = table(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA)
    index = PermutationIndex.build(embeddings_df, shard_rows=2000)
    assert index.depth < 0.1
    assert_recall(
        index.search(embeddings_df.filter("vec_id % 10 = 0")),
        matrix,
        range(0, 6000, 10),
        0.95,
    )


def test_index_handles_invalid_vectors_ties_and_fewer_than_k_rows(spark):
    valid_rows = [
        (10, [1e300, 0.0]),
        (12, [0.0, 1e-300]),
        (11, [0.0, 2.0]),
        *[(13, [-3.0, 4.0])] * 2,
    ]
    invalid_rows = [
        *enumerate(INVALID_EMBEDDINGS),
        (None, [1.0, 0.0]),
        (9, [1.0, 0.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, valid_rows + invalid_rows, EMBEDDING_SCHEMA)
    )
    result_df = PermutationIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id <= 10")
    )
    assert_rows_equal(
        result_df, [(10, 1, 11, 0.0), (10, 2, 12, 0.0), (10, 3, 13, -0.6)]
    )


def test_empty_input(spark, tmp_path):
    table(spark, [], EMBEDDING_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.nearest_sign_codes(spark, str(tmp_path)).count() == 0
    assert jobs.nearest_embeddings(spark, str(tmp_path)).count() == 0
