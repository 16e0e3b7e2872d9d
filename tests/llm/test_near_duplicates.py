"""Tests for near-duplicate clustering against a brute-force all-pairs reference."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from marketgraph.llm import jobs, shingles
from marketgraph.llm.near_duplicates import (
    MinHash,
    WeightedSampler,
    drop_near_duplicates,
    duplicate_classes,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus,
    replace_random_words,
    generate_text,
)


def brute_force_clusters(rows):
    """Map each doc id to the smallest id in its connected component of the similarity graph."""
    shingle_counts = {}
    for _, text in rows:
        words = re.findall(r"[^ \t-\r!-/:-@\[-`{-~]+", (text or "").lower())
        starts = range(max(len(words) - 4, bool(words)))
        shingle_counts[text or ""] = Counter(tuple(words[i : i + 5]) for i in starts)
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    vectors = {
        text: {
            shingle: (1 + math.log(n))
            * (1 + math.log1p(math.log(len(shingle_counts) / doc_freq[shingle])))
            for shingle, n in counts.items()
        }
        for text, counts in shingle_counts.items()
    }
    total_weights = {text: sum(vector.values()) for text, vector in vectors.items()}
    labels = {
        text or "": doc_id for doc_id, text in sorted(rows, key=lambda row: -row[0])
    }
    for (a, left), (b, right) in combinations(vectors.items(), 2):
        intersection = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if intersection and intersection >= 0.8 * (
            total_weights[a] + total_weights[b] - intersection
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                text: low if label == high else label for text, label in labels.items()
            }
    return {doc_id: labels[text or ""] for doc_id, text in rows}


def assert_clusters(clusters, rows):
    actual = clusters.collect()
    expected = brute_force_clusters(rows)
    assert len(actual) == len(rows)
    assert {row.doc_id: row.class_id for row in actual} == expected
    sizes = Counter(expected.values())
    assert all(row.class_size == sizes[row.class_id] for row in actual)
    assert {row.doc_id for row in actual if row.is_kept} == set(sizes)
    return sizes


def test_job_matches_brute_force(spark, small):
    rows = jobs.read(spark, small, "documents").select("doc_id", "text").collect()
    assert (
        max(assert_clusters(jobs.near_duplicate_classes(spark, small), rows).values())
        > 1
    )


@pytest.mark.parametrize("part_shingles, messages", [(500_000, 2048), (2_000, 2)])
def test_finds_all_matches_in_large_clusters_and_transitive_chains(
    spark, monkeypatch, part_shingles, messages
):
    monkeypatch.setattr(shingles, "MAX_MESSAGES", messages)
    base = generate_text(1, 300)
    texts = [base, *(replace_random_words(base, n, 1 + n % 9) for n in range(70))]
    # These pairs are near-duplicates of each other, but not of their buckets' representative text.
    texts += [
        replace_random_words(replace_random_words(base, 100 + n // 2, 8), 200 + n, 1)
        for n in range(20)
    ]
    texts.append(generate_text(2, 300))
    for step in range(8):
        texts.append(replace_random_words(texts[-1], 300 + step, 4))
    long_text = generate_text(3, 60_000)
    texts += [
        *EDGE_CASE_TEXTS,
        "ONE!",
        "?!",
        "...",
        long_text,
        replace_random_words(long_text, 1, 100),
        base.upper(),
        base,
    ]
    rows = list(enumerate(texts))
    minhash = MinHash(part_shingles=part_shingles)
    sizes = assert_clusters(
        duplicate_classes(create_corpus(spark, rows), minhash), rows
    )
    assert sizes[0] > 30 and sizes[91] == 9


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    first = generate_text(1, 50)
    second = generate_text(2, 50)
    third = generate_text(3, 50)
    rows = [
        (None, first),
        (4, first),
        (4, first),
        (4, second),
        (None, third),
        (7, None),
        (8, ""),
    ]
    docs = create_corpus(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in deduplicated.collect()) == Counter(
        [(4, first), (4, second), (None, third), (7, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_corpus(spark, [])).count() == 0


def test_sample_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2**63, 600).astype(np.uint64)
    sampler = WeightedSampler(4000, seed=1)
    for noise in (0.2, 1.0, 3.0):
        left = rng.uniform(1, 9, 600)
        right = left * np.exp(rng.normal(0, noise, 600))
        similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
        collision_rate = np.mean(
            sampler.sample(features, left) == sampler.sample(features, right)
        )
        assert collision_rate == pytest.approx(similarity, abs=0.025)
