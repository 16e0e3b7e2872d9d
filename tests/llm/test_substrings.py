"""Test substring deduplication against a brute-force sliding-window count."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from marketgraph.llm import jobs
from marketgraph.llm.substrings import SuffixTree, remove_duplicate_substrings
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_corpus,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows_equal


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_deduplicate(rows, length):
    """Yield each row's id, word count, removed word count and remaining text."""
    tokenized_docs = [split_words(text) for _, text in rows]
    windows = [
        [tuple(w[i : i + length]) for i in range(len(w) - length + 1)]
        for w in tokenized_docs
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, tokenized_docs, windows):
        removed_indices = {
            i + k
            for i, window in enumerate(doc_windows)
            if window_counts[window] > 1
            for k in range(length)
        }
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), remaining_text


def assert_matches_brute_force(spark, rows, length, **options):
    actual = remove_duplicate_substrings(
        create_corpus(spark, rows), length, **options
    ).collect()
    summary = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
        for r in actual
    ]
    assert Counter(summary) == Counter(brute_force_deduplicate(rows, length))
    assert all(
        sum(end - start for start, end in r.repeats) == r.n_removed for r in actual
    )
    return actual


def test_job_matches_brute_force(spark, medium):
    rows = jobs.read(spark, medium, "documents").select("doc_id", "text").collect()
    expected = [
        (*counts, hashlib.sha256(remaining_text.encode()).hexdigest())
        for *counts, remaining_text in brute_force_deduplicate(rows, 35)
    ]
    assert any(row[2] for row in expected)
    assert_rows_equal(jobs.repeated_passages(spark, medium), expected)


@pytest.mark.parametrize("length, vocabulary", [(1, 900), (3, 12), (12, 2), (17, 2)])
def test_matches_brute_force_on_small_vocabularies(spark, length, vocabulary):
    rows = [
        (n, generate_text(n, random.Random(n).randrange(120), vocabulary))
        for n in range(40)
    ]
    assert_matches_brute_force(spark, rows, length, group_bytes=300)


def test_handles_boilerplate_periodic_text_and_min_length_boundary(spark):
    boilerplate = generate_text(1, 60)
    footer = generate_text(2, 20)
    passage = generate_text(3, 35)
    rows = [
        (
            n,
            f"{generate_text(100 + n, n % 30)} {boilerplate} {generate_text(500 + n, 9)} {footer}",
        )
        for n in range(90)
    ]
    rows += [(90 + n, replace_random_words(boilerplate, n, 1)) for n in range(10)]
    rows += [(100, f"a {passage} b"), (101, "c\n" + passage.replace(" ", "\t "))]
    rows += [(102, f"d {generate_text(4, 34)} e"), (103, f"f {generate_text(4, 34)} g")]
    rows += [(104, "la " * 36), (105, "tra " * 35), (106, "tic tac toe " * 400)]
    assert_matches_brute_force(spark, rows, 35)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(7, 150_000, 10**6)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(5, 40)),
        (20, generate_text(5, 50)),
        (20, generate_text(6, 50)),
    ]
    rows += [
        (21, generate_text(8, 40)),
        (21, generate_text(8, 40)),
        (22, long_text),
        (23, long_text[500_000:501_000]),
    ]
    actual = assert_matches_brute_force(spark, rows, 35)
    assert all(row[name] == "extra" for row in actual for name in CONFLICTING_COLUMNS)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " Title\n\na b c\nEnd  here\n"), (2, "a b c"), (3, "left\talone\n")]
    actual = {
        row.doc_id: row.text
        for row in remove_duplicate_substrings(create_corpus(spark, rows), 3).collect()
    }
    assert actual == {1: " Title\n\nEnd  here\n", 2: "", 3: "left\talone\n"}


def test_empty_input(spark):
    assert remove_duplicate_substrings(create_corpus(spark, [])).count() == 0


def test_suffixes_share_nodes_along_common_prefix():
    tree = SuffixTree(
        np.array([[1, 2, 3, -1], [4, 2, 3, -2], [1, 2, 5, -3], [1, 2, 3, -4]])
    )
    assert [len(set(tree.nodes(depth))) for depth in range(5)] == [1, 2, 2, 3, 4]
