"""Tests for sequence packing round trips, Hilbert keys and encoder parity with ``tokenizers``."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketgraph.llm import jobs, packing
from marketgraph.llm.token_ids import Encoder
from tests.llm.support import EDGE_CASE_TEXTS, create_corpus, generate_text
from tests.support import collect_sorted_rows

TOKENIZER_FILE = jobs.resolve_tokenizer_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
FRAGMENTS = [*"aaAeéÉßÿµ×sStT'.,!!<|>#1 \n\t\v  ́İΣ東", "<|endoftext|>", "'ll", "the"]


def reference_token_ids(text):
    return (*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2)


def assert_contiguous(pieces, length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, length)
        assert 0 < piece.length <= length - piece.offset
        position += piece.length


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = jobs.resolve_tokenizer_path(name)
    encoder = Encoder(Path(path).read_text())
    reference = Tokenizer.from_file(path)
    text_strategy = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map(
        "".join
    )

    @settings(max_examples=150, deadline=None, database=None, derandomize=True)
    @given(st.lists(text_strategy, min_size=1, max_size=6))
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_point_in_unit_steps(dimensions, bits):
    points = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = packing.hilbert_keys(points, bits)
    assert sorted(keys) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_job_packs_every_token_once_and_groups_similar_documents(spark, medium):
    docs = {row.doc_id: row for row in jobs.read(spark, medium, "documents").collect()}
    pieces = (
        jobs.packed_pieces(spark, medium).orderBy("sequence_id", "offset").collect()
    )
    assert_contiguous(pieces, 4096)
    packed_counts = defaultdict(int)
    expected = {doc_id: reference_token_ids(row.text) for doc_id, row in docs.items()}
    for piece in pieces:
        ids = np.array(expected[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : packed_counts[piece.doc_id]]
        )
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(pieces))
    languages = [docs[doc_id].lang for doc_id in packed_counts]
    random_baseline = sum(
        (count / len(docs)) ** 2 for count in Counter(languages).values()
    )
    assert np.mean([a == b for a, b in pairwise(languages)]) > random_baseline + 0.2


@pytest.mark.parametrize("length", [16, 4096])
def test_edge_case_rows_round_trip_through_packed_sequences(spark, length):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        (20, generate_text(1, 20_000)),
    ]
    pieces = packing.pack(create_corpus(spark, rows), TOKENIZER_FILE, 2, length)
    assert_contiguous(pieces.collect(), length)
    tokens = []
    for row in (
        packing.assemble_sequences(pieces, 7, length).orderBy("sequence_id").collect()
    ):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        padding = 0 if row.n_tokens.bit_count() == 1 else length - row.n_tokens
        assert ids[row.n_tokens :] == [7] * padding
        tokens += ids[: row.n_tokens]
    actual = Counter(
        (
            p.doc_id,
            tuple(
                tokens[
                    (start := p.sequence_id * length + p.offset) : start + p.doc_tokens
                ]
            ),
        )
        for p in pieces.filter("start = 0").collect()
    )
    assert actual == Counter(
        (doc_id, reference_token_ids(text)) for doc_id, text in rows
    )


def test_packing_is_independent_of_partitioning(spark):
    docs = create_corpus(spark, [(n, generate_text(n % 20, 30)) for n in range(60)])
    single_partition, multi_partition = (
        packing.pack(docs.repartition(n), TOKENIZER_FILE, 2, 64) for n in (1, 5)
    )
    assert collect_sorted_rows(single_partition) == collect_sorted_rows(multi_partition)


def test_empty_input_returns_no_rows(spark):
    assert packing.pack(create_corpus(spark, []), TOKENIZER_FILE, 2).count() == 0
