"""Test normalisation, tokenisation, byte offsets and decoding against SentencePiece."""

import hashlib
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from marketgraph.llm import jobs, sentence_pieces
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_corpus,
    generate_text,
)
from tests.support import assert_rows_equal, table

MODEL_PATH = jobs.resolve_tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
FRAGMENTS = [*"aeAé   ▁\n\t\x01\x00 　̣́¨ﬁ①㍿ｶﾞ각🙂🜁�", "the", "<s>", "<Ⅳ>"]


def field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field."""
    length_varint = bytes(
        len(payload) >> shift & 127 | 128 * (shift < 21) for shift in (0, 7, 14, 21)
    )
    return bytes([field_number << 3 | 2]) + length_varint + payload


def build_model_variant(
    rule_name: str,
    add_dummy_prefix: bool,
    remove_extra_whitespaces: bool,
    whitespace_as_suffix: bool = False,
) -> bytes:
    """Return the base model with a different normaliser and an extra user-defined symbol."""
    model_fields = list(
        sentence_pieces._iter_protobuf_fields(Path(MODEL_PATH).read_bytes())
    )
    normalizer_spec = SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_normalizer_spec()
    overrides = {
        2: dict(model_fields)[2] + bytes([0xC0, 1, whitespace_as_suffix]),
        3: normalizer_spec
        + bytes([0x18, add_dummy_prefix, 0x20, remove_extra_whitespaces, 0x28, 1]),
    }
    user_defined_symbol = field(1, field(1, "<Ⅳ>".encode()) + bytes([0x18, 4]))
    return (
        b"".join(field(key, overrides.get(key, value)) for key, value in model_fields)
        + user_defined_symbol
    )


@pytest.mark.parametrize(
    "options",
    [
        *product(["identity", "nmt_nfkc_cf"], [True], [False, True]),
        ("nfkc", False, True),
    ]
    + [("nfkc", True, True, True)],
)
def test_ids_and_offsets_match_sentencepiece(options):
    model = build_model_variant(*options)
    codec = sentence_pieces.Codec(model)
    reference_tokenizer = SentencePieceProcessor(model_proto=model)
    text_strategy = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map(
        "".join
    )

    @settings(max_examples=100, deadline=None, database=None, derandomize=True)
    @given(st.lists(text_strategy, min_size=1, max_size=5))
    def assert_matches_reference(texts):
        columns = (
            column.to_pylist() for column in codec.encode(pa.array(texts), end=False)
        )
        for text, ids, starts, ends in zip(texts, *columns):
            expected = reference_tokenizer.encode_as_offset_mapping(text.encode())
            assert ids == reference_tokenizer.encode(text)
            assert list(zip(starts, ends)) == list(map(tuple, expected["offsets"]))

    assert_matches_reference()


def test_job_matches_sentencepiece(spark, medium):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text, *_ in jobs.read(spark, medium, "documents").collect():
        ids = REFERENCE_TOKENIZER.encode(text, add_eos=True)
        digests = sha256_hex(" ".join(map(str, ids))), sha256_hex(
            REFERENCE_TOKENIZER.decode(ids)
        )
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert_rows_equal(jobs.piece_round_trip(spark, medium), expected)


def test_byte_offsets_reconstruct_edge_case_texts(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        (20, generate_text(1, 60_000)),
    ]
    encoded_df = sentence_pieces.encode(create_corpus(spark, rows), MODEL_PATH)
    actual = sentence_pieces.decode(encoded_df, MODEL_PATH).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        text_bytes = (row.text or "").encode()
        assert row.ids == REFERENCE_TOKENIZER.encode(row.text or "", add_eos=True)
        assert row.decoded == REFERENCE_TOKENIZER.decode(row.ids)
        assert (
            b"".join(
                text_bytes[start:end]
                for start, end in zip(row.byte_starts, row.byte_ends)
            )
            == text_bytes
        )
        assert all(row[name] == "extra" for name in CONFLICTING_COLUMNS)


def test_decode_ignores_null_ids(spark):
    ids_df = table(
        spark,
        [(None,), ([],), ([None, *REFERENCE_TOKENIZER.encode("so")],)],
        "ids array<int>",
    )
    assert_rows_equal(
        sentence_pieces.decode(ids_df, MODEL_PATH).select("decoded"),
        [("",), ("",), ("so",)],
    )


def test_empty_input(spark):
    assert sentence_pieces.encode(create_corpus(spark, []), MODEL_PATH).count() == 0
