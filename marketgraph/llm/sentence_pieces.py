"""SentencePiece encoding with byte offsets into the original text, and decoding.

Normalisation is done here to track the alignment to the source text. The library only segments the
normalised words, which are deduplicated per chunk. Pieces cover the normalised text contiguously,
so mapping their cumulative lengths through the alignment gives their original spans. No shuffle is
required.
"""

import io
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketgraph.llm import arrays, documents
from marketgraph.llm.character_map import SPACE_MARK, CharacterMap, Normaliser

# Protobuf field numbers and enum values used in the model file.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE = 3
_SPACE_FOLLOWS_WORD = 24
_BYTE_PAIRS = 2
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_COLLAPSES_SPACES = 4
_MARKS_SPACES = 5
# Appending this to a model clears its character map and disables adding and collapsing spaces.
_IDENTITY_NORMALISER_SPEC = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])

_ENCODED_SCHEMA = "ids array<int>, byte_starts array<int>, byte_ends array<int>"


def encode(
    docs: DataFrame, model_path: str, end: bool = True, decoded: bool = False
) -> DataFrame:
    """Add SentencePiece token ``ids`` with their ``byte_starts`` and ``byte_ends`` in the text.

    If a character maps to several pieces, the last gets its span and the others get empty spans.
    ``end`` appends the EOS id, also with an empty span. ``decoded`` adds the output of
    :func:`decode` in the same pass. The model file is read on the driver.

    Null or empty texts produce no tokens other than EOS, and texts are never truncated. All rows
    are returned, including duplicates. An empty input produces an empty result.
    """
    model_proto = Path(model_path).read_bytes()
    if end and SentencePieceProcessor(model_proto=model_proto).eos_id() < 0:
        raise ValueError("this model has no end id")

    def create_encoder():
        codec = Codec(model_proto)

        def encode_chunk(chunk: pa.RecordBatch) -> list[pa.Array]:
            encoded = codec.encode(chunk["text"], end)
            return [*encoded, codec.decode(encoded[0])] if decoded else encoded

        return encode_chunk

    return documents.annotate(
        docs, _ENCODED_SCHEMA + ", decoded string" * decoded, create_encoder
    )


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, treating null lists as empty and skipping null ids."""
    model_proto = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Codec(model_proto).decode, batches)

    return df.withColumn(
        "decoded", decode_udf(F.array_compact(F.coalesce("ids", F.array())))
    )


class Codec:
    """Batch encoder and decoder for a SentencePiece model."""

    def __init__(self, model_proto: bytes) -> None:
        self._library = SentencePieceProcessor(model_proto=model_proto)
        self._segmenter = SentencePieceProcessor(
            model_proto=model_proto + _IDENTITY_NORMALISER_SPEC
        )
        fields = list(_iter_protobuf_fields(model_proto))
        trainer_spec, normaliser_spec = (
            dict(_iter_protobuf_fields(dict(fields)[key]))
            for key in (_TRAINER, _NORMALISER)
        )
        pieces = [
            dict(_iter_protobuf_fields(value))
            for key, value in fields
            if key == _PIECES
        ]
        user_defined_symbols = [
            p[_PIECE_TEXT] for p in pieces if p.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        self._normaliser = Normaliser(
            CharacterMap(
                normaliser_spec.get(_CHARACTER_MAP, b""), user_defined_symbols
            ),
            *(
                bool(normaliser_spec.get(key, 1))
                for key in (_ADDS_SPACE, _COLLAPSES_SPACES, _MARKS_SPACES)
            ),
            bool(trainer_spec.get(_SPACE_FOLLOWS_WORD)),
        )
        vocab = [piece[_PIECE_TEXT] for piece in pieces]
        is_byte = self._library.is_byte(list(range(len(vocab))))
        self._sizes = np.where(is_byte, 1, list(map(len, vocab))).astype(np.int32)
        self._words_are_independent = (
            trainer_spec.get(_MODEL_TYPE) == _BYTE_PAIRS
            and SPACE_MARK in vocab
            and not any(re.search("[^▁]▁", text.decode()) for text in vocab)
        )

    def encode(self, texts: pa.Array, end: bool) -> list[pa.Array]:
        """Return each text's token ids and their source byte offsets (start and exclusive end)."""
        originals = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalised, alignments = zip(*map(self._normaliser.apply, originals))
        offsets = arrays.lengths_to_offsets(list(map(len, normalised)))
        ids, sizes, bounds = self._segment(
            np.frombuffer(b"".join(normalised), np.uint8), offsets
        )
        # Each alignment is one entry longer than its text, so shift by one per preceding text.
        piece_ends = np.cumsum(sizes) + np.repeat(
            np.arange(len(texts)), np.diff(bounds)
        )
        source_offsets = np.concatenate(alignments)
        columns = [ids, source_offsets[piece_ends - sizes], source_offsets[piece_ends]]
        if end:
            lengths = list(map(len, originals))
            eos_values = self._library.eos_id(), lengths, lengths
            columns = [
                np.insert(column, bounds[1:], value)
                for column, value in zip(columns, eos_values)
            ]
            bounds = bounds + np.arange(len(bounds))
        return [arrays.list_array(column, bounds) for column in columns]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        id_lists = (row.values.to_numpy().tolist() for row in ids)
        return pa.array(
            [self._library.decode(row_ids) if row_ids else "" for row_ids in id_lists],
            pa.string(),
        )

    def _segment(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Segment normalised texts, returning piece ids, byte sizes and per-text piece offsets."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._words_are_independent:
            marks = np.flatnonzero(data == SPACE_MARK[0])
            marks = marks[
                (data[marks + 1] == SPACE_MARK[1]) & (data[marks + 2] == SPACE_MARK[2])
            ]
            is_boundary[marks], is_boundary[marks + len(SPACE_MARK)] = True, False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = (
            arrays.binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        )
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(
            self._segmenter.encode(distinct_words, num_threads=1), pa.list_(pa.int32())
        )
        flat_ids = ids.values.to_numpy()
        id_offsets = ids.offsets.to_numpy()
        sizes = self._sizes[flat_ids]
        unk_indices = np.flatnonzero(flat_ids == self._library.unk_id())
        for word_idx in np.unique(
            np.searchsorted(id_offsets, unk_indices, "right") - 1
        ):
            pieces = self._segmenter.encode_as_pieces(distinct_words[word_idx])
            sizes[id_offsets[word_idx] : id_offsets[word_idx + 1]] = [
                len(piece.encode()) for piece in pieces
            ]
        word_indices = words.indices.to_numpy()
        counts = np.diff(id_offsets)[word_indices]
        indices = arrays.expand_ranges(id_offsets[word_indices], counts)
        return (
            flat_ids[indices],
            sizes[indices],
            arrays.lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)],
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialised protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field, wire_type = divmod(read_varint(), 8)
        yield field, (
            stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )
