"""Pack documents into training sequences, grouping similar documents together.

Each document's hashed token counts are projected to a few dimensions and mapped to a Hilbert curve
index. Documents are range-sorted by that index, concatenated and split at every multiple of the
sequence length. Only the final sequence can be shorter.

Only ids and lengths are sorted. Tokens are computed once, materialized and joined back afterwards.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.llm import arrays, documents
from marketgraph.llm.token_ids import Encoder
from marketgraph.operators.ordering import add_running_aggregates, running_sum

DIMENSIONS, BITS = 6, 10
_HASHED_FEATURES = 1024
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, curve_key bigint, ids binary"
)


def pack(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each and split them into pieces that fill sequences.

    Each piece covers ``length`` of the ``doc_tokens`` tokens in ``doc_id``, beginning at ``start``,
    and is placed at ``offset`` in ``sequence_id``. ``ids`` stores them as little-endian uint32.
    ``tokenizer_path`` points to a ``tokenizers`` definition and is read on the driver.

    A null or empty text produces only the end id. A long text spans as many sequences as needed.
    Ties on the Hilbert index are broken by ascending id, nulls first, so the result does not depend
    on partitioning. Duplicate rows are packed separately, and empty input produces no pieces.
    """
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    if length < 1 or not 0 <= end_id <= np.iinfo(encoder.dtype).max:
        raise ValueError(
            "the length must be positive, and the end id fit the tokenizer's ids"
        )
    workspace = documents.Workspace(docs.sparkSession, "packing")
    encoded = docs.select(documents.doc_key(), documents.text()).mapInArrow(
        partial(_encode, encoder=encoder, end_id=end_id),
        f"doc_key {documents.KEY_TYPE}, curve_key bigint, doc_tokens bigint, ids binary",
    )
    tokens = workspace.save(encoded.withColumn("row", F.monotonically_increasing_id()))
    sorted_docs = workspace.save(
        tokens.drop("ids")
        .orderBy("curve_key", "doc_key.doc_id", "doc_key.text_hash", "row")
        .select("row", "doc_tokens")
        .withColumns(
            {"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    aggregates = {"position": running_sum("doc_tokens")}
    with_positions = add_running_aggregates(
        sorted_docs, [], ["place"], F.col("range"), aggregates, inclusive=False
    )
    positions = workspace.save(with_positions.select("row", "position"))
    workspace.discard(sorted_docs)
    split_batches = partial(_split_into_pieces, length=length, dtype=encoder.dtype)
    return tokens.join(positions, "row", "left").mapInArrow(
        split_batches, _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 4096) -> DataFrame:
    """Return each sequence's ``n_tokens``, ``ids``, and per-piece ``doc_ids`` and ``offsets``.

    A short sequence is padded to ``length``, unless its own length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        length - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(token_ids, padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index for each row of coordinates (Skilling, 2004)."""
    axes = points.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


def _project_to_grid(
    ids: np.ndarray, offsets: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Project each document's hashed, sqrt-scaled and normalised token counts onto the grid.

    Sums are over integers, so a document's coordinates do not depend on other rows in its chunk.
    """
    feature_ids = (
        arrays.mix64(np.arange(vocab_size, dtype=np.uint64)) % _HASHED_FEATURES
    )
    rows = np.arange(len(offsets) - 1, dtype=np.int32)
    flat_indices = (
        np.repeat(rows * _HASHED_FEATURES, np.diff(offsets))
        + feature_ids.astype(np.int32)[ids]
    )
    counts = np.bincount(flat_indices, minlength=len(rows) * _HASHED_FEATURES)
    vectors = np.rint(16 * np.sqrt(counts)).reshape(len(rows), -1)
    hashes = arrays.mix64(
        np.arange(1, _HASHED_FEATURES * DIMENSIONS + 1, dtype=np.uint64)
    )
    # Each projection direction has balanced signs, so the component common to all documents cancels.
    signs = np.argsort(hashes.reshape(-1, DIMENSIONS), axis=0) % 2 * 2.0 - 1
    points = (
        vectors @ signs / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    )
    return ((1 + np.tanh(points)) / 2 * (2**BITS - 1)).astype(np.int64)


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches):
        ids, offsets = encoder.encode(chunk["text"])
        offsets_with_eos = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_key": chunk["doc_key"],
                "curve_key": hilbert_keys(
                    _project_to_grid(ids, offsets, encoder.vocabulary), BITS
                ),
                "doc_tokens": np.diff(offsets_with_eos),
                "ids": arrays.binary_array(
                    np.insert(ids, offsets[1:], end_id), offsets_with_eos
                ),
            }
        )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], length: int, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches, "ids"):
        positions = chunk["position"].to_numpy()
        token_counts = chunk["doc_tokens"].to_numpy()
        piece_counts = (
            (positions + token_counts - 1) // length - positions // length + 1
        )
        sequence_ids = arrays.expand_ranges(positions // length, piece_counts)
        doc_idx = np.repeat(np.arange(len(chunk)), piece_counts)
        start = np.maximum(positions[doc_idx], sequence_ids * length)
        end = np.minimum(
            (positions + token_counts)[doc_idx], (sequence_ids + 1) * length
        )
        ids = arrays.raw_bytes(chunk["ids"])[0].view(dtype).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_key"].field("doc_id").take(doc_idx),
                "start": start - positions[doc_idx],
                "length": end - start,
                "doc_tokens": token_counts[doc_idx],
                "sequence_id": sequence_ids,
                "offset": start - sequence_ids * length,
                "curve_key": chunk["curve_key"].take(doc_idx),
                "ids": arrays.binary_array(ids, arrays.lengths_to_offsets(end - start)),
            }
        )
