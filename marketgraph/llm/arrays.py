"""Executor-side helpers to chunk text batches, find and hash words, and serialise for shuffles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

CHUNK_BYTES = 4 << 20
CHUNK_ROWS = 4096
WHITESPACE = b" \t\n\v\f\r"
DOC_KEY = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_CONSTANTS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_boundaries(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the number of keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def look_up(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default
) -> np.ndarray:
    """Return the value of each ``wanted`` key, or ``default`` if absent. ``keys`` must be sorted."""
    if not len(keys):
        return np.full(len(wanted), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], default)


def slice_by_size(sizes, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices with a total size of about ``limit``, without splitting any item."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end_by_size = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        end = min(max(end_by_size, start + 1), start + CHUNK_ROWS)
        yield slice(start, end)
        start = end


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks to limit the memory needed to process ``column``."""
    for batch in batches:
        for row_slice in slice_by_size(np.diff(raw_bytes(batch[column])[1]), limit):
            yield batch[row_slice]
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and value offsets of a string or binary array."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        binary_texts.buffers()[1],
        np.int64,
        len(binary_texts) + 1,
        binary_texts.offset * 8,
    )
    data = np.frombuffer(binary_texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per offset range of a numeric array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per offset range of the values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class TextRanges(NamedTuple):
    """Ranges within concatenated texts. Text ``i`` has the ranges ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each range."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def remaining(self) -> np.ndarray:
        """Return the number of ranges from each range to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )


def runs(mask: np.ndarray, offsets: np.ndarray) -> TextRanges:
    """Find the maximal runs of true values in the mask, split at the given offsets."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    starts = np.flatnonzero(mask > continues_run[:-1])
    return TextRanges(
        starts,
        np.flatnonzero(mask > continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def byte_mask(data: np.ndarray, wanted: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that occur in ``wanted``."""
    table = bytes(byte in wanted for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def find_words(
    data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITESPACE
) -> TextRanges:
    """Return the byte ranges of the words in each text."""
    return runs(~byte_mask(data, separators), offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_CONSTANTS[0]
    values ^= values >> 27
    values *= _MIX_CONSTANTS[1]
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * _HASH_MULTIPLIER + second)


def hash_words(data: np.ndarray, words: TextRanges) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(block_starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        remaining_bytes = (word_ends - block_starts).astype(np.uint64)
        return combine_hashes(
            remaining_bytes,
            uint64_view[block_starts] << (64 - 8 * np.minimum(remaining_bytes, 8)),
        )

    hashes = hash_blocks(words.starts, words.ends)
    long_words = np.flatnonzero(words.ends - words.starts > 8)
    nb_extra_blocks = (words.ends[long_words] - words.starts[long_words] - 1) // 8
    word_indices = np.repeat(long_words, nb_extra_blocks)
    block_starts = words.starts[word_indices] + 8 * expand_ranges(
        np.ones_like(nb_extra_blocks), nb_extra_blocks
    )
    np.add.at(hashes, word_indices, hash_blocks(block_starts, words.ends[word_indices]))
    return hashes


def ngram_hashes(hashes: np.ndarray, max_n: int) -> dict[int, np.ndarray]:
    """Hash the word n-grams at each position, for n = 1, 2, 4, ... and finally ``max_n``.

    N-grams that extend past the end of their text are invalid; callers must exclude them.
    """
    hashes_by_n, n = {1: hashes}, 1
    while n < max_n:
        step = min(n, max_n - n)
        hashes_by_n[n + step] = combine_hashes(
            hashes_by_n[n], np.roll(hashes_by_n[n], -step)
        )
        n += step
    return hashes_by_n


def compress(texts: pa.Array) -> pa.Array:
    """Compress each text independently with Zstandard."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, encoded), pa.binary()
    )


def decompress(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Decompress each text to its UTF-8 bytes."""
    return list(map(zstandard.ZstdDecompressor().decompress, texts.to_pylist()))


def pack(batch: pa.RecordBatch) -> bytes:
    """Serialise a batch to one compressed payload, far cheaper to shuffle than many small rows."""
    return zstandard.compress(batch.serialize(), 1)


def deserialise_batches(payloads: Iterable[pa.Scalar], schema: pa.Schema) -> pa.Table:
    """Deserialise compressed payloads into a table with one batch per payload."""
    buffers = (
        pa.py_buffer(zstandard.decompress(payload.as_buffer())) for payload in payloads
    )
    batches = [pa.ipc.read_record_batch(buffer, schema) for buffer in buffers]
    return pa.Table.from_batches(batches, schema)


def serialise_by_key(
    keys: np.ndarray, batch: pa.RecordBatch
) -> tuple[np.ndarray, pa.Array]:
    """Serialise each run of consecutive rows with the same key, returning the keys and payloads."""
    boundaries = run_boundaries(keys)
    payloads = [pack(batch[start:end]) for start, end in pairwise(boundaries)]
    return keys[boundaries[:-1]], pa.array(payloads, pa.binary())
