"""Remove duplicate substrings from a corpus using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one machine, so it is partitioned into subtrees
(Mansour et al., "ERA: efficient serial and parallel suffix tree construction", 2011):

1. Count prefixes of 1, 2, 4, ... words. Assign each suffix to the subtree of its shortest prefix
   that is not a heavy hitter, and hash-partition the subtrees into groups of a target size.
2. Each task builds one group's subtrees from the actual words. Each sufficiently deep internal
   node, extended to the left for as long as its leaves match, is a maximal repeat.

The trees are sparse. Each window of ``min_words`` selects a minimiser as its anchor, based only on
its own words (Roberts et al., "Reducing storage requirements for biological sequence comparison",
2004). Identical windows select the same anchor and adjacent windows usually do, so about one suffix
in fourteen is enough to find every repeat.

Very common n-grams are excluded as minimisers so that boilerplate does not skew one group. A window
with only such n-grams is used as its own suffix, whose prefix may extend to the whole window. If
that is still heavy, its count proves it is a duplicate, and its leaves need not be co-located.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.llm import arrays, documents
from marketgraph.operators.skew import get_shuffle_partitions

# Caps the heavy prefix broadcast at 32 MB. Prefixes beyond the cap only make their groups larger.
MAX_HEAVY_PREFIXES = 4_000_000
_TEXT_BYTES_PER_LEAF = 90

# A leaf stores the ``words`` of all windows sharing an anchor: ``before`` words of left context,
# then the suffix. ``head`` is a hash of the suffix's first words. Known duplicates store no words.
_LEAF_SCHEMA = pa.schema(
    {
        "doc_key": arrays.DOC_KEY,
        "start": pa.int32(),
        "before": pa.int32(),
        "head": pa.uint32(),
        "words": pa.string(),
    }
)
_REPEAT_SCHEMA = f"doc_key {documents.KEY_TYPE}, start bigint, end bigint"
_CLEANED_SCHEMA = (
    "text string, n_words bigint, n_removed bigint, "
    "repeats array<struct<start: bigint, end: bigint>>"
)


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 35, group_bytes: int = 8 << 20
) -> DataFrame:
    """Remove every substring of at least ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences, including those
    within one document, are removed with their trailing whitespace. Adds ``n_words``, ``n_removed``
    and ``repeats`` (the removed word ranges, end exclusive). ``group_bytes`` is the target number
    of corpus bytes per group of subtrees and does not affect the result.

    All rows are returned, and an empty input produces an empty result. Null texts become empty
    strings. Texts are searched in full regardless of length. Duplicate rows count as duplicates of
    each other, so the matching windows are removed from both.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    ranges = find_duplicate_substrings(docs, min_words, group_bytes)
    ranges_by_doc = documents.Workspace(docs.sparkSession, "repeats").save(
        ranges.groupBy("doc_key").agg(
            F.collect_set(F.struct("start", "end")).alias("repeats")
        )
    )
    joined = documents.with_doc_key(docs.drop("repeats")).join(
        ranges_by_doc, "doc_key", "left"
    )
    return documents.annotate(
        joined.select("row.*", "repeats"), _CLEANED_SCHEMA, lambda: _remove_spans
    )


def find_duplicate_substrings(
    docs: DataFrame, min_words: int, group_bytes: int
) -> DataFrame:
    """Return possibly overlapping word ranges (``doc_key, start, end``) covering all duplicates."""
    texts = docs.select(documents.doc_key(), documents.text())
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_groups = max(get_shuffle_partitions(docs), math.ceil(total_bytes / group_bytes))
    # A prefix is heavy if its leaves could fill a quarter of a group.
    threshold = max(16, total_bytes // num_groups // _TEXT_BYTES_PER_LEAF // 4)
    count_prefixes = partial(
        _frequent_prefixes,
        min_words=min_words,
        floor_per_byte=threshold / total_bytes / 2,
    )
    top_prefixes = (
        texts.select("text")
        .mapInArrow(count_prefixes, "prefix bigint, suffixes bigint")
        .groupBy("prefix")
        .agg(F.sum("suffixes").alias("suffixes"))
        .filter(F.col("suffixes") > threshold)
        .orderBy(F.desc("suffixes"))
        .limit(
            min(
                MAX_HEAVY_PREFIXES,
                total_bytes * (min_words.bit_length() + 1) // threshold,
            )
        )
    )
    heavy_prefixes = np.sort(
        top_prefixes.toArrow()["prefix"].to_numpy().view(np.uint64)
    )
    broadcast_prefixes = docs.sparkSession.sparkContext.broadcast(heavy_prefixes)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches):
            yield _partition_suffixes(
                chunk, min_words, broadcast_prefixes.value, num_groups
            )

    def find_group_repeats(group: pa.Table) -> pa.Table:
        return _maximal_repeats(
            arrays.deserialise_batches(group["leaves"], _LEAF_SCHEMA), min_words
        )

    leaves = texts.mapInArrow(partition_batches, "group int, leaves binary")
    return documents.group_by_partition_id(leaves, "group").applyInArrow(
        find_group_repeats, _REPEAT_SCHEMA
    )


class SuffixTree:
    """A compacted trie of suffixes, each given as a row of word ids with a unique terminator.

    Stored as a suffix array and an LCP array: the leaves in order, and the depth of the lowest
    common ancestor of each adjacent pair. An internal node of depth ``d`` is a maximal range of
    leaves with no LCP value below ``d`` between them (Abouelhoda et al., 2004).
    """

    def __init__(self, suffixes: np.ndarray) -> None:
        self.leaves = np.argsort(
            suffixes.view(f"V{suffixes.shape[1] * suffixes.itemsize}").ravel()
        )
        sorted_suffixes = suffixes[self.leaves]
        self.ancestor_depths = np.argmax(
            sorted_suffixes[1:] != sorted_suffixes[:-1], axis=1
        )

    def nodes(self, depth: int) -> np.ndarray:
        """Return the id of the shallowest node at least ``depth`` deep on each suffix's path."""
        node_ids = np.zeros(len(self.leaves), np.int64)
        node_ids[self.leaves[1:]] = np.cumsum(self.ancestor_depths < depth)
        return node_ids


def _frequent_prefixes(
    batches: Iterator[pa.RecordBatch], min_words: int, floor_per_byte: float
) -> Iterator[pa.RecordBatch]:
    """Count prefixes per chunk, pruning counts too low to add up to a heavy prefix."""
    for chunk in arrays.chunks(batches):
        data, offsets = arrays.raw_bytes(chunk["text"])
        words = arrays.find_words(data, offsets)
        remaining = words.remaining()
        prefixes = arrays.ngram_hashes(arrays.hash_words(data, words), min_words)
        for length, hashes in prefixes.items():
            distinct, counts = np.unique(
                hashes[remaining >= length], return_counts=True
            )
            is_frequent = counts >= max(2, floor_per_byte * len(data))
            yield pa.record_batch(
                {
                    "prefix": distinct[is_frequent].view(np.int64),
                    "suffixes": counts[is_frequent],
                }
            )


def _anchor_words(min_words: int) -> int:
    """Return the minimum number of words from an anchor to its window's end, a power of two."""
    return 1 << max(0, min_words.bit_length() - 3)


def _select_minimisers(
    hashes: np.ndarray, is_common: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the position of each window's leftmost minimum uncommon hash, or its start if none."""
    positions = np.arange(len(hashes), dtype=np.uint64)
    sentinel = np.iinfo(np.uint64).max
    minima = np.where(is_common, sentinel, hashes >> 32 << 32 | positions)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima, np.roll(minima, -step))
        covered = covered + step
    return np.where(minima == sentinel, positions, minima & 0xFFFFFFFF).astype(np.int64)


def _partition_suffixes(
    chunk: pa.RecordBatch, min_words: int, heavy_prefixes: np.ndarray, num_groups: int
) -> pa.RecordBatch:
    """Partition anchored suffixes and their words by their shortest non-heavy prefix."""
    is_heavy = partial(
        arrays.look_up,
        heavy_prefixes,
        np.ones(len(heavy_prefixes), bool),
        default=False,
    )
    anchor_words = _anchor_words(min_words)
    data, offsets = arrays.raw_bytes(chunk["text"])
    words = arrays.find_words(data, offsets)
    prefixes = arrays.ngram_hashes(arrays.hash_words(data, words), min_words)
    heads = prefixes[anchor_words]
    windows = np.flatnonzero(words.remaining() >= min_words)
    minimisers = _select_minimisers(
        heads, is_heavy(heads), min_words - anchor_words + 1
    )[windows]
    bounds = arrays.run_boundaries(minimisers)
    anchor = minimisers[bounds[:-1]]
    first = windows[bounds[:-1]]
    last = windows[bounds[1:] - 1]
    doc_idx = np.searchsorted(words.bounds, first, "right") - 1

    partition_key = (
        chunk["doc_key"]
        .field("doc_id")
        .fill_null(0)
        .to_numpy()
        .view(np.uint64)[doc_idx]
    )
    is_known_repeat = np.ones(len(anchor), bool)
    for hashes in prefixes.values():
        is_light = is_known_repeat & ~is_heavy(hashes[anchor])
        partition_key[is_light], is_known_repeat[is_light] = (
            hashes[anchor[is_light]],
            False,
        )
    group_ids = (arrays.mix64(partition_key) % num_groups).astype(np.int32)

    raw, starts = data.tobytes(), words.starts[first]
    spans = np.column_stack(
        [starts, np.where(is_known_repeat, starts, words.ends[last + min_words - 1])]
    )
    numeric_columns = (
        first - words.bounds[doc_idx],
        anchor - first,
        heads[anchor].astype(np.uint32),
    )

    def serialise_leaves(indices: np.ndarray) -> bytes:
        keys = chunk["doc_key"].take(doc_idx[indices])
        texts = [raw[start:end] for start, end in spans[indices].tolist()]
        columns = [keys, *(column[indices] for column in numeric_columns), texts]
        return arrays.pack(pa.record_batch(columns, schema=_LEAF_SCHEMA))

    order = np.lexsort((heads[anchor], group_ids))
    group_bounds = arrays.run_boundaries(group_ids[order])
    payloads = pa.array(
        [serialise_leaves(order[start:end]) for start, end in pairwise(group_bounds)],
        pa.binary(),
    )
    return pa.record_batch(
        {"group": group_ids[order[group_bounds[:-1]]], "leaves": payloads}
    )


def _maximal_repeats(leaves: pa.Table, min_words: int) -> pa.Table:
    """Return the duplicated word range around the anchor of each leaf that contains a repeat."""
    is_known_repeat = pc.equal(leaves["words"], "").to_numpy()
    _, head_idx, head_counts = np.unique(
        leaves["head"], return_inverse=True, return_counts=True
    )
    # A suffix with a unique head diverges too early to be part of a repeat.
    candidates = leaves.filter(~is_known_repeat & (head_counts[head_idx] > 1))
    known_repeats = leaves.filter(is_known_repeat)
    first, last = _repeated_windows(candidates, min_words)
    has_repeat = last >= 0
    repeats = pa.concat_tables([candidates.filter(has_repeat), known_repeats])
    start = repeats["start"].to_numpy()
    return pa.table(
        {
            "doc_key": repeats["doc_key"].combine_chunks(),
            "start": start + np.pad(first[has_repeat], (0, len(known_repeats))),
            "end": start
            + np.pad(last[has_repeat], (0, len(known_repeats)))
            + min_words,
        }
    )


def _repeated_windows(
    leaves: pa.Table, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word offsets of the first and last repeated window in each leaf, or -1 if none.

    Leaves that share a node of depth ``d`` contain a repeat if the preceding ``min_words - d``
    words also match, that is, if they share a node in the tree of their reversed left contexts.
    """
    words = pc.ascii_split_whitespace(
        leaves["words"].cast(pa.large_string()).combine_chunks()
    )
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    bounds = words.offsets.to_numpy()
    anchor_offsets = leaves["before"].to_numpy()
    anchor = bounds[:-1] + anchor_offsets
    terminator = -1 - np.arange(len(leaves), dtype=np.int32)

    def build_tree(offsets: np.ndarray) -> SuffixTree:
        indices = anchor[:, None] + offsets.astype(np.int32)
        in_bounds = (indices >= bounds[:-1, None]) & (indices < bounds[1:, None])
        in_bounds[:, -1] = False
        return SuffixTree(
            np.where(in_bounds, word_ids[indices * in_bounds], terminator[:, None])
        )

    max_context_len = min_words - _anchor_words(min_words)
    suffix_tree = build_tree(np.arange(min_words + 1))
    context_tree = build_tree(-1 - np.arange(max_context_len + 1))
    first, last = np.full((2, len(leaves)), -1)
    for context_len in range(max_context_len + 1):
        node_pairs = suffix_tree.nodes(min_words - context_len) * len(
            leaves
        ) + context_tree.nodes(context_len)
        _, pair_idx, pair_counts = np.unique(
            node_pairs, return_inverse=True, return_counts=True
        )
        is_repeat = pair_counts[pair_idx] > 1
        first[is_repeat] = anchor_offsets[is_repeat] - context_len
        last = np.maximum(last, first)
    return first, last


def _remove_spans(chunk: pa.RecordBatch) -> list:
    data, offsets = arrays.raw_bytes(chunk["text"])
    words = arrays.find_words(data, offsets)
    ranges = chunk["repeats"].flatten()
    base = np.repeat(words.bounds[:-1], chunk["repeats"].value_lengths().fill_null(0))
    start_counts, end_counts = (
        np.bincount(
            base + ranges.field(name).to_numpy(), minlength=len(words.starts) + 1
        )
        for name in ("start", "end")
    )
    removed = arrays.runs(np.cumsum(start_counts - end_counts)[:-1] > 0, words.bounds)
    doc_idx = removed.owners()
    starts = words.starts[removed.starts]
    ends = np.minimum(
        np.append(words.starts, len(data))[removed.ends], offsets[doc_idx + 1]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    cleaned_data = data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    cleaned_offsets = offsets - arrays.lengths_to_offsets(ends - starts)[removed.bounds]
    merged_ranges = pa.StructArray.from_arrays(
        [removed.starts - words.bounds[doc_idx], removed.ends - words.bounds[doc_idx]],
        ["start", "end"],
    )
    return [
        arrays.binary_array(cleaned_data, cleaned_offsets).view(pa.string()),
        np.diff(words.bounds),
        np.diff(
            arrays.lengths_to_offsets(removed.ends - removed.starts)[removed.bounds]
        ),
        arrays.list_array(merged_ranges, removed.bounds),
    ]
