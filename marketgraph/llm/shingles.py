"""TF-IDF vectors over word shingles, with exact document frequencies from the whole corpus.

Texts are stored in blocks of a few megabytes. Each block sends its local document frequencies to
the shards, which return global frequencies for shingles found in at least two texts. This
pre-aggregation limits skew: a very common shingle reaches its shard once per block, not per text.

With too many shards, each message would contain only a single shingle. Requests are then routed
through relays (tree aggregation), which sum the counts from many blocks over a wide shingle range
and forward them to the next level.
"""

import math
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.llm import arrays, documents
from marketgraph.operators.skew import get_shuffle_partitions

_SEPARATORS = arrays.WHITESPACE + string.punctuation.encode()
_TEXT_BYTES_PER_SHARD = 8 << 20
# Maximum fan-out: the number of messages a block or relay may split its counts into.
MAX_MESSAGES = 2048
_ASKED = "shard int, asker bigint, counts binary"
_ANSWERED = "asker bigint, counts binary"
_TEXTS = pa.schema({"text": pa.string()})
_COUNTS = pa.schema({"shingle": pa.uint64(), "texts": pa.int64()})
_VECTOR = (
    "text_id bigint, shingles binary, weights binary, total double, commonness double"
)


class ShingledCorpus:
    """Distinct texts, keyed by ``text_id`` and represented as sets of weighted shingles.

    ``texts`` has a ``digest``, a compressed ``text`` and its uncompressed ``size``. Words are
    lower-cased and split on ASCII whitespace or punctuation. A text shorter than the shingle
    length, ``words``, produces a single shingle.
    """

    def __init__(
        self, texts: DataFrame, words: int, workspace: documents.Workspace
    ) -> None:
        texts_with_ids = texts.withColumn("text_id", F.monotonically_increasing_id())
        schema = "block bigint, digests array<binary>, size bigint, texts binary"
        self._blocks, metrics = workspace.save_measuring(
            texts_with_ids.mapInArrow(_blocks, schema),
            texts=F.sum(F.size("digests")),
            size=F.sum("size"),
        )
        self._texts = metrics["texts"] or 0
        self._size = metrics["size"] or 0
        self._words, self._workspace = words, workspace

    def numbering(self) -> DataFrame:
        """Return the mapping from ``digest`` to ``text_id``."""
        exploded = self._blocks.select(
            "block", F.posexplode("digests").alias("place", "digest")
        )
        return exploded.select(
            "digest", (F.col("block") + F.col("place")).alias("text_id")
        )

    def vectors(self, min_shared_fraction: float) -> DataFrame:
        """Return vectors for texts that share at least ``min_shared_fraction`` of their weight.

        Other texts cannot reach that weighted Jaccard similarity with any text. ``shingles``
        (uint64) and ``weights`` (float32) cover only shared shingles; ``total`` is the weight of the
        whole text. Among near-duplicates, ``commonness`` is highest for the original text.
        """
        words, num_texts = self._words, self._texts
        num_tasks = max(
            get_shuffle_partitions(self._blocks),
            math.ceil(self._size / _TEXT_BYTES_PER_SHARD),
        )
        depth = max(1, math.ceil(math.log(num_tasks, MAX_MESSAGES)))
        fan_out = math.ceil(num_tasks ** (1 / depth))
        blocks = self._blocks.select("block", "texts")
        counts = blocks.mapInArrow(
            partial(_count_shingles, words=words, shards=fan_out), _ASKED
        )
        responses = self._workspace.save(
            _document_frequencies(counts, fan_out, fan_out, depth)
        )

        def compute_weights(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            shared_counts = arrays.deserialise_batches(
                block_responses["counts"], _COUNTS
            )
            return _compute_shingle_weights(
                block, shared_counts, words, num_texts, min_shared_fraction
            )

        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("asker"))
        return cogrouped.applyInArrow(compute_weights, _VECTOR)


def tf_idf(term_freq: np.ndarray, doc_freq: np.ndarray, texts: int) -> np.ndarray:
    """Compute sublinear term frequency times a damped inverse document frequency.

    Near-duplicates lower the IDF of exactly the shingles they share. Without the second logarithm,
    similarity within a cluster of near-duplicates would fall as the cluster grows.
    """
    return ((1 + np.log(term_freq)) * (1 + np.log1p(np.log(texts / doc_freq)))).astype(
        np.float32
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.slice_by_size(batch["size"].to_numpy()):
            block = batch[row_slice]
            texts = pa.array(arrays.decompress(block["text"])).view(pa.string())
            yield pa.record_batch(
                {
                    "block": block["text_id"][:1],
                    "digests": [block["digest"].to_pylist()],
                    "size": [pc.sum(block["size"]).as_py()],
                    "texts": [
                        arrays.pack(
                            pa.record_batch([pc.utf8_lower(texts)], schema=_TEXTS)
                        )
                    ],
                }
            )


def _extract_shingles(
    packed: pa.Scalar, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct (shingle, text index) pairs and their counts, sorted by shingle."""
    data, offsets = arrays.raw_bytes(
        arrays.deserialise_batches([packed], _TEXTS)["text"].chunk(0)
    )
    words = arrays.find_words(data, offsets, _SEPARATORS)
    text_idx = words.owners()
    counts = np.diff(words.bounds)
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded = np.zeros(len(text_idx) + length * len(counts), np.uint64)
    positions = np.arange(len(text_idx)) + length * text_idx
    padded[positions] = arrays.hash_words(data, words)
    is_complete = words.remaining() >= np.minimum(counts, length)[text_idx]
    shingle = arrays.ngram_hashes(padded, length)[length][positions[is_complete]]
    text_idx = text_idx[is_complete]
    order = np.argsort(shingle)
    boundaries = arrays.run_boundaries(shingle[order])
    rank = np.repeat(np.arange(len(boundaries) - 1), np.diff(boundaries))
    pairs, term_freq = np.unique(rank << 32 | text_idx[order], return_counts=True)
    return shingle[order[boundaries[pairs >> 32]]], pairs & 0xFFFFFFFF, term_freq


def _document_frequencies(
    requests: DataFrame, shards: int, fan_out: int, depth: int
) -> DataFrame:
    """Return the global document frequencies of each requester's shared shingles."""
    num_relays = fan_out ** (depth - 1)
    task_id = F.col("shard") * num_relays + F.pmod(
        F.xxhash64("asker"), F.lit(num_relays)
    )
    grouped_requests = documents.group_by_partition_id(
        requests.withColumn("task", task_id.cast("int")), "task"
    )
    if depth == 1:
        return grouped_requests.applyInArrow(
            lambda rows: _build_lookup_responses(rows, _sum_counts(rows)), _ANSWERED
        )
    relay_requests = grouped_requests.applyInArrow(
        lambda rows: _build_lookup_requests(
            _sum_counts(rows), rows["task"][0].as_py(), shards * fan_out
        ),
        _ASKED,
    )
    totals = _document_frequencies(relay_requests, shards * fan_out, fan_out, depth - 1)
    grouped_totals = documents.group_by_partition_id(
        totals.withColumn("task", F.col("asker").cast("int")), "task"
    )
    return grouped_requests.cogroup(grouped_totals).applyInArrow(
        lambda rows, responses: _build_lookup_responses(
            rows, arrays.deserialise_batches(responses["counts"], _COUNTS)
        ),
        _ANSWERED,
    )


def _count_shingles(
    batches: Iterator[pa.RecordBatch], words: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, texts in zip(batch["block"].to_pylist(), batch["texts"]):
            shingle = _extract_shingles(texts, words)[0]
            boundaries = arrays.run_boundaries(shingle)
            counts = pa.table(
                [shingle[boundaries[:-1]], np.diff(boundaries)], schema=_COUNTS
            )
            yield from _build_lookup_requests(counts, block, shards).to_batches()


def _build_lookup_requests(counts: pa.Table, asker: int, shards: int) -> pa.Table:
    """Range-partition ``counts``, which must be sorted by shingle, into one request per shard."""
    shingle, doc_freq = (column.to_numpy() for column in counts.columns)
    shard = ((shingle >> 32) * shards >> 32).astype(np.int32)
    shard, packed = arrays.serialise_by_key(
        shard, pa.record_batch([shingle, doc_freq], schema=_COUNTS)
    )
    return pa.table(
        {"shard": shard, "asker": np.full(len(shard), asker), "counts": packed}
    )


def _sum_counts(requests: pa.Table) -> pa.Table:
    counts = arrays.deserialise_batches(requests["counts"], _COUNTS)
    shingle, shingle_idx = np.unique(counts["shingle"].to_numpy(), return_inverse=True)
    doc_freq = np.bincount(shingle_idx, counts["texts"].to_numpy()).astype(np.int64)
    return pa.table([shingle, doc_freq], schema=_COUNTS)


def _lookup_document_frequency(shingle: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Return each shingle's document frequency, defaulting to 1 if it is not in ``totals``."""
    shared = totals.filter(pc.greater(totals["texts"], 1))
    indices = pc.index_in(shingle, shared["shingle"].combine_chunks())
    return shared["texts"].combine_chunks().take(indices).fill_null(1).to_numpy()


def _build_lookup_responses(requests: pa.Table, totals: pa.Table) -> pa.Table:
    requested = arrays.deserialise_batches(requests["counts"], _COUNTS)["shingle"]
    requester_ids = np.repeat(
        requests["asker"].to_numpy(), [len(message) for message in requested.chunks]
    )
    shingle = requested.to_numpy()
    doc_freq = _lookup_document_frequency(shingle, totals)
    is_shared = doc_freq > 1
    responses = pa.record_batch(
        [shingle[is_shared], doc_freq[is_shared]], schema=_COUNTS
    )
    return pa.table(
        list(arrays.serialise_by_key(requester_ids[is_shared], responses)),
        ["asker", "counts"],
    )


def _compute_shingle_weights(
    block: pa.Table,
    shared_counts: pa.Table,
    words: int,
    texts: int,
    min_shared_fraction: float,
) -> pa.Table:
    shingle, text_idx, term_freq = _extract_shingles(block["texts"][0], words)
    doc_freq = _lookup_document_frequency(shingle, shared_counts)
    weight = tf_idf(term_freq, doc_freq, texts)
    total = np.bincount(text_idx, weight).astype(float)
    is_eligible = (total > 0) & (
        np.bincount(text_idx, weight * (doc_freq > 1))
        >= (min_shared_fraction - 1e-9) * total
    )
    is_selected = is_eligible[text_idx] & (doc_freq > 1)
    order = np.flatnonzero(is_selected)[
        np.argsort(text_idx[is_selected], kind="stable")
    ]
    offsets = arrays.lengths_to_offsets(
        np.bincount(text_idx[is_selected], minlength=len(total))[is_eligible]
    )
    return pa.table(
        {
            "text_id": block["block"][0].as_py() + np.flatnonzero(is_eligible),
            "shingles": arrays.binary_array(shingle[order], offsets),
            "weights": arrays.binary_array(weight[order], offsets),
            "total": total[is_eligible],
            "commonness": np.bincount(text_idx, np.log(doc_freq))[is_eligible]
            / np.bincount(text_idx)[is_eligible],
        }
    )
