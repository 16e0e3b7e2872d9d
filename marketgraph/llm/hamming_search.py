"""Exact k-NN search over binary codes by incremental multi-index hashing (Norouzi et al., 2014).

Each code is split into ``m`` segments and indexed by each one. Codes within ``m * (r + 1) - 1``
bits of a query differ from it by at most ``r`` bits in some segment. Each pass therefore increases
the probe radius by one bit and verifies the candidates, and a query is complete once its farthest
neighbour is within that distance.

Buckets are partitioned into cells by their high bits, and a query is shuffled only to the cells
within its radius. Skewed cells are salted into parts, and probes are streamed against each part
without being buffered.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.llm import arrays, documents, vectors
from marketgraph.operators.ordering import top_per_group
from marketgraph.operators.skew import lookup_join, get_shuffle_partitions

_MATCH_SCHEMA = "code binary, vec_id bigint, distance int"
_MAX_LOW_BITS = 16
_SEARCH_BATCH_SIZE = 1 << 19


class _Segment(NamedTuple):
    """A bit range of a code. The high bits select a cell and the ``low`` bits a bucket in it."""

    number: int
    start: int
    width: int
    low: int

    def places(self, radius: int) -> Column:
        """Return the cells within ``radius`` of ``code``, each with its remaining bit flips."""
        first_byte = self.start // 8
        last_byte = (self.start + self.width - 1) // 8
        raw_value = F.conv(
            F.hex(F.substring("code", first_byte + 1, last_byte - first_byte + 1)),
            16,
            10,
        )
        trailing_bits = 8 * (last_byte + 1) - self.start - self.width
        value = F.shiftright(raw_value.cast("bigint"), trailing_bits) % (
            1 << self.width
        )
        masks = [
            mask
            for n in range(radius + 1)
            for mask in _flip_masks(self.width - self.low, n)
        ]
        base_cell = F.shiftright(value, self.low) + (self.number << 32)
        return F.transform(
            F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})"),
            lambda mask: F.struct(
                base_cell.bitwiseXOR(mask).alias("cell"),
                (value % (1 << self.low)).alias("bucket"),
                F.lit(self.low).alias("low"),
                (radius - F.bit_count(mask)).alias("flips"),
            ),
        )


def nearest_codes(
    codes: DataFrame, queries: DataFrame, k: int = 10, cell_rows: int = 8192
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours by Hamming distance, excluding itself.

    Both inputs need a ``vec_id`` and a binary ``code``; other columns are ignored. The output has
    ``query_id``, ``rank``, ``vec_id`` and ``distance``, with ties broken by the smaller id. If there
    are fewer than ``k`` neighbours, all are returned, and an empty input gives an empty result.

    Rows with nulls are dropped, as are codes that are empty or not of the most common length.
    Rows are deduplicated by id, keeping the smallest code. ``cell_rows`` is the number of codes a
    task holds in memory; it does not affect the result.
    """
    workspace = documents.Workspace(codes.sparkSession, "hamming")
    code_bytes, _ = vectors.most_common_size(
        _filter_valid_codes(codes), F.length("code")
    )
    codes, queries = (
        vectors.deduplicate_by_id(
            _filter_valid_codes(df).filter(F.length("code") == code_bytes), "code"
        )
        for df in (codes, queries)
    )
    # Search for k + 1, as a query may match itself. Further duplicates of a code can't rank in those.
    candidates = top_per_group(codes, ["code"], ["vec_id"], k + 1, "copy").drop("copy")
    candidates, num_candidates = workspace.save_counting(candidates)
    max_rank = min(k + 1, num_candidates)
    segments = _plan_segments(8 * code_bytes, num_candidates, cell_rows)
    entries = _assign_cells(candidates, segments, 0).withColumn("flips", F.lit(-1))
    num_parts = F.ceil(F.count("*") / cell_rows).alias("parts")
    cells = workspace.save(entries.groupBy("cell").agg(num_parts))
    salt = F.pmod(F.xxhash64("vec_id"), "parts")
    entries = workspace.save(
        lookup_join(entries, cells, ["cell"]).withColumn("part", salt)
    )

    queries = workspace.save(queries)
    # A query's last row bounds its distances. Until it has enough matches, that row is a sentinel
    # whose distance is one more than the maximum.
    neighbours = queries.select("code").distinct()
    neighbours = neighbours.selectExpr(
        "code", "bigint(NULL) vec_id", f"{8 * code_bytes + 1} distance", "1 rank"
    )
    is_pending = is_last = F.col("vec_id").isNull() | (F.col("rank") == max_rank)
    rank = F.dense_rank().over(Window.partitionBy("code").orderBy("distance", "vec_id"))
    radius, remaining = 0, num_candidates
    while remaining:
        pending = neighbours.filter(is_pending).select(
            "code", F.col("distance").alias("bound")
        )
        probes = _assign_cells(pending, segments, radius).filter(
            F.col("flips") <= F.col("low")
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        verified = (
            lookup_join(probes, cells, ["cell"])
            .withColumn("part", all_salts)
            .unionByName(entries, allowMissingColumns=True)
            .repartition(get_shuffle_partitions(codes), "cell", "part")
            .sortWithinPartitions("cell", "part", "flips")
            .mapInArrow(partial(_search_cells, k=max_rank), _MATCH_SCHEMA)
        )
        # Matches found via several segments share a rank, and are deduplicated after the rank filter.
        ranked = neighbours.drop("rank").union(verified).withColumn("rank", rank)
        radius += 1
        is_pending = is_last & (F.col("distance") >= len(segments) * radius)
        top_matches, metrics = workspace.save_measuring(
            ranked.filter(F.col("rank") <= max_rank).distinct(),
            remaining=F.count_if(is_pending),
        )
        workspace.discard(neighbours)
        neighbours = top_matches
        remaining = metrics["remaining"]

    matches = lookup_join(
        queries.withColumnRenamed("vec_id", "query_id"), neighbours, ["code"]
    )
    non_self_matches = matches.filter(F.col("vec_id") != F.col("query_id"))
    ranked = top_per_group(
        non_self_matches, ["query_id"], ["distance", "vec_id"], k, "rank"
    )
    return workspace.finish(ranked.select("query_id", "rank", "vec_id", "distance"))


def _filter_valid_codes(df: DataFrame) -> DataFrame:
    return (
        df.select(F.col("vec_id").cast("bigint"), "code")
        .dropna()
        .filter(F.length("code") > 0)
    )


def _plan_segments(num_bits: int, num_rows: int, cell_rows: int) -> list[_Segment]:
    """Plan segments of about ``log2(num_rows)`` bits, so that each bucket holds a few rows."""
    num_segments = max(
        round(num_bits / math.log2(max(num_rows, 256))), math.ceil(num_bits / 32)
    )
    high_bits = math.ceil(math.log2(max(num_rows / cell_rows, 1)))
    bit_ranges = pairwise(num_bits * n // num_segments for n in range(num_segments + 1))
    return [
        _Segment(
            index,
            start,
            end - start,
            min(max(end - start - high_bits, 0), _MAX_LOW_BITS),
        )
        for index, (start, end) in enumerate(bit_ranges)
    ]


def _assign_cells(df: DataFrame, segments: list[_Segment], radius: int) -> DataFrame:
    return df.select(
        "*", F.inline(F.concat(*(segment.places(radius) for segment in segments)))
    )


def _flip_masks(num_bits: int, flips: int) -> list[int]:
    return [
        sum(set_bits)
        for set_bits in combinations([1 << bit for bit in range(num_bits)], flips)
    ]


def _words(codes: pa.Array) -> np.ndarray:
    data = arrays.raw_bytes(codes)[0].reshape(len(codes), -1)
    return np.pad(data, ((0, 0), (0, -data.shape[1] % 8))).view(np.uint64)


def _search_cells(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Search each cell part. Its entries must come first, then its probes sorted by ``flips``."""
    current_key = None
    entries = []
    bucket_table = None
    for batch in batches:
        cell, part, flips = (
            batch[name].to_numpy() for name in ("cell", "part", "flips")
        )
        boundaries = np.unique(
            np.concatenate(
                [arrays.run_boundaries(column) for column in (cell, part, flips)]
            )
        )
        for start, end in pairwise(boundaries):
            if (cell[start], part[start]) != current_key:
                current_key = (cell[start], part[start])
                entries = []
                bucket_table = None
            if flips[start] < 0:
                entries.append(batch[start:end])
            elif entries:
                bucket_table = bucket_table or _BucketTable(pa.concat_batches(entries))
                yield from bucket_table.probe(batch[start:end], flips[start], k)


class _BucketTable:
    """An in-memory hash table for one part of a cell."""

    def __init__(self, entries: pa.RecordBatch) -> None:
        entries = entries.sort_by("bucket")
        self._bits = entries["low"][0].as_py()
        self._ids = entries["vec_id"].to_numpy()
        self._codes = _words(entries["code"])
        self._sizes = np.bincount(
            entries["bucket"].to_numpy(), minlength=1 << self._bits
        )
        self._starts = arrays.lengths_to_offsets(self._sizes)

    def probe(
        self, probes: pa.RecordBatch, flips: int, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each probe's top ``k`` entries within its bound, from buckets ``flips`` bits away."""
        masks = np.array(_flip_masks(self._bits, flips))
        max_probe_cost = len(masks) + min(
            len(self._ids), len(masks) * self._sizes.max()
        )
        for row_slice in arrays.slice_by_size(
            np.full(len(probes), max_probe_cost), _SEARCH_BATCH_SIZE
        ):
            chunk = probes[row_slice]
            buckets = chunk["bucket"].to_numpy()[:, None] ^ masks
            sizes = self._sizes[buckets]
            entry_idx = arrays.expand_ranges(
                self._starts[buckets].ravel(), sizes.ravel()
            )
            probe_idx = np.repeat(np.arange(len(chunk)), sizes.sum(axis=1))
            diff_bits = _words(chunk["code"])[probe_idx] ^ self._codes[entry_idx]
            distance = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int32)
            hits = np.flatnonzero(distance <= chunk["bound"].to_numpy()[probe_idx])
            hits = hits[
                np.lexsort(
                    (self._ids[entry_idx[hits]], distance[hits], probe_idx[hits])
                )
            ]
            top_k = hits[
                np.arange(len(hits)) - np.searchsorted(probe_idx[hits], probe_idx[hits])
                < k
            ]
            columns = [
                chunk["code"].take(probe_idx[top_k]),
                self._ids[entry_idx[top_k]],
                distance[top_k],
            ]
            yield pa.record_batch(columns, ["code", "vec_id", "distance"])
