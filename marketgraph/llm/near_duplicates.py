"""Cluster near-duplicate documents using weighted MinHash.

Exact duplicates are removed first. The remaining TF-IDF shingle vectors are sketched with improved
consistent weighted sampling (Ioffe, 2010). Two texts share an edge if they match on an LSH band and
their exact weighted Jaccard similarity meets the threshold. Each connected component is a class.

Candidate pairs are never materialized. The most typical text in each bucket is its leader, and each
task processes a leader with a bounded partition of its candidates, skipping texts that are already
connected. A cluster of near duplicates therefore costs one comparison per member. Candidates not
connected to their leader are then compared with its other partitions, so salting loses no edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgraph.algorithms.structure import label_connected_components
from marketgraph.llm import arrays, documents
from marketgraph.llm.shingles import ShingledCorpus
from marketgraph.operators.skew import lookup_join, get_shuffle_partitions

# Fixed overhead per text, in shingles. This also bounds the number of texts in a partition.
_TEXT_OVERHEAD = 200
_FEATURE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the defaults, a pair at the threshold has a 1 in 14,000 chance of matching on no band.
    ``part_shingles`` bounds memory per task and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_samples: int = 5
    seed: int = 0
    part_shingles: int = 500_000


def duplicate_classes(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_key``, ``doc_id``, ``class_id``, ``class_size`` and ``is_kept`` per document.

    The class id is the smallest document id in the class, and that document is kept. Null and empty
    texts are duplicates of each other; other texts with no words match only exact duplicates. Texts
    are never truncated. Duplicate rows produce one row, and empty input produces an empty result.
    """
    workspace = documents.Workspace(docs.sparkSession, "near-duplicates")
    digest = F.unhex(F.sha2(documents.text(), 256)).alias("digest")
    hashed_texts = docs.select(
        digest, documents.text(), F.octet_length(documents.text()).alias("size")
    )
    unique_texts = documents.compress_texts(hashed_texts).dropDuplicates(["digest"])
    corpus = ShingledCorpus(unique_texts, method.shingle_words, workspace)
    vectors = workspace.save(corpus.vectors(method.threshold))
    edges = _find_duplicate_edges(vectors, method, workspace).withColumn(
        "weight", F.lit(1)
    )
    class_key = F.struct(F.coalesce("group", "text_id").alias("number"), "depth")
    class_by_digest = (
        corpus.numbering()
        .join(
            label_connected_components(edges, workspace),
            F.col("text_id") == F.col("node_id"),
            "left",
        )
        .select("digest", class_key.alias("group"))
    )
    doc_digests = docs.select(documents.doc_key(), digest).distinct()
    members = workspace.save(
        lookup_join(doc_digests, class_by_digest, ["digest"]).drop("digest")
    )
    canonical_key = F.min(F.struct(F.isnull("doc_key.doc_id"), "doc_key"))["doc_key"]
    classes = members.groupBy("group").agg(
        canonical_key.alias("first"), F.count("*").alias("class_size")
    )
    return workspace.finish(
        lookup_join(members, classes, ["group"]).select(
            "doc_key",
            "doc_key.doc_id",
            F.col("first.doc_id").alias("class_id"),
            "class_size",
            (F.col("doc_key") == F.col("first")).alias("is_kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per class from :func:`duplicate_classes`, preserving its columns."""
    canonical_keys = duplicate_classes(docs, method).filter("is_kept")
    canonical_docs = documents.with_doc_key(docs).join(
        canonical_keys, "doc_key", "left_semi"
    )
    return canonical_docs.dropDuplicates(["doc_key"]).select("row.*")


class WeightedSampler:
    """Weighted MinHash sampler whose collision probability is the weighted Jaccard similarity."""

    def __init__(self, num_samples: int, seed: int) -> None:
        indices = np.arange(1, 5 * num_samples + 1, dtype=np.uint64)
        hashes = arrays.combine_hashes(np.full(1, seed, np.uint64), indices)
        self._multipliers = (hashes | 1).astype(np.uint32).reshape(5, 1, num_samples)

    def sample(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of the selected feature and its quantized log weight for each sample."""
        columns = np.arange(self._multipliers.shape[2])
        min_scores = np.full(len(columns), np.inf)
        signature = np.zeros(len(columns), np.uint64)
        for start in range(0, len(features), _FEATURE_BATCH_SIZE):
            batch = slice(start, start + _FEATURE_BATCH_SIZE)
            stride, cost, shift = self._variates(features[batch])
            step = np.floor(
                np.log(weights[batch], dtype=np.float32)[:, None] / stride + shift
            )
            score = np.log(cost) - stride * (step - shift + 1)
            best_idx = score.argmin(axis=0)
            best_steps = step[best_idx, columns].astype(np.int64).view(np.uint64)
            improved = score[best_idx, columns] < min_scores
            signature[improved] = arrays.combine_hashes(
                features[batch][best_idx], best_steps
            )[improved]
            min_scores = np.minimum(min_scores, score[best_idx, columns])
        return signature

    def _variates(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return two Gamma(2, 1) variates and one uniform, deterministic per feature and sample."""
        seeds = arrays.combine_hashes(
            features, np.arange(5, dtype=np.uint64)[:, None]
        ).astype(np.uint32)
        uniform = (
            ((seeds[:, :, None] * self._multipliers >> 8) | 1)
            .view(np.int32)
            .astype("f4")
        )
        uniform *= 2.0**-24
        return (
            -np.log(uniform[0] * uniform[1]),
            -np.log(uniform[2] * uniform[3]),
            uniform[4],
        )


def _band_keys(
    batches: Iterator[pa.RecordBatch], method: MinHash
) -> Iterator[pa.RecordBatch]:
    sampler = WeightedSampler(method.bands * method.band_samples, method.seed)
    sample_indices = np.arange(method.bands * method.band_samples, dtype=np.uint64)
    for batch in batches:
        keys = np.empty((len(batch), method.bands), np.uint64)
        for row, total in enumerate(batch["total"].to_pylist()):
            features = np.frombuffer(batch["shingles"][row].as_buffer(), np.uint64)
            weights = np.frombuffer(batch["weights"][row].as_buffer(), np.float32)
            # Shingles unique to this text can never produce a collision, so replacing them with one
            # feature of their summed weight preserves the collision probability.
            if (unique_weight := total - weights.sum(dtype=float)) > 0.5:
                unique_hash = arrays.combine_hashes(
                    features.sum(keepdims=True), np.array([total]).view(np.uint64)
                )
                features = np.append(features, unique_hash)
                weights = np.append(weights, unique_weight)
            samples = arrays.combine_hashes(
                sampler.sample(features, weights), sample_indices
            )
            keys[row] = samples.reshape(method.bands, -1).sum(axis=1)
        offsets = np.arange(len(batch) + 1) * method.bands
        buckets = arrays.list_array(keys.view(np.int64).ravel(), offsets)
        yield pa.record_batch({"text_id": batch["text_id"], "buckets": buckets})


def _find_duplicate_edges(
    vectors: DataFrame, method: MinHash, workspace: documents.Workspace
) -> DataFrame:
    """Return enough ``src, dst`` text id edges to connect every verified candidate pair."""
    num_partitions = get_shuffle_partitions(vectors)
    sketches = workspace.save(
        vectors.repartition(num_partitions, "text_id").mapInArrow(
            partial(_band_keys, method=method), "text_id bigint, buckets array<bigint>"
        )
    )
    texts = vectors.join(sketches, "text_id")

    def verify_candidates(assignments: DataFrame, *group_keys: str) -> DataFrame:
        partitioned = lookup_join(assignments, texts, ["text_id"]).repartition(
            num_partitions, *group_keys
        )
        return partitioned.groupBy(*group_keys).applyInArrow(
            lambda group: _union_similar_candidates(group, method.threshold),
            "leader bigint, text_id bigint, load bigint, root bigint, was bigint",
        )

    candidates = workspace.save(
        _salt_candidates(workspace.save(_bucket_candidates(texts)), "part", method)
    )
    leaders = (
        candidates.select("leader", "part")
        .distinct()
        .withColumn("text_id", F.col("leader"))
    )
    assignments = candidates.unionByName(leaders, allowMissingColumns=True)
    assignments = assignments.withColumns(
        {"root": F.col("text_id"), "probes": F.lit(True)}
    )
    local_roots = workspace.save(
        verify_candidates(assignments, "leader", "part")
        .filter(F.col("text_id") != F.col("leader"))
        .drop("was")
    )

    split_candidates = workspace.save(
        _salt_candidates(local_roots, "part", method).filter(F.col("parts") > 1)
    )
    unmatched = _salt_candidates(
        split_candidates.filter(F.col("root") != F.col("leader")), "visit", method
    )
    targets = lookup_join(
        split_candidates, unmatched.select("leader", "visits").distinct(), ["leader"]
    )
    assignments = unmatched.withColumns(
        {"part": _explode_range("parts"), "probes": F.lit(True)}
    ).unionByName(
        targets.withColumns({"visit": _explode_range("visits"), "probes": F.lit(False)})
    )
    cross_edges = verify_candidates(assignments, "leader", "part", "visit").select(
        "was", "root"
    )
    edges = local_roots.select("text_id", "root").union(cross_edges).toDF("src", "dst")
    return edges.filter(F.col("src") != F.col("dst"))


def _bucket_candidates(texts: DataFrame) -> DataFrame:
    """Pair each text with the distinct leaders of its LSH buckets, excluding self-pairs."""
    load = (
        (F.octet_length("shingles") / 8 + _TEXT_OVERHEAD).cast("bigint").alias("load")
    )
    entries = texts.select(
        "text_id", "commonness", load, F.explode("buckets").alias("bucket")
    )
    leaders = (
        entries.groupBy("bucket")
        .agg(F.max(F.struct("commonness", "text_id"))["text_id"].alias("leader"))
        .filter(F.count("*") > 1)
    )
    candidates = lookup_join(entries, leaders, ["bucket"]).filter(
        F.col("leader") != F.col("text_id")
    )
    return candidates.select("leader", "text_id", "load").distinct()


def _salt_candidates(
    candidates: DataFrame, salt_col: str, method: MinHash
) -> DataFrame:
    """Add a salt ``salt_col`` and per-leader salt count ``{salt_col}s`` to bound partition size."""
    num_salts = F.ceil(F.sum("load") / method.part_shingles).alias(f"{salt_col}s")
    with_counts = lookup_join(
        candidates, candidates.groupBy("leader").agg(num_salts), ["leader"]
    )
    return with_counts.withColumn(
        salt_col, F.pmod(F.xxhash64("text_id"), f"{salt_col}s")
    )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _union_similar_candidates(candidates: pa.Table, threshold: float) -> pa.Table:
    """Merge the ``root`` labels of similar pairs in which at least one row has ``probes`` set."""
    shingles, offsets = arrays.raw_bytes(candidates["shingles"].combine_chunks())
    weights = arrays.raw_bytes(candidates["weights"].combine_chunks())[0].view(
        np.float32
    )
    feature_ids = (
        pa.array(shingles.view(np.uint64)).dictionary_encode().indices.to_numpy()
    )
    starts = offsets[:-1] // 8
    lengths = np.diff(offsets) // 8
    buckets = (
        candidates["buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(candidates), -1)
    )
    totals = candidates["total"].to_numpy()
    roots = candidates["root"].to_numpy().copy()
    leader = candidates["leader"][0].as_py()
    probe_weights = np.zeros(len(feature_ids), np.float32)
    unvisited = np.ones(len(candidates), bool)
    order = np.argsort(-candidates["commonness"].to_numpy())
    for probe in order[candidates["probes"].to_numpy()[order]]:
        unvisited[probe] = False
        targets = np.flatnonzero(unvisited & (roots != roots[probe]))
        targets = targets[(buckets[targets] == buckets[probe]).any(axis=1)]
        if not len(targets):
            continue
        probe_slice = slice(starts[probe], starts[probe] + lengths[probe])
        target_positions = arrays.expand_ranges(starts[targets], lengths[targets])
        probe_weights[feature_ids[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(
            weights[target_positions], probe_weights[feature_ids[target_positions]]
        )
        probe_weights[feature_ids[probe_slice]] = 0
        intersection = np.add.reduceat(
            min_weights, arrays.lengths_to_offsets(lengths[targets])[:-1], dtype=float
        )
        matches = targets[
            intersection >= threshold * (totals[probe] + totals[targets] - intersection)
        ]
        merged_roots = np.append(roots[matches], roots[probe])
        roots[np.isin(roots, merged_roots)] = (
            leader if leader in merged_roots else merged_roots.min()
        )
    result = candidates.select(["leader", "text_id", "load"])
    return result.append_column("root", [roots]).append_column(
        "was", candidates["root"]
    )
