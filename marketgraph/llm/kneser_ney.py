"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1999), one per language.

The n-grams are of UTF-8 bytes. So the vocabulary is open, every script works without a tokenizer,
and an n-gram is an exact 64-bit key. No count is pruned.

A model is a table, and is never broadcast or collected. To be scored, a block of documents sends
its distinct n-grams to the shards that hold their counts, and gets probabilities back. Shards go by
the last two bytes of the context, and each has a copy of the two lowest orders, so that one shard
can interpolate all orders of an n-gram (Brants et al., "Large language models in machine
translation", 2007).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.llm import arrays, documents
from marketgraph.operators.pruning import build_bitmap_filter
from marketgraph.operators.skew import lookup_join, get_shuffle_partitions

# These two bytes never occur in UTF-8. They stand before and after every text.
START, END = 0xFF, 0xFE

_BLOCK_BYTES = 8 << 20
_ROW_BYTES = 64
_GRAMS_AT_ONCE = 1 << 20
# A model is copied again whenever there are this many more blocks for each of its shards.
_BLOCKS_PER_SHARD = 16
_REQUEST = pa.schema({"gram": pa.int64()})
_ANSWER = pa.schema({"gram": pa.int64(), "surprise": pa.float32()})
_SCORE = (
    f"doc_key {documents.KEY_TYPE}, lang string, n_bytes bigint, "
    "perplexity double, standard_error double"
)


@dataclass(frozen=True)
class LanguageModels:
    """One row per ``lang``, ``length`` and ``gram`` seen, for lengths up to ``order``.

    The probability of a gram's last byte is its ``share`` plus its ``backoff`` times the
    probability under the next shorter context.
    """

    order: int
    table: DataFrame


def train(docs: DataFrame, chosen_ids: DataFrame, order: int = 5) -> LanguageModels:
    """Count the whole texts of all documents whose ``doc_id`` is chosen, apart for each ``lang``.

    A null language is the empty one. Repeated documents count each time, repeated ids once.
    """
    if not 1 <= order <= 7:
        raise ValueError("the order must lie between 1 and 7")
    workspace = documents.Workspace(docs.sparkSession, "kneser-ney")
    ids, chosen = workspace.save_counting(chosen_ids.select(documents.doc_id()))
    texts = docs.select(documents.doc_id(), *_language_text_and_size())
    # Most texts are not chosen, and the bitmap spares them the shuffle.
    likely = documents.compress_texts(texts.filter(build_bitmap_filter(ids, chosen)))
    longest = workspace.save(
        lookup_join(likely, ids, ["doc_id"], "left_semi")
        .mapInArrow(
            partial(_count_ngrams, order=order),
            "lang string, gram bigint, count bigint",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    counts = workspace.save(_adjusted_counts(longest, order))
    context = Window.partitionBy("lang", "length", F.shiftright("gram", 8))
    discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))
    total = F.sum("count").over(context)
    table = lookup_join(counts, _discounts(counts), ["lang", "length"]).select(
        "lang",
        "length",
        "gram",
        ((F.col("count") - discount) / total).alias("share"),
        (F.sum(discount).over(context) / total).alias("backoff"),
    )
    return LanguageModels(order, workspace.finish(table))


def perplexities(
    docs: DataFrame, models: LanguageModels, shard_rows: int = 50_000
) -> DataFrame:
    """Each row's ``doc_key``, ``lang``, ``n_bytes`` and ``perplexity`` per byte and end of text.

    ``standard_error`` is that of the perplexity's logarithm. Both are null in a language without a
    model. ``shard_rows`` is how much of a model one task holds; it never changes the result.
    """
    workspace = documents.Workspace(docs.sparkSession, "perplexity")
    order = models.order
    tasks = get_shuffle_partitions(docs)
    texts = docs.select(documents.doc_key(), *_language_text_and_size())
    shards = models.table.groupBy("lang").agg(
        F.ceil(F.count("*") / shard_rows).alias("shards")
    )
    sizes = texts.groupBy("lang").agg(F.sum(F.col("size") + _ROW_BYTES).alias("bytes"))
    sizes, measured = workspace.save_measuring(
        sizes.join(shards, "lang", "left"), bytes=F.sum("bytes")
    )
    block_bytes = min(_BLOCK_BYTES, math.ceil((measured["bytes"] or 1) / tasks))
    plan = sizes.select(
        "lang", "shards", F.ceil(F.col("bytes") / block_bytes).alias("blocks")
    )

    blocks = (
        lookup_join(documents.compress_texts(texts), plan, ["lang"])
        .withColumn("block", F.pmod(F.xxhash64("doc_key"), "blocks"))
        .repartition(tasks, "lang", "block")
    )
    requests = blocks.groupBy("lang", "block").applyInArrow(
        lambda block: _build_lookup_requests(block, order),
        "lang string, block bigint, copy bigint, shard bigint, grams binary",
    )
    shard = ("lang", "copy", "shard")
    answers = (
        _replicate_to_shards(models.table, plan)
        .repartition(tasks, *shard)
        .groupBy(*shard)
        .cogroup(requests.groupBy(*shard))
        .applyInArrow(
            lambda counts, asked: _lookup_ngrams(counts, asked, order),
            "lang string, block bigint, answers binary",
        )
    )
    answered = blocks.groupBy("lang", "block").cogroup(answers.groupBy("lang", "block"))
    return workspace.finish(
        answered.applyInArrow(
            lambda block, found: _score_block(block, found, order), _SCORE
        )
    )


def _language_text_and_size() -> tuple[Column, Column, Column]:
    size = F.octet_length(documents.text()).cast("bigint").alias("size")
    return F.coalesce("lang", F.lit("")).alias("lang"), documents.text(), size


def _adjusted_counts(longest: DataFrame, order: int) -> DataFrame:
    """All orders. A shorter gram counts the different bytes before it, unless it opens a text."""

    def last_bytes(length: str) -> Column:
        return F.expr(f"gram & (shiftleft(1L, 8 * ({length})) - 1)").alias("gram")

    extended = (
        longest.withColumn(
            "length", F.explode(F.lit(list(range(1, order))).cast("array<int>"))
        )
        .groupBy("lang", "length", last_bytes("length + 1"))
        .agg(F.sum("count").alias("count"))
    )
    opens_text = F.expr("shiftright(gram, 8 * (length - 1))") == START
    shorter = (
        extended.withColumn("gram", last_bytes("length"))
        .groupBy("lang", "length", "gram")
        .agg(F.sum(F.when(opens_text, F.col("count")).otherwise(1)).alias("count"))
    )
    return shorter.unionByName(longest.withColumn("length", F.lit(order)))


def _discounts(counts: DataFrame) -> DataFrame:
    """What counts of 1, 2 and more give up, from the counts of counts; half where those fail."""
    n = {times: F.count_if(F.col("count") == times) for times in (1, 2, 3, 4)}
    ratio = F.try_divide(n[1], n[1] + 2 * n[2])

    def discount(times: int) -> Column:
        estimate = times - (times + 1) * ratio * F.try_divide(n[times + 1], n[times])
        return F.when((estimate > 0) & (estimate < times), estimate).otherwise(
            times / 2
        )

    discounts = F.array(*map(discount, (1, 2, 3))).alias("discounts")
    return counts.groupBy("lang", "length").agg(discounts)


def _shard_of(context, shards):
    """Works alike on columns and on arrays."""
    return context % 65536 * 40503 % 65537 % shards


def _replicate_to_shards(table: DataFrame, plan: DataFrame) -> DataFrame:
    shards = F.col("shards")
    own = F.array(_shard_of(F.shiftright("gram", 8), shards))
    holders = F.when(F.col("length") > 2, own).otherwise(
        F.sequence(F.lit(0), shards - 1)
    )
    last_copy = F.floor((F.col("blocks") - 1) / (shards * _BLOCKS_PER_SHARD))
    return (
        lookup_join(table, plan, ["lang"])
        .withColumn("shard", F.explode(holders))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), last_copy)))
        .drop("shards", "blocks")
    )


def _iter_ngrams(
    rows: pa.Table | pa.RecordBatch, order: int, limit: int
) -> Iterator[tuple]:
    """For some texts at a time, the gram that ends at each byte and end, and the texts' offsets."""
    sizes = rows["size"].to_numpy() + 1
    opening = bytes([START] * (order - 1))
    closing = bytes([END])
    for some in arrays.slice_by_size(sizes, limit):
        texts = arrays.decompress(rows["text"][some])
        framed = bytes(7) + opening + (closing + opening).join(texts) + closing
        ending_at = np.ndarray(len(framed) - 7, ">i8", framed, strides=(1,))
        predicted = np.frombuffer(framed, np.uint8, offset=7) != START
        yield (ending_at & (256**order - 1))[predicted], arrays.lengths_to_offsets(
            sizes[some]
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by("lang")
        edges = arrays.run_boundaries(batch["lang"].to_numpy(zero_copy_only=False))
        for start, end in pairwise(edges):
            for grams, _ in _iter_ngrams(batch[start:end], order, arrays.CHUNK_BYTES):
                gram, count = pc.value_counts(grams).flatten()
                lang = pa.repeat(batch["lang"][start], len(gram))
                yield pa.record_batch({"lang": lang, "gram": gram, "count": count})


def _build_lookup_requests(block: pa.Table, order: int) -> pa.Table:
    number = block["block"][0].as_py()
    shards = block["shards"][0].as_py() or 1
    seen = [pc.unique(grams) for grams, _ in _iter_ngrams(block, order, _GRAMS_AT_ONCE)]
    grams = np.sort(pc.unique(pa.chunked_array(seen)))
    shard = _shard_of(grams >> 8, shards)
    by_shard = np.argsort(shard, kind="stable")
    asked = pa.record_batch([grams[by_shard]], schema=_REQUEST)
    shard, packed = arrays.serialise_by_key(shard[by_shard], asked)
    return pa.table(
        {
            "lang": pa.repeat(block["lang"][0], len(shard)),
            "block": np.full(len(shard), number),
            "copy": np.full(len(shard), number // (shards * _BLOCKS_PER_SHARD)),
            "shard": shard,
            "grams": packed,
        }
    )


def _lookup_ngrams(counts: pa.Table, asked: pa.Table, order: int) -> pa.Table:
    if not len(counts):
        asked = asked[:0]
    requested = arrays.deserialise_batches(asked["grams"], _REQUEST)["gram"]
    grams, which = np.unique(requested, return_inverse=True)
    probability = np.full(len(grams), 1 / 256)
    for length in range(1, order + 1):
        rows = counts.filter(pc.equal(counts["length"], length)).sort_by("gram")
        known = rows["gram"].to_numpy()
        wanted = grams & (256**length - 1)
        probability *= arrays.look_up(
            known >> 8, rows["backoff"].to_numpy(), wanted >> 8, 1.0
        )
        probability += arrays.look_up(known, rows["share"].to_numpy(), wanted, 0.0)
    surprise = -np.log(probability).astype(np.float32)
    block, packed = arrays.serialise_by_key(
        np.repeat(asked["block"].to_numpy(), [len(each) for each in requested.chunks]),
        pa.record_batch([grams[which], surprise[which]], schema=_ANSWER),
    )
    return pa.table({"lang": asked["lang"], "block": block, "answers": packed})


def _score_block(block: pa.Table, found: pa.Table, order: int) -> pa.Table:
    answers = arrays.deserialise_batches(found["answers"], _ANSWER)
    perplexity = error = pa.nulls(len(block), pa.float64())
    if len(answers):
        known = answers["gram"].combine_chunks()
        surprises = answers["surprise"].to_numpy()
        sums = []
        for grams, offsets in _iter_ngrams(block, order, _GRAMS_AT_ONCE):
            surprise = surprises.take(pc.index_in(grams, known).to_numpy()).astype(
                float
            )
            sums.append(
                [
                    np.add.reduceat(each, offsets[:-1])
                    for each in (surprise, surprise**2)
                ]
            )
        predictions = block["size"].to_numpy() + 1
        mean, mean_square = np.hstack(sums) / predictions
        perplexity = np.exp(mean)
        error = np.sqrt(np.maximum(mean_square - mean**2, 0) / predictions)
    keys = block["doc_key"].cast(arrays.DOC_KEY)
    columns = [keys, block["lang"], block["size"], perplexity, error]
    return pa.table(
        columns, ["doc_key", "lang", "n_bytes", "perplexity", "standard_error"]
    )
