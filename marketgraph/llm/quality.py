"""Filter out documents with high perplexity under a language model trained on trusted text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.llm import documents, kneser_ney
from marketgraph.operators.skew import lookup_join


@dataclass(frozen=True)
class PerplexityFilter:
    """Settings for language model training and threshold calibration.

    One in every ``held_out_every`` trusted texts is held out, along with its duplicates. Each
    language's threshold is the ``quantile`` of its held-out perplexities, times ``tolerance``. To be
    rejected, a document must exceed it by ``standard_errors`` standard errors of its own estimate,
    so one unusual word does not reject a short document. Short, low-quality texts have the largest
    standard errors, so the limit is capped at ``max_allowance`` times the threshold.
    """

    order: int = 5
    held_out_every: int = 8
    quantile: float = 0.9
    tolerance: float = 1.1
    standard_errors: float = 3.0
    max_allowance: float = 2.0


def classify(
    docs: DataFrame,
    trusted_ids: DataFrame,
    method: PerplexityFilter = PerplexityFilter(),
) -> DataFrame:
    """Return ``doc_key, doc_id, lang, perplexity, threshold, is_kept`` for each input row.

    ``docs`` requires a ``lang`` column, with null treated as an empty string. ``trusted_ids`` lists
    the ``doc_id`` of known good documents. Null and empty texts are rejected. If a language has too
    little trusted text for a model or threshold, those values are null and its documents are kept.
    Texts are never truncated, identical texts in a language get the same result, and the threshold
    is inclusive. Duplicate rows are preserved, and empty input produces an empty result.
    """
    is_held_out = (
        F.pmod(documents.doc_key()["text_hash"], F.lit(method.held_out_every)) == 0
    )
    models = kneser_ney.train(docs.filter(~is_held_out), trusted_ids, method.order)
    scores = kneser_ney.perplexities(docs, models).select("*", "doc_key.*")
    held_out_scores = scores.filter(
        F.pmod("text_hash", F.lit(method.held_out_every)) == 0
    )
    # Rounding bounds the number of distinct values the exact percentile must hold in memory.
    log_quantile = F.percentile(F.round(F.log("perplexity"), 3), method.quantile)
    thresholds = (
        lookup_join(
            held_out_scores,
            trusted_ids.select(documents.doc_id()),
            ["doc_id"],
            "left_semi",
        )
        .filter(F.col("n_bytes") > 0)
        .groupBy("lang")
        .agg((F.exp(log_quantile) * method.tolerance).alias("threshold"))
    )
    allowance = F.exp(method.standard_errors * F.col("standard_error"))
    max_perplexity = F.col("threshold") * F.least(
        allowance, F.lit(method.max_allowance)
    )
    is_kept = F.coalesce(F.col("perplexity") <= max_perplexity, F.lit(True)) & (
        F.col("n_bytes") > 0
    )
    return lookup_join(scores, thresholds, ["lang"], "left").select(
        "doc_key", "doc_id", "lang", "perplexity", "threshold", is_kept.alias("is_kept")
    )


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    method: PerplexityFilter = PerplexityFilter(),
) -> DataFrame:
    """Drop the rows rejected by :func:`classify`, preserving the input columns."""
    rejected = classify(docs, trusted_ids, method).filter(~F.col("is_kept"))
    rejected_keys = documents.Workspace(docs.sparkSession, "rejected").save(
        rejected.select("doc_key")
    )
    return (
        documents.with_doc_key(docs)
        .join(rejected_keys, "doc_key", "left_anti")
        .select("row.*")
    )
