"""Test Kneser-Ney perplexity against a reference model and the quality filter on held-out labels."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketgraph.llm import jobs, kneser_ney, quality
from marketgraph.llm.kneser_ney import END, START
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import table

SCHEMA = "doc_id bigint, text string, lang string"


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        counts = {order: Counter(ngram for text in texts for ngram in self.grams(text))}
        for length in range(order - 1, 0, -1):
            counts[length] = Counter()
            for ngram, count in counts[length + 1].items():
                counts[length][ngram[1:]] += count if ngram[1] == START else 1
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length, ngram_counts in counts.items():
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(ngram_counts.values())
            for c in (1, 2, 3):
                discount = (
                    n[1]
                    and n[c]
                    and c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                )
                self.discounts[length, c] = discount if 0 < discount < c else c / 2

    def grams(self, text):
        padded = (
            bytes([START] * (self.order - 1)) + (text or "").encode() + bytes([END])
        )
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (counts := self.followers.get(ngram[:-1])):
            return lower_order_prob
        discounts = {
            byte: self.discounts[len(ngram), min(count, 3)]
            for byte, count in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            counts.values()
        )

    def perplexity(self, text):
        ngram_counts = Counter(self.grams(text))
        log_likelihood = sum(
            count * math.log(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        return math.exp(-log_likelihood / ngram_counts.total())


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceNgramModel([generate_text(1, 300)], 4)
    for context in (b" w1", b"zzz", bytes([START] * 3)):
        assert sum(
            model.probability(context + bytes([n])) for n in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, shard_rows", [(5, 500), (1, 50_000)])
def test_perplexities_match_reference_model(
    spark, small, monkeypatch, order, shard_rows
):
    monkeypatch.setattr(kneser_ney, "_BLOCKS_PER_SHARD", 1)
    rows = (
        jobs.read(spark, small, "documents")
        .select("doc_id", "text", "lang")
        .collect()[:30]
    )
    rows += [
        (100 + n, text, lang)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for lang in ("en", None)
    ]
    rows += [rows[0], (None, "the id is null", "en")]
    rows += [(201, "la " * 400_000, "fr"), (203, "a", "xx")]
    docs = with_conflicting_columns(table(spark, rows, SCHEMA).repartition(3))
    training_df = docs.filter("doc_id % 2 = 0")
    scores = kneser_ney.perplexities(
        docs, kneser_ney.train(docs, training_df, order), shard_rows
    )
    actual = scores.select("doc_key.doc_id", "lang", "perplexity").collect()
    training_texts = defaultdict(list)
    for doc_id, text, lang in rows:
        if doc_id is not None and doc_id % 2 == 0:
            training_texts[lang or ""].append(text)
    models = {
        lang: ReferenceNgramModel(texts, order)
        for lang, texts in training_texts.items()
    }
    expected = {
        (doc_id, lang or ""): (
            None if lang == "xx" else models[lang or ""].perplexity(text)
        )
        for doc_id, text, lang in rows
        if lang == "xx" or (lang or "") in models
    }
    assert len(actual) == len(rows)
    assert {row[:2]: row[2] for row in actual if row[:2] in expected} == pytest.approx(
        expected
    )


def test_keeps_held_out_high_quality_docs_and_drops_low_quality(spark, medium):
    docs, labels = (jobs.read(spark, medium, name) for name in ("documents", "labels"))
    edge_cases = [
        (-1, None, "en"),
        (-2, "", "en"),
        (-3, "no model", None),
        *[(-4, "twice", "xx")] * 2,
    ]
    docs = with_conflicting_columns(
        docs.unionByName(table(spark, edge_cases, SCHEMA), allowMissingColumns=True)
    )
    filtered_df = quality.drop_low_quality(
        docs, jobs.load_trusted_ids(spark, medium).filter("doc_id % 3 > 0")
    )
    assert filtered_df.columns == docs.columns
    ids = [row.doc_id for row in filtered_df.select("doc_id").collect()]
    assert sorted(doc_id for doc_id in ids if doc_id < 0) == [-4, -4, -3]
    high_quality_kept = [
        row.doc_id in ids
        for row in labels.filter("quality = 1 AND doc_id % 3 = 0").collect()
    ]
    low_quality_kept = [
        row.doc_id in ids for row in labels.filter(F.col("quality") == 0).collect()
    ]
    assert sum(high_quality_kept) >= 0.98 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.25 * len(low_quality_kept)


def test_short_text_tolerance_is_capped_at_twice_the_threshold(spark, medium):
    # Synthetic data: markup fragments, and short sentences in the corpus's generated vocabulary.
    noisy = [
        "The and | of the | it. |",
        "Ourere | ertible | thheedre. |",
        "It is the ###",
    ]
    clean = ["Edstou reinan ed for.", "Ouat thntthea.", "Th eron atst tiorre edhe it."]
    synthetic_df = table(
        spark, [(-n, text, "en") for n, text in enumerate(noisy + clean, 1)], SCHEMA
    )
    docs = (
        jobs.read(spark, medium, "documents")
        .select(synthetic_df.columns)
        .union(synthetic_df)
    )
    actual = quality.classify(docs, jobs.load_trusted_ids(spark, medium)).collect()
    short_rows = sorted(
        (row for row in actual if row.doc_id < 0), key=lambda row: -row.doc_id
    )
    assert all(row.perplexity > 2 * row.threshold for row in short_rows[: len(noisy)])
    assert any(row.perplexity > row.threshold for row in short_rows[len(noisy) :])
    assert [row.is_kept for row in short_rows] == [False] * len(noisy) + [True] * len(
        clean
    )
    assert all(row.perplexity <= 2 * row.threshold for row in actual if row.is_kept)


def test_empty_input(spark):
    empty_df = table(spark, [], SCHEMA)
    assert quality.classify(empty_df, empty_df).count() == 0
