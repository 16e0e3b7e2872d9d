"""Tests for PII regexes, tagger numerics and held-out accuracy. All PII is synthetic."""

import hashlib
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketgraph.llm import jobs, pii
from marketgraph.llm.pii_examples import generate_synthetic_examples
from marketgraph.llm.tagger import WINDOW, Span, Tagger, viterbi
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, create_corpus

SECRET = "3f9a0c7be1d24586a0b19c73e5d4f6a87c21be09"
FRAGMENTS = [*"a@.._-+ (é٣", "1.", "25", "256", "b@c.d", "4111 1111 ", "1111"]
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])
            luhn = "".join(
                str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 16 <= len(digits) <= 19
                    and sum(map(int, luhn)) % 10 == 0
                )
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield Span(kind, *match.span())


@pytest.fixture(scope="module")
def tagger(spark, small):
    return pii.train_tagger(jobs.read(spark, small, "documents"))


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_pattern_spans_match_reference(parts):
    assert pii.find_pattern_spans("".join(parts)) == list(
        reference_spans("".join(parts))
    )


def test_long_runs_are_matched_in_linear_time():
    text = "a" * 500_000 + " @ " + "7" * 200_000 + ".1.1 0.0.0." + "9" * 5000
    assert pii.find_pattern_spans(text) == []


def test_gradients_match_finite_differences():
    model = Tagger(["a", "b"], hidden=3, width=2)
    rng = np.random.default_rng(0)
    model.weights = {
        name: 3.0 * param.astype(float) for name, param in model.weights.items()
    }
    symbols = rng.integers(130, size=(6, 2))
    tags = np.array([[0, 1, 2, 2, 3, 0], [4, 4, 0, 0, 1, 2]]).T
    gradients = model.loss_and_gradients(symbols, tags)[1]
    for name, weights in model.weights.items():
        step = 1e-6 * rng.normal(size=weights.shape)
        losses = []
        for sign in (1, -1, 0):
            model.weights[name] = weights + sign * step
            losses.append(model.loss_and_gradients(symbols, tags)[0])
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            np.sum(gradients[name] * step), 1e-4
        )


def test_viterbi_finds_highest_scoring_path():
    model = Tagger(["a"])
    rng = np.random.default_rng(0)
    model.weights["transitions"] *= 5
    transitions = model.transitions()
    emissions = rng.normal(size=(6, 3))

    def score_path(path):
        return (
            emissions[range(6), path].sum() + transitions[(0, *path), (*path, 0)].sum()
        )

    assert tuple(viterbi(emissions, transitions)) == max(
        product(range(3), repeat=6), key=score_path
    )
    scores = rng.normal(size=(3, 4000)) + [[2.5], [0], [0]]
    expected = [
        *viterbi(scores[:, :1500].T, transitions),
        *viterbi(scores[:, 1500:].T, transitions),
    ]
    assert any(expected)
    assert (
        model.best_paths(scores, np.array([0, 1500, 1500, 4000])).tolist() == expected
    )


def test_exact_span_precision_and_recall_on_held_out_data(spark, medium, tagger):
    passages = [
        row.text[:600] for row in jobs.read(spark, medium, "documents").collect()
    ]
    texts, labels = zip(*generate_synthetic_examples(passages, 1000, seed=99))
    predictions = tagger.find(texts)
    true_positives = sum(
        len(set(spans) & set(expected)) for spans, expected in zip(predictions, labels)
    )
    assert true_positives >= 0.93 * max(
        sum(map(len, predictions)), sum(map(len, labels))
    )


def test_spans_are_not_split_at_window_boundaries(tagger):
    texts = [
        f"{('and the ' * 99)[:n]} {SECRET} of the"
        for n in range(WINDOW - 110, WINDOW + 10)
    ]
    for text, spans in zip(texts, tagger.find(texts)):
        assert [text[start:end] for _, start, end in spans] == [SECRET]


def test_job_detects_patterns_and_secrets_with_few_false_positives(spark, medium):
    texts = dict(
        jobs.read(spark, medium, "documents").select("doc_id", "text").collect()
    )
    rows = jobs.personal_data(spark, medium).collect()
    false_positives = 0
    secret_count = 0
    assert len(rows) == len(texts)
    for row in rows:
        base_spans = list(reference_spans(text := texts[row.doc_id]))
        serialized_spans = ",".join(":".join(map(str, span)) for span in base_spans)
        assert row[1:5] == tuple(
            sum(span.kind == kind for span in base_spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        for match in re.finditer("[0-9a-f]{40}", text):
            assert f"likely_secret:{match.start()}:{match.end()}" in row.spans
            secret_count += 1
        false_positives += bool(row.spans) and not re.search("[0-9@]", text)
    assert secret_count > 0 and false_positives <= 0.005 * len(rows)


def test_masks_edge_case_rows(spark, tagger):
    filler = "and the rest of the story " * 20_000
    cases = [(text, text or "") for text in EDGE_CASE_TEXTS[:6]] + [
        ("é🙂 to jo@mail.example or 10.0.0.1", "é🙂 to [EMAIL] or [IP]"),
        ("pay with 4111 1111 1111 1111 now", "pay with [CARD] now"),
        ("to +33612345678@1.2.3.4 now", "to [EMAIL] now"),
        (f"{filler}{SECRET} ends", f"{filler}[SECRET] ends"),
    ]
    cases_with_ids = [*enumerate(cases), (7, cases[7]), (None, cases[6])]
    docs = create_corpus(
        spark, [(doc_id, text) for doc_id, (text, _) in cases_with_ids]
    )
    actual = pii.mask_pii(docs, tagger).collect()
    expected = [(doc_id, masked) for doc_id, (_, masked) in cases_with_ids]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert all(row[name] == "extra" for row in actual for name in CONFLICTING_COLUMNS)


def test_empty_input(spark):
    empty_df = create_corpus(spark, [])
    model = pii.train_tagger(
        empty_df, [("Dear Jo Doe,", [Span("name", 5, 11)])], steps=2
    )
    assert model.kinds[-1] == "name"
    assert pii.detect_pii(empty_df, model).count() == 0
