"""Detect and mask PII using strict regex patterns, plus a trained tagger for values they miss.

The tagger has a few thousand parameters and is trained on a bounded sample. Inference scans the
full text of every document in a single pass without a shuffle.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.llm import documents
from marketgraph.llm.pii_examples import FORMATS, generate_synthetic_examples
from marketgraph.llm.tagger import Span, Tagger

_PASSAGE_CHARS = 600
_CHUNK_BYTES = 200_000
# Values below this length are too short to be personal identifiers or credentials.
_MIN_TAGGED_LENGTH = 7
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_SPANS_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint>>"


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ipv4_address(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card_number(value: str) -> bool:
    digits = _digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Regex and validator for each PII kind. A match that fails at the start of a character run fails
# anywhere in that run, so (*SKIP) keeps matching linear on long runs without changing the results.
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]++(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+", _is_ipv4_address),
    "card": (r"[0-9](?:[ -]?[0-9])+", _is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(_digits(value)) <= 15),
}
_PREFILTER_PATTERN = "[0-9@]"


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost matches that pass validation, ordered by kind, then start."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in regex.finditer(pattern, text)
        if is_valid(match[0])
    ]


def train_tagger(
    docs: DataFrame,
    labelled: Sequence[tuple[str, Sequence[Span]]] = (),
    sample_size: int = 2000,
    steps: int = 500,
) -> Tagger:
    """Train a tagger on corpus passages with injected synthetic PII, plus any labelled examples.

    One 600-character passage is taken from each of up to ``sample_size`` documents. Sampling is
    hash-based, so training is deterministic. With an empty corpus, random filler replaces the prose.
    """
    sample_hash = F.xxhash64(documents.doc_key())
    max_start = F.greatest(F.length(documents.text()) - _PASSAGE_CHARS, F.lit(1))
    passage = F.substring(
        documents.text(),
        (F.pmod(sample_hash, max_start) + 1).cast("int"),
        _PASSAGE_CHARS,
    )
    excerpts = docs.select(sample_hash.alias("chance"), passage)
    sampled_rows = documents.hash_sample(
        excerpts, F.col("chance"), sample_size
    ).collect()
    passages = [text for _, text in sampled_rows if not find_pattern_spans(text)]
    examples = [*generate_synthetic_examples(passages, 16 * steps), *labelled]
    kinds = dict.fromkeys(
        [*FORMATS, *(span.kind for _, spans in labelled for span in spans)]
    )
    return Tagger(list(kinds)).fit(examples, steps)


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column with each detection's ``kind``, ``start`` and ``end`` in code points.

    Regex matches come first and are always kept, even when different kinds overlap. Plausible
    tagger predictions that overlap no regex match follow, with their kind prefixed by ``likely_``.
    Within a kind, spans are ordered by start. Null and empty texts have no spans, and texts are
    never truncated. All rows are returned, including duplicates; empty input produces no rows.
    """
    return documents.annotate(
        docs, _SPANS_SCHEMA, lambda: partial(_scan_chunk, tagger=tagger), _CHUNK_BYTES
    )


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add spans as in :func:`detect_pii` and replace their text with placeholders like ``[IP]``.

    Overlapping spans are merged into the first span's placeholder. Null text becomes an empty string.
    """
    scan = partial(_scan_chunk, tagger=tagger, masking=True)
    return documents.annotate(
        docs, f"{_SPANS_SCHEMA}, text string", lambda: scan, _CHUNK_BYTES
    )


def _scan_chunk(
    chunk: pa.RecordBatch, tagger: Tagger, masking: bool = False
) -> list[pa.Array]:
    texts = chunk["text"].fill_null("").to_pylist()
    prefilter_mask = pc.match_substring_regex(
        chunk["text"], _PREFILTER_PATTERN
    ).to_pylist()
    detections = [
        _merge_spans(text, find_pattern_spans(text) if may_match else [], tagger_spans)
        for text, may_match, tagger_spans in zip(
            texts, prefilter_mask, tagger.find(texts)
        )
    ]
    spans = pa.array(detections, pa.list_(_SPAN_TYPE))
    return (
        [spans, pa.array(map(_mask_spans, texts, detections), pa.string())]
        if masking
        else [spans]
    )


def _merge_spans(
    text: str, pattern_spans: list[Span], tagger_spans: list[Span]
) -> list[Span]:
    covered = bytearray(len(text))
    for _, start, end in pattern_spans:
        covered[start:end] = b"\x01" * (end - start)
    return pattern_spans + [
        Span(f"likely_{kind}", start, end)
        for kind, start, end in sorted(tagger_spans)
        if _is_plausible(kind, text[start:end]) and not any(covered[start:end])
    ]


def _is_plausible(kind: str, value: str) -> bool:
    """Reject short values and plain words for built-in kinds; custom kinds (e.g. names) pass."""
    is_word = value.isalpha() and value[1:].islower()
    return kind not in FORMATS or (len(value) >= _MIN_TAGGED_LENGTH and not is_word)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.removeprefix('likely_').upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
