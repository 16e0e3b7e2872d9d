"""Recognise licences by their sentences (German et al., 2010), with built-in functions only.

Each text becomes a string with one token per sentence: ``<id>`` for a known one, ``~`` for any
other. The rules then rewrite that string in order, each turning its sequence of ids into
``[licence]``. It is all one projection, without a shuffle, a join or Python.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgraph.llm import documents
from marketgraph.llm.licence_catalogue import COMMON_LICENCES, TERMS, Catalogue, Rule

# Closing punctuation outside a few abbreviations and labels, or a line without letters or digits.
_SENTENCE_END = (
    r"""[.!?:](?<!\bv\.|Inc\.|Ltd\.|software:|Identifier:|Licen[sc]e:)["')]?\s"""
    r"|\n[^\p{L}\p{N}\n]*+\n"
)
_UNKNOWN_TOKEN = "~"


def scan_licences(
    docs: DataFrame, catalogue: Catalogue = COMMON_LICENCES, max_gap: int = 3
) -> DataFrame:
    """Each row's ``doc_id`` with what its text says about its licence.

    - ``licences``: those recognised, each once, in the order in which they appear.
    - ``terms``: the most restrictive among them, or null without a licence.
    - ``sentences``: the ids of all known sentences, in order.
    - ``unmatched``: those that no rule used, which point to an altered or unlisted licence.

    Up to ``max_gap`` unknown sentences may stand between two steps of a rule. Where rules compete
    for a sentence, the earlier wins. Null and empty texts have empty lists, and texts of any length
    are read whole. Repeated rows each get a row, and an empty table gives none.
    """
    cue = f"(?i){'|'.join(map(re.escape, catalogue.cues))}"

    def tokens(sentence: Column) -> Column:
        # A heading or tag has no closing punctuation, so an unknown sentence is retried by line.
        lines = F.filter(F.split(sentence, "\n"), lambda line: line.rlike(cue))
        by_line = F.array_join(
            F.transform(lines, lambda line: _sentence_token(line, catalogue)), ""
        )
        known = F.coalesce(
            _sentence_token(sentence, catalogue),
            F.regexp_replace(by_line, "^$", _UNKNOWN_TOKEN),
        )
        return F.when(sentence.rlike(cue), known).otherwise(_UNKNOWN_TOKEN)

    sequence = F.array_join(F.transform(F.split("text", _SENTENCE_END), tokens), "")
    rewritten = reduce(
        lambda before, rule: F.regexp_replace(
            before, _rule_pattern(rule, max_gap), f"[{rule.licence}]"
        ),
        catalogue.rules,
        F.col("sequence"),
    )

    def any_under(terms: str) -> Column:
        names = sorted(
            {rule.licence for rule in catalogue.rules if rule.terms == terms}
        )
        return F.when(
            F.arrays_overlap("licences", F.lit(names).cast("array<string>")), terms
        )

    ids = F.lit("<([^>]+)>")
    names = F.lit(r"\[([^\]]+)]")
    return (
        docs.select(
            documents.doc_id(),
            F.when(F.col("text").rlike(cue), sequence).otherwise("").alias("sequence"),
        )
        .withColumn(
            "rewritten",
            F.when(F.col("sequence").contains("<"), rewritten).otherwise(""),
        )
        .withColumn(
            "licences", F.array_distinct(F.regexp_extract_all("rewritten", names))
        )
        .select(
            "doc_id",
            "licences",
            F.coalesce(*map(any_under, TERMS)).alias("terms"),
            F.regexp_extract_all("sequence", ids).alias("sentences"),
            F.regexp_extract_all("rewritten", ids).alias("unmatched"),
        )
    )


def normalise(sentence: Column) -> Column:
    """Lower-case words and numbers with single spaces, in one spelling, without a list number."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.replace(
        F.regexp_replace(words, r"^\d ", ""), F.lit("licenc"), F.lit("licens")
    )


def _sentence_token(sentence: Column, catalogue: Catalogue) -> Column:
    """``<id>`` for a known sentence, otherwise null."""

    def identify(words: Column) -> Column:
        known = catalogue.sentences.items()
        return F.coalesce(
            *(F.when(words.rlike(f"^(?:{p})$"), f"<{name}>") for name, p in known)
        )

    # As the element of an array, the sentence is normalised once and not once for each pattern.
    return F.transform(F.array(normalise(sentence)), identify)[0]


def _rule_pattern(rule: Rule, max_gap: int) -> str:
    """The rule as a pattern over tokens, which neither starts nor ends with a gap."""
    gap = f"{_UNKNOWN_TOKEN}{{0,{max_gap}}}"
    pattern = ""
    begun = False
    for step in rule.steps.split():
        token = re.escape(f"<{step.rstrip('?')}>")
        optional = step.endswith("?")
        pattern += (
            f"(?:{gap + token if begun else token + gap * optional}){'?' * optional}"
        )
        begun = begun or not optional
    return pattern
