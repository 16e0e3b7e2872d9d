"""Sentence patterns and matching rules for common licences and their notices."""

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

# Ordered from most to least restrictive.
TERMS = (
    "reserved",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
)
# "under" catches notices that omit the word "license", such as "Released under MIT".
_CUE_WORDS = (
    "licen",
    "under",
    "right",
    "permi",
    "warrant",
    "liab",
    "distribut",
    "domain",
)


class Rule(NamedTuple):
    """A sequence of sentence ids that identifies a licence. Ids ending in ``?`` are optional."""

    licence: str
    terms: str
    steps: str


@dataclass(frozen=True)
class Catalogue:
    """Sentence patterns keyed by id, and rules in order of precedence.

    Each pattern is a regex over lower-case, single-spaced words. Any text it matches must contain
    one of the ``cues``, because text without a cue is filtered out before matching. A rule consumes
    the sentences that it matches.
    """

    sentences: dict[str, str]
    rules: tuple[Rule, ...]
    cues: tuple[str, ...] = _CUE_WORDS

    def __post_init__(self) -> None:
        for sentence_id, pattern in self.sentences.items():
            if not any(cue in pattern for cue in self.cues):
                raise ValueError(f"the sentence {sentence_id} holds no cue")
        for rule in self.rules:
            steps = rule.steps.replace("?", "").split()
            if rule.terms not in TERMS or not set(steps) <= set(self.sentences):
                raise ValueError(
                    f"the rule for {rule.licence} has unknown terms or sentences"
                )


def _notice_pattern(name_pattern: str) -> str:
    """Build a regex for a notice that declares the named licence."""
    subject = r"(?:(?:this|the|these|all)(?: \w+){1,3} (?:is|are) )?"
    verb = "(?:licensed|released|distributed|published|available|provided)"
    return (
        f"(?:{subject}{verb} under (?:the terms of )?(?:the |an? )?|(?:spdx )?license "
        f"(?:identifier )?)(?:{name_pattern})(?: license)?"
    )


_NAMES_PATTERN = ".{0,120}"
_VERSION_PATTERN = "(?: ?v| version)? ?"

# Patterns over normalised licence text.
_SENTENCE_PATTERNS = {
    "reserved": f"(?:copyright {_NAMES_PATTERN})?all rights reserved",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of "
    ".{0,500} subject to the following conditions",
    "mit-keep": "the above copyright notice and this permission notice shall be included in all "
    "copies or substantial portions of the software",
    "mit-as-is": "the software is provided as is without warranty of any kind .*",
    "mit-liability": f"in no event shall {_NAMES_PATTERN}be liable for any claim damages or other .*",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any "
    "purpose with or without fee is hereby granted provided that the above copyright notice .*",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification "
    "are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice .*",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice .*",
    "bsd-endorse": f"(?:neither )?the names? of {_NAMES_PATTERN}be used to endorse or promote products "
    "derived from this software without specific prior written permission",
    "bsd-as-is": f"this software is provided by {_NAMES_PATTERN}as is and any express or implied "
    "warranties .*",
    "bsd-liability": f"in no event shall {_NAMES_PATTERN}be liable for any direct indirect incidental .*",
    "apache-copy": "you may obtain a copy of the license at.*",
    "apache-as-is": "unless required by applicable law or agreed to in writing software "
    "distributed under the license is distributed on an as is basis .*",
    "apache-title": "apache license version 2 0 january 2004.*",
    "apache-terms": "terms and conditions for use reproduction and distribution",
    "gnu-hope": r"this \w+ is distributed in the hope that it will be useful but without any .*",
    "gnu-verbatim": "everyone is permitted to copy and distribute verbatim copies of this license "
    "document but changing it is not allowed",
    "mozilla-form": "this source code form is subject to the terms of the mozilla public license "
    "v 2 0",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "mit": _notice_pattern("mit"),
    "isc": _notice_pattern("isc"),
    "bsd-2": _notice_pattern("bsd 2 clause|2 clause bsd|simplified bsd"),
    "bsd-3": _notice_pattern("bsd 3 clause|3 clause bsd|new bsd"),
    "apache": _notice_pattern(
        f"apache(?: license)?{_VERSION_PATTERN}2(?: 0)?(?: the license you may not use .*)?"
    ),
    "mozilla": _notice_pattern(
        f"(?:mpl|mozilla public license){_VERSION_PATTERN}2(?: 0)?"
    ),
    "cc0": _notice_pattern(
        "(?:creative commons )?(?:cc0|zero)(?: 1 0)?(?: universal)?"
    ),
}
_RULES = [
    Rule(
        "BSD-3-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-endorse bsd-as-is? bsd-liability?",
    ),
    Rule(
        "BSD-2-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-as-is bsd-liability?",
    ),
    Rule("MIT", "permissive", "mit-grant mit-keep mit-as-is? mit-liability?"),
    Rule("ISC", "permissive", "isc-grant"),
    Rule("Apache-2.0", "permissive", "apache-title apache-terms"),
    Rule("Apache-2.0", "permissive", "apache apache-copy? apache-as-is?"),
    Rule("MPL-2.0", "copyleft", "mozilla-form"),
    Rule("Unlicense", "public-domain", "unlicense-grant"),
    Rule("MIT", "permissive", "mit"),
    Rule("ISC", "permissive", "isc"),
    Rule("BSD-2-Clause", "permissive", "bsd-2"),
    Rule("BSD-3-Clause", "permissive", "bsd-3"),
    Rule("MPL-2.0", "copyleft", "mozilla"),
    Rule("CC0-1.0", "public-domain", "cc0"),
]

# GNU licence titles and versions, followed by the Creative Commons elements and licence terms.
_GNU_LICENCES = {
    "GPL": ("general public license", ("2.0", "3.0")),
    "LGPL": ("(?:lesser|library) general public license", ("2.0", "2.1", "3.0")),
    "AGPL": ("affero general public license", ("3.0",)),
}
_CC_ELEMENTS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "ND": r"no ?deriv\w+",
    "SA": "share ?alike",
}
_CC_TERMS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no-derivatives",
    "BY-NC": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC-ND": "non-commercial",
}


def _build_default_catalogue() -> Catalogue:
    sentences, rules = dict(_SENTENCE_PATTERNS), list(_RULES)

    def add_rule(
        licence: str,
        terms: str,
        pattern: str,
        next_steps: str = "",
        role: str = "notice",
    ) -> None:
        sentence_id = f"{licence.lower()}-{role}"
        sentences[sentence_id] = pattern
        rules.append(Rule(licence, terms, f"{sentence_id} {next_steps}"))

    free_software_clause = f"{_NAMES_PATTERN}is free software you can redistribute it and or modify it under the terms"
    or_later_clause = (
        "(?: of the license)? or (?:at your option )?(?:any )?later(?: version)?"
    )
    for acronym, (title, versions) in _GNU_LICENCES.items():
        for version in versions:
            number_pattern = version.replace(".0", "(?: 0)?").replace(".", " ")
            publisher = "(?: as published by the free software foundation)?"
            name = f"(?:gnu )?(?:{title}|{acronym.lower()}){publisher}(?: either)?{_VERSION_PATTERN}{number_pattern}"
            only_clause = f"(?: of the license)?(?: only)?{publisher}"
            for suffix, full_name in (
                ("or-later", name + or_later_clause),
                ("only", name + only_clause),
            ):
                notice = f"{_notice_pattern(full_name)}|{free_software_clause} of the {full_name}"
                add_rule(
                    f"{acronym}-{version}-{suffix}", "copyleft", notice, "gnu-hope?"
                )
            heading = rf"gnu {title} version {number_pattern} (?:\d+ )?[a-z]+ \d+"
            add_rule(
                f"{acronym}-{version}-only",
                "copyleft",
                heading,
                "gnu-verbatim",
                "title",
            )
    for (elements, terms), version in product(
        _CC_TERMS.items(), ("2.0", "2.5", "3.0", "4.0")
    ):
        elements_pattern = " ".join(
            f"(?:{element.lower()}|{_CC_ELEMENTS[element]})"
            for element in elements.split("-")
        )
        name = f"(?:cc|creative commons) {elements_pattern}(?: license)? {version.replace('.', ' ')}"
        add_rule(
            f"CC-{elements}-{version}",
            terms,
            _notice_pattern(f"{name}(?: international| unported)?"),
        )
    # "All rights reserved" before a licence is copyright boilerplate, so let each rule consume it.
    rules = [rule._replace(steps=f"reserved? {rule.steps}") for rule in rules]
    return Catalogue(
        sentences, (*rules, Rule("All-Rights-Reserved", "reserved", "reserved"))
    )


COMMON_LICENCES = _build_default_catalogue()
