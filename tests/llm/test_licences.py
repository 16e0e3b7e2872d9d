"""Tests for licence sentence matching and detection rules. Copyright holders are fictional."""

from dataclasses import replace
from itertools import product

import pytest

from marketgraph.llm import jobs
from marketgraph.llm.licence_catalogue import COMMON_LICENCES, Catalogue, Rule
from marketgraph.llm.licences import scan_licences
from tests.llm.support import EDGE_CASE_TEXTS, create_corpus, generate_text
from tests.support import assert_rows_equal

BSD_PREAMBLE = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:
"""
BSD_SOURCE_CLAUSE = """ * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_BINARY_CLAUSE = """ * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors
 *    may be used to endorse or promote products derived from this software
 *    without specific prior written permission.
"""
LGPL_HEADER = """# Frobnicator is free software: you can redistribute it and/or modify
# it under the terms of the GNU Lesser General Public License as published by
# the Free Software Foundation; either version 2.1 of the License, or
# (at your option) any later version.
"""
APACHE_HEADER = """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.
// You may obtain a copy of the License at
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""
ONE_LINE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "All-Rights-Reserved",
}
CASES = [
    (
        BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
        [],
    ),
    (
        BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        [],
        None,
        ["bsd-binary", "bsd-source", "bsd-endorse"],
    ),
    (LGPL_HEADER, ["LGPL-2.1-or-later"], "copyleft", []),
    (APACHE_HEADER, ["Apache-2.0"], "permissive", []),
    (MIT.upper(), ["MIT"], "permissive", []),
    (f"{MIT}\n{LGPL_HEADER}{MIT}", ["MIT", "LGPL-2.1-or-later"], "copyleft", []),
    (MIT.replace(": The", ": A. B. C. D. The"), [], None, ["mit-grant", "mit-keep"]),
    (
        "a\n# SPDX-License-Identifier: AGPL-3.0-only\nb = 1",
        ["AGPL-3.0-only"],
        "copyleft",
        [],
    ),
    (
        "This page is available under a Creative Commons Attribution-ShareAlike 3.0 Licence!",
        ["CC-BY-SA-3.0"],
        "copyleft",
        [],
    ),
    ("This code is not licensed under the MIT License.", [], None, []),
    ("She asked whether all rights reserved means anything.", [], None, []),
    (
        f"{generate_text(1, 100_000)}\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
        [],
    ),
    ("right. " * 20_000 + "\n" * 50_000 + "ISC", [], None, []),
    *((text, [], None, []) for text in EDGE_CASE_TEXTS),
]


def test_detects_notices_and_handles_edge_cases_and_near_misses(spark):
    cases_with_ids = [*enumerate(CASES), (0, CASES[0]), (None, CASES[2])]
    result = scan_licences(
        create_corpus(spark, [(doc_id, case[0]) for doc_id, case in cases_with_ids])
    )
    assert_rows_equal(
        result.drop("sentences"),
        [(doc_id, *case[1:]) for doc_id, case in cases_with_ids],
    )


def test_cue_prefilter_keeps_notices_without_the_word_license(spark):
    verbs = "licensed", "released", "distributed", "published", "available", "provided"
    templates = (
        "{} under {}.",
        "Hello. This work is {} under {}. Bye.",
        "a = 1\n# {} UNDER {}\nb = 2",
    )
    labels_by_name = {
        "CC BY-NC 4.0": (["CC-BY-NC-4.0"], "non-commercial"),
        "CC BY-SA 4.0": (["CC-BY-SA-4.0"], "copyleft"),
        "GPLv3": (["GPL-3.0-only"], "copyleft"),
        "MIT": (["MIT"], "permissive"),
    }
    cases = [
        (template.format(verb, name), labels_by_name[name])
        for template, verb, name in product(templates, verbs, labels_by_name)
    ]
    # The stricter notice must still be detected when a cue occurs elsewhere in the text or sentence.
    combined_labels = ["MIT", "GPL-3.0-only"], "copyleft"
    cases += [
        (f"Licensed under MIT{separator}Released under GPLv3", combined_labels)
        for separator in (". ", "\n")
    ]
    docs = create_corpus(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    result = scan_licences(docs)
    expected = [(doc_id, *labels, []) for doc_id, (_, labels) in enumerate(cases)]
    assert_rows_equal(result.drop("sentences"), expected)
    # The empty cue matches every text, which disables the prefilter.
    unfiltered = scan_licences(docs, replace(COMMON_LICENCES, cues=("",)))
    assert_rows_equal(result, unfiltered.collect())


def test_job_detects_all_notices_without_python_udfs_or_shuffle(spark, medium, capsys):
    expected = [
        (
            doc_id,
            sorted(
                licence
                for notice, licence in ONE_LINE_NOTICES.items()
                if notice in text
            ),
        )
        for doc_id, text, *_ in jobs.read(spark, medium, "documents").collect()
    ]
    result = jobs.document_licences(spark, medium)
    assert_rows_equal(result.selectExpr("doc_id", "sort_array(licences)"), expected)
    result.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_earlier_rule_consumes_matched_sentences(spark):
    rules = Rule("Both", "copyleft", "a b"), Rule("First", "permissive", "a")
    catalogue = Catalogue({"a": "term one", "b": "term two"}, rules, cues=("term",))
    docs = create_corpus(
        spark, [(1, "Term one. Aside. Term two."), (2, "Term two. Term one.")]
    )
    result = scan_licences(docs, catalogue).select(
        "doc_id", "licences", "sentences", "unmatched"
    )
    assert_rows_equal(
        result, [(1, ["Both"], ["a", "b"], []), (2, ["First"], ["b", "a"], ["b"])]
    )


def test_catalogue_rejects_sentence_without_cue():
    with pytest.raises(ValueError, match="holds no cue"):
        Catalogue({"a": "do as you please"}, ())


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(create_corpus(spark, [])).count() == 0
