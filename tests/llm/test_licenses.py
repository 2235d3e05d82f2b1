"""The copyright holders and notices in these tests are fictitious."""

import re
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinicmart.llm.jobs import license_findings
from clinicmart.llm.license_templates import FRAGMENT, GRANT, TEMPLATES
from clinicmart.llm.licenses import LicenseScanner, scan_licenses
from clinicmart.llm.template_automata import TemplateAutomaton, split_words
from tests.helpers import to_multiset, get_executed_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_numbered_documents,
    make_edge_case_rows,
    read_rows,
)

SCANNER = LicenseScanner(TEMPLATES)
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

ISC_IN_A_COMMENT = """
# Copyright (c) 2031 Nobody In Particular
# PERMISSION to use, copy, modify, and distribute this software for any
# purpose with or without fee is hereby granted, provided that the above
# copyright notice and this permission notice appear in all copies.
"""

MIT_GRANT = """
Copyright (c) 2031 Nobody. Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
"""
MIT_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
RESTRICTION = " The Software shall not be used for any commercial purpose. "


def reference_license_findings(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (end - length, LICENSE_NAMES[name])
        for end in range(2, len(words) + 1)
        for length in (2, 3)
        if length <= end
        and (name := " ".join(words[end - length : end])) in LICENSE_NAMES
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def scan_license_labels(text):
    return {label for _, _, label, _ in SCANNER.scan(text.encode())[1]}


@pytest.mark.parametrize(
    "markup, pattern",
    [
        ("a [b [c]] <gap:2> {d|b a} c", "a(bc?)?.{0,2}(d|ba)c"),
        ("[a <gap:3>] b [c b]", "(a.{0,3})?b(cb)?"),
    ],
)
@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abcd", max_size=20))
def test_automaton_matches_brute_force_search(markup, pattern, letters):
    expected = [(0, 0)]
    for start in range(len(letters)):
        ends = [
            end
            for end in range(start, len(letters) + 1)
            if re.fullmatch(pattern, letters[start:end])
        ]
        if ends and start >= expected[-1][1]:
            expected.append((start, ends[-1]))
    assert (
        TemplateAutomaton(markup).find(split_words(" ".join(letters).encode()))
        == expected[1:]
    )


def test_finds_match_when_earlier_candidate_start_overlaps_previous_match():
    text = b"Copyright 2020 The First Example Foundation and its many contributors. Copyright 2021 Acme. "
    _, matches, share = SCANNER.scan(
        text + b"All rights reserved. Docs: All rights reserved."
    )
    assert ([match[:2] for match in matches], share) == ([(0, 16), (17, 3)], 0.95)


@pytest.mark.parametrize(
    "template",
    [template for template in TEMPLATES if template.kind == GRANT],
    ids=itemgetter(0),
)
def test_grant_is_distinguished_from_similar_licenses_and_requires_full_text(template):
    text, n_replacements = template.markup, 1
    while n_replacements:
        text, n_replacements = re.subn(
            r"<\w+:\d+>|\[[^][{}]*\]|\{([^][{}|]*)[^][{}]*\}", r" \1 ", text
        )

    def scan_grant_labels(words):
        return [
            label
            for _, _, label, kind in SCANNER.scan(b" ".join(words))[1]
            if kind in (GRANT, FRAGMENT)
        ]

    words = split_words(text.encode())
    fragment_label = f"{template.label.partition('-')[0]}-fragment"
    assert scan_grant_labels(words) == [template.label]
    assert (
        scan_grant_labels(words[:-1])
        == scan_grant_labels([*words[:-1], b"never", words[-1]])
        == [fragment_label]
    )


def test_finds_longest_non_overlapping_matches():
    automaton = TemplateAutomaton("<before:3> [x] a b [c] <after:3>")
    assert automaton.find(split_words(b"q x a b c a b q a q b a b")) == [
        (1, 5),
        (5, 7),
        (11, 13),
    ]


@pytest.mark.parametrize(
    "markup", ["a [b", "a b]", "a {b|c]", "a | b", "[a] <gap:2>", ""]
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton(markup)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (MIT_GRANT + MIT_WARRANTY, {"mit"}),
        (MIT_GRANT + RESTRICTION + MIT_WARRANTY, {"mit-fragment"}),
        (MIT_GRANT + MIT_GRANT + MIT_WARRANTY, {"mit", "mit-fragment"}),
        (ISC_IN_A_COMMENT, {"isc-fragment"}),
        (
            ISC_IN_A_COMMENT.replace("and distribute", "and/or distribute"),
            {"isc-fragment"},
        ),
        (ISC_IN_A_COMMENT.replace("hereby granted", "hereby not granted"), set()),
        (ISC_IN_A_COMMENT.replace("modify, ", ""), set()),
        (
            "This is free and unencumbered test data released into the public domain.",
            {"unlicense-fragment"},
        ),
        (
            "This is free and unencumbered, but none of it is released into the public domain.",
            set(),
        ),
        ("Licensed under CC BY-NC 4.0.", {"cc-by-nc"}),
        (
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
            {"cc-by-sa"},
        ),
        ("// SPDX-License-Identifier: MPL-2.0", {"mpl"}),
        (
            "Released under the GNU LGPLv3. All rights reserved",
            {"lgpl", "all-rights-reserved"},
        ),
        ("Please submit license forms under the door", set()),
    ],
)
def test_only_marked_template_regions_may_differ(text, labels):
    assert scan_license_labels(text) == labels


def test_counts_all_license_name_mentions_and_includes_other_labels(spark):
    mentions_text = (
        "MIT-License; one two, Apache\nLicense, mit_license. All rights reserved"
    )
    docs = create_numbered_documents(spark, [mentions_text, ISC_IN_A_COMMENT])
    assert license_findings(spark, {"documents": docs}).collect() == [
        (0, 11, 3, 0, 6, "apache,mit", "all-rights-reserved,apache,mit", 9 / 11),
        (1, 39, 0, None, None, "", "isc-fragment", 25 / 39),
    ]


def test_sample_corpus_is_scanned_in_one_pass(spark, sample_tables):
    findings = license_findings(spark, sample_tables)
    rows = findings.collect()
    expected = (
        (row["doc_id"], *reference_license_findings(row["text"]))
        for row in read_rows(sample_tables, "documents")
    )
    assert to_multiset(row[:6] for row in rows) == to_multiset(expected)
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in rows
    )
    assert get_executed_plan(findings).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(findings)


def test_preserves_columns_of_edge_case_documents(odd_documents, no_documents):
    scanned_df = scan_licenses(odd_documents)
    assert scanned_df.columns[4:-4] == [
        name for name in CONFLICTING_COLUMNS if name != "n_words"
    ]
    expected = (
        (row[0], reference_license_findings(row[1])[0], 0.0)
        for row in make_edge_case_rows()
    )
    assert to_multiset(
        scanned_df.select("doc_id", "n_words", "license_share")
    ) == to_multiset(expected)
    assert scan_licenses(no_documents).isEmpty()
