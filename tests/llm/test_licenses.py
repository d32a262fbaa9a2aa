"""License detection tests on synthetic notices based on the wording of public licenses."""

import random
import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st

from greensward.llm.license_rules import BASE_PHRASES, RULES, Evidence, Rule
from greensward.llm.licenses import detect_licenses, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, assert_native, make_documents
from tests.support.compare import get_query_plan

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "Released under the MIT License.": "mit",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
    "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
    "under the GNU Lesser General Public License": "lgpl",
    "the GNU General Public License, version 3": "gpl,gpl-3.0",
    " * GNU Affero General Public License as published by the\n * Free Software Foundation, "
    "either version 3 of the License, or\n * (at your option) any later": "agpl-3.0-or-later",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "This file is not licensed under the GPL v2.": "",
    "No longer licensed under the MIT License; see the Unlicense": "mit,unlicense",
    "Redistribution and use in source and binary forms are permitted. 2. Redistributions in binary "
    "form must reproduce it. 3. Neither the name of Example": "bsd-3-clause",
    "Dual: GPLv2 or MPL-2.0. Alle Rechte vorbehalten.": "all-rights-reserved,gpl-2.0,mpl-2.0",
    "Er kommt mit dem Hund. Submit licenses. ÉCC by. MİT license. apache licenseé": "",
}


def words_of(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, rules):
    """Run every rule on the full text with no keyword prefilter, then compare matches pairwise."""
    normalized = f" {' '.join(words_of(text))} "
    matches = []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", normalized):
            start = normalized.count(" ", 0, match.start()) - 1
            matches.append(
                (rule_index, rule.evidence, start, start + len(match[0].split()))
            )

    def suppresses(other, candidate):
        if other[1] != candidate[1]:
            return (
                other[1] > candidate[1]
                and other[2] < candidate[3]
                and candidate[2] < other[3]
            )
        if other[2:] == candidate[2:]:
            return other[0] < candidate[0]
        return other[2] <= candidate[2] < candidate[3] <= other[3]

    return [
        (*candidate, any(suppresses(other, candidate) for other in matches))
        for candidate in matches
    ]


def actual_and_expected_detections(spark, texts, rules):
    result_df = detect_licenses(make_documents(spark, texts), rules)
    expected = [
        (i, *match)
        for i, text in enumerate(texts)
        for match in brute_force(text, rules)
    ]
    columns = "doc_id", "rule", "priority", "start", "end", "suppressed"
    return sorted(result_df[columns].collect()), sorted(expected)


def test_scan_reports_labels_and_base_phrases(spark):
    long_text = "word " * 300_000 + "MIT license, cc by. " * 5000
    texts = [*NOTICES, *EDGE_CASE_TEXTS, "cc cc by_cc-by", long_text]
    result_df = scan_licenses(make_documents(spark, texts))
    rows = sorted(result_df.collect())
    assert_native([get_query_plan(result_df, "simple")])
    assert [row.labels for row in rows[: len(NOTICES)]] == list(NOTICES.values())
    for row, words in zip(rows, map(words_of, texts), strict=True):
        labels_by_offset = {
            offset: label
            for phrase, label in BASE_PHRASES.items()
            for offset in range(len(words))
            if words[offset : offset + phrase.count(" ") + 1] == phrase.split()
        }
        bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_offset),
            *bounds,
            ",".join(sorted(set(labels_by_offset.values()))),
        )
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_shuffled_notices_match_brute_force(spark):
    rng = random.Random(12)
    fragments = [
        " ".join(text.split()[offset:]) for text in NOTICES for offset in (0, 2, 4)
    ]
    texts = [" ".join(rng.choices(fragments, k=6)) for _ in range(60)]
    actual, expected = actual_and_expected_detections(spark, texts, RULES)
    assert actual == expected


def test_suppression_of_dense_overlaps_matches_brute_force(spark):
    rng = random.Random(13)
    patterns = [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(25)]
    rules = [
        Rule("x", pattern, pattern, rng.choice(list(Evidence)[:3]))
        for pattern in patterns
    ]
    texts = [" ".join(rng.choices("abcd", k=40)) for _ in range(30)]
    actual, expected = actual_and_expected_detections(spark, texts, rules)
    assert actual == expected


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_keyword_prefilter_has_no_false_negatives():
    def check_rule(rule):
        @settings(deadline=None, derandomize=True, database=None, max_examples=8)
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_contains_keyword(match):
            assert set(match.split(" ")) & set(rule.keywords.split()), rule

        assert_contains_keyword()

    assert len(RULES) > 200
    for rule in RULES:
        check_rule(rule)
