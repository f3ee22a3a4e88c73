"""Tests for licence detection, using notices that are embedded in other text, reworded or corrupted."""

import random
import re
from collections import Counter

import pytest

from tabulith.llm import licenses, queries
from tabulith.llm.license_templates import CUE_PATTERN, TEMPLATES
from tabulith.llm.licenses import scan_licenses
from tests.comparing import records
from tests.llm.corpus import TEXT_SCHEMA, random_text, with_conflicting_columns


def scan(table, texts, **options):
    scanned = scan_licenses(
        with_conflicting_columns(table(list(enumerate(texts)), TEXT_SCHEMA)), **options
    )
    return [row.licenses for row in scanned.orderBy("doc_id").collect()]


def test_every_template_matches_exactly_when_embedded_in_text(table):
    texts = [
        f"{random_text(i, 40 * (i % 4))}\n{notice}\n{random_text(-i, 90)}"
        for i, (_, notice) in enumerate(TEMPLATES)
    ]
    for text, (name, notice), findings in zip(texts, TEMPLATES, scan(table, texts)):
        assert [
            (finding.license, finding.agreement, finding.differences)
            for finding in findings
        ] == [(name, 1, [])]
        assert text[findings[0].start : findings[0].end] == notice.rstrip(".")


def test_detects_short_notices_regardless_of_context(table, larger_dir):
    unlicensed = [
        row["text"]
        for row in records(larger_dir, "documents")
        if not re.search(f"(?i){CUE_PATTERN}", row["text"])
    ]
    words = re.sub(r"(?i)\b(?:not|never)\b", "", " ".join(unlicensed)).split()
    positions = random.Random(0).sample(range(40, len(words) - 40), 2000)
    contexts = [
        (" ".join(words[pos - 40 : pos]), " ".join(words[pos : pos + 40]))
        for pos in positions
    ]
    short_templates = [
        (name, notice) for name, notice in TEMPLATES if len(notice) <= 30
    ]
    rows = [
        (name, f"{before} Released {notice}. {after}")
        for name, notice in short_templates
        for before, after in contexts
    ]
    scanned = scan_licenses(table(rows, "planted string, text string"))
    actual = scanned.select(
        "planted", "licenses.license", "licenses.agreement"
    ).collect()
    assert len(actual) == len(rows)
    assert not Counter(
        row.planted
        for row in actual
        if (row.license, row.agreement) != ([row.planted], [1])
    )


def test_detects_notice_at_min_agreement_threshold(table):
    [[finding]] = scan(table, ["Shared under CC licence BY 4.0."])
    assert (finding.license, finding.agreement) == ("CC-BY-4.0", 0.8)


def test_reworded_notice_does_not_suppress_adjacent_notice(table):
    text = "All rights reserved. The Apache License, Version 2.0 covers the code."
    [findings] = scan(table, [text])
    matched_texts = [text[finding.start : finding.end] for finding in findings]
    assert matched_texts == ["All rights reserved", "The Apache License, Version 2.0"]


def test_distinguishes_similarly_worded_notices(table):
    expected = {
        "# LICENSED UNDER THE APACHE\n#   LICENCE, VERSION 2": ["Apache-2.0"],
        "Under CC BY-NC-SA 4.0. Logo: all rights reserved.": [
            "CC-BY-NC-SA-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "Released under the MIT License. " * 3: ["MIT"] * 3,
        "This is not licensed under the MIT License.": [],
        "This is no longer available under the MIT License.": [],
        "Name: example\nLicense: MIT\nLicense: MIT": ["MIT"] * 2,
        "Licensed under the Apache License, Version 1.1.": [],
        "Licensed under the GNU General Public License, version 9.": [],
        "Renew your driving license under the new rules.": [],
        random_text("long", 50_000) + " under the ISC License": ["ISC"],
        "": [],
        None: [],
    }
    assert [
        [finding.license for finding in findings] for findings in scan(table, expected)
    ] == list(expected.values())


def test_harmless_change_is_reported_as_difference(table):
    [[finding]] = scan(
        table, ["This is free and unencumbered code released into the public domain."]
    )
    assert finding.license == "Unlicense" and finding.agreement == pytest.approx(
        10 / 11
    )
    assert [tuple(difference) for difference in finding.differences] == [
        ("software", "code")
    ]


def test_detects_standard_texts_with_numbered_clauses_and_comment_markers(table):
    longest_notices = {
        name: notice
        for name, notice in sorted(TEMPLATES, key=lambda template: len(template[1]))
    }
    names = ["BSD-2-Clause", "BSD-3-Clause", "LGPL-2.1", "AGPL-3.0"]
    clause_numbers = {
        "Redistributions of": "1.",
        "Redistributions in": "2.",
        "Neither": "3.",
    }
    texts = [
        re.sub(
            "|".join(clause_numbers),
            lambda match: f"{clause_numbers[match[0]]} {match[0]}",
            longest_notices[name],
        )
        for name in names
    ]
    headers = [
        f"Copyright 2020 Example\n{text}".replace("\n", "\n * ") for text in texts
    ]
    assert [
        [finding.license for finding in findings]
        for findings in scan(table, headers * 2)
    ] == [[name] for name in names] * 2


def make_modified_notices() -> list[str]:
    """Return several copies of each template, each embedded in random text with one word replaced."""
    rng, texts = random.Random(0), []
    for i, (_, notice) in enumerate(TEMPLATES * 4):
        words = notice.split()
        words[rng.randrange(len(words))] = "altered"
        texts.append(f"{random_text(i, 15)} {' '.join(words)} {random_text(-i, 15)}")
    return texts


def test_top_candidates_have_high_recall_against_exhaustive_alignment(table):
    templates = [licenses._Template(*template) for template in TEMPLATES]
    texts = make_modified_notices()
    expected = {}
    for text in texts:
        words = [
            licenses._normalize_word(word)
            for word in licenses._WORD_PATTERN.findall(text)
        ]
        for template in templates:
            start, end, n_matched, differences = template.compare(words)
            terms_changed = any(
                template.changes_terms(*difference) for difference in differences
            )
            if (
                n_matched >= 0.8 * max(len(template.words), end - start)
                and not terms_changed
            ):
                expected[text] = max(
                    expected.get(text, (0, "")), (n_matched, template.license)
                )
    actual = {
        text: [finding.license for finding in findings]
        for text, findings in zip(texts, scan(table, texts))
    }
    hits = sum(name in actual[text] for text, (_, name) in expected.items())
    assert len(expected) > 100 and hits >= 0.9 * len(expected)


def test_reversed_candidate_ranking_detects_no_notices(monkeypatch):
    scanner = licenses._Scanner(
        TEMPLATES, CUE_PATTERN, licenses.MIN_AGREEMENT, licenses.MAX_CANDIDATES
    )
    texts = [
        f"{random_text(i, 20)} {notice}"
        for i, (_, notice) in enumerate(TEMPLATES)
        if len(notice) > 30
    ]
    assert all(map(scanner.scan, texts))
    original_saving = licenses._Template.saving
    monkeypatch.setattr(
        licenses._Template, "saving", lambda *args: -original_saving(*args)
    )
    assert not any(map(scanner.scan, texts))


def test_custom_templates_require_matching_cue(table):
    templates = [("House", "Share this text freely within the house")]
    with pytest.raises(ValueError):
        scan(table, [], templates=templates)
    assert scan(table, [], templates=templates, cues="freely") == []
    [[finding]] = scan(
        table,
        ["Please share this text freely within the house!"],
        templates=templates,
        cues="freely",
    )
    assert finding.license == "House"


def test_license_findings_detects_notices_in_sample_data(spark, larger_dir):
    notices = {
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "under the MIT License": "MIT",
        "under the Apache License, Version 2.0": "Apache-2.0",
        "GNU General Public License, version 3": "GPL-3.0",
    }
    findings_by_doc = {
        row.doc_id: row.findings
        for row in queries.license_findings(spark, larger_dir).collect()
    }
    for row in records(larger_dir, "documents"):
        expected = {name for notice, name in notices.items() if notice in row["text"]}
        assert {
            finding.license for finding in findings_by_doc[row["doc_id"]]
        } == expected
