"""Tests for compression-ranked license scanning, using a brute-force scan and synthetic notices."""

import random
import re
import textwrap

from hypothesis import given
from hypothesis import strategies as st

from taxiway.llm import jobs, license_scan
from taxiway.llm.license_scan import ScanRules, find_alignments, scan_licenses
from taxiway.llm.license_templates import (
    FAMILY_BY_LICENSE,
    RESTRICTION_WORDS,
    LICENSE_NAME_WORDS,
    TEMPLATES,
)
from taxiway.llm.spdx import parse_license_tags
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_texts,
    with_conflicting_columns,
)

ENGLISH_TEXT = (
    "This program is used by the public in many forms, and a copy of the source code is provided"
    " with the documentation. Any person may use the following notice for any purpose. "
)
GRANT_TEXTS = {
    template.license: template.text
    for template in TEMPLATES
    if template.form == "grant"
}


def collect_findings(spark, texts, rules=ScanRules()) -> list[list[dict]]:
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(texts)), rules)
    return [
        findings
        for _, findings in sorted(
            collect_rows(scanned_df.select("doc_id", "license_findings"))
        )
    ]


def assert_detected_licenses(
    spark, cases: dict[str, tuple[list[str], str | None]]
) -> None:
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(cases)))
    actual = sorted(
        collect_rows(scanned_df.select("doc_id", "licenses", "license_family"))
    )
    assert [(licenses, family) for _, licenses, family in actual] == list(
        cases.values()
    )


def all_templates_scan(text: str) -> list[tuple[str, int]]:
    """Return (license, edit count) pairs by brute force, without blocking, ranking or pruning."""

    def tokenize(raw_text):
        normalized = re.sub(r"\bversion\b|\bv\b|\.0\b|(?<=non)-", "", raw_text.lower())
        return [
            "the" if word == "a" else word
            for word in re.findall(r"\w+(?:\.\d)?", normalized)
        ]

    words, matches = tokenize(text), []
    for template_index, template in enumerate(TEMPLATES):
        pattern = tokenize(template.text)
        protected_words = (
            LICENSE_NAME_WORDS
            | RESTRICTION_WORDS
            | {word for word in pattern if word[0].isdigit()}
        )
        edit_cost = {
            word: 99 if word in protected_words else 1 for word in [*pattern, *words]
        }
        row = [(0, start) for start in range(len(words) + 1)]
        for pattern_word in pattern:
            prev_row, row = row, [(row[0][0] + edit_cost[pattern_word], 0)]
            for i, text_word in enumerate(words):
                sub_cost = (
                    0
                    if text_word == pattern_word
                    else max(edit_cost[text_word], edit_cost[pattern_word])
                )
                moves = (
                    (prev_row[i], sub_cost),
                    (prev_row[i + 1], edit_cost[pattern_word]),
                    (row[i], edit_cost[text_word]),
                )
                row.append(
                    min((cost + move_cost, start) for (cost, start), move_cost in moves)
                )
        matches += [
            (
                3 * cost - len(pattern),
                -len(pattern),
                template_index,
                start,
                end,
                template.license,
                cost,
            )
            for end, (cost, start) in enumerate(row)
            if cost <= len(pattern) // 5
        ]
    selected = []
    for *_, start, end, license_id, cost in sorted(matches):
        if all(end <= other[0] or other[1] <= start for other in selected):
            selected.append((start, end, license_id, cost))
    return [(license_id, cost) for *_, license_id, cost in sorted(selected)]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


@given(
    st.text("abc", min_size=1, max_size=6),
    st.text("abcd", max_size=10),
    st.integers(0, 3),
)
def test_alignment_finds_substring_with_minimum_edit_distance(
    pattern, block, max_edits
):
    offsets = range(len(block) + 1)
    min_edits = min(
        edit_distance(pattern, block[start:end]) for start in offsets for end in offsets
    )
    alignments = find_alignments(pattern, block, max_edits)
    assert [len(best.differences) for best in alignments[:1]] == [min_edits] * (
        min_edits <= max_edits
    )
    for start, end, differences in alignments:
        assert len(differences) == edit_distance(pattern, block[start:end]) <= max_edits
    positions = [i for start, end, _ in alignments for i in range(start, end)]
    assert len(positions) == len(set(positions))


def test_detects_every_template_regardless_of_surrounding_text(spark):
    rng = random.Random(0)
    expected, texts = [], []
    for template in TEMPLATES:
        comment = textwrap.fill(template.text.upper(), 50, subsequent_indent=" * ")
        expected += [[(template.license, template.form)]] * 3
        texts += [
            template.text,
            f"{random_text(rng, 300)}\n{template.text}.\n{random_text(rng, 300)}",
            f"{ENGLISH_TEXT}/* {comment} */ {ENGLISH_TEXT}",
        ]
    results = collect_findings(spark, texts)
    assert [
        [(finding["license"], finding["form"]) for finding in findings]
        for findings in results
    ] == expected


def test_multiple_notices_match_brute_force_scan(spark):
    def random_notice():
        text = rng.choice(TEMPLATES[:-1] + TEMPLATES[-25:-1]).text
        return text.replace("Licensed", rng.choice(["Licensed", "Released"])).replace(
            "4.0", "2.5"
        )

    rng = random.Random(1)
    texts = [
        ". ".join(f"{random_notice()}. {random_text(rng, 4)}" for _ in range(4))
        for _ in range(12)
    ]
    expected = list(map(all_templates_scan, texts))
    assert sum(map(len, expected)) > 30
    for findings, expected_matches in zip(
        collect_findings(spark, texts), expected, strict=True
    ):
        assert [
            (finding["license"], len(finding["differences"])) for finding in findings
        ] == expected_matches


def test_spans_and_differences_are_exact(spark):
    text = "é🙂 Released under the MIT licence. Photos: all rights reserved!"
    mit, reserved = collect_findings(spark, [text])[0]
    assert text[mit["start"] : mit["end"]] == "Released under the MIT licence"
    assert mit["differences"] == [{"expected": "licensed", "found": "released"}]
    assert text[reserved["start"] : reserved["end"]] == "all rights reserved"
    assert reserved["differences"] == []


def test_detects_common_notice_variants(spark):
    notices = {
        "Licensed under the GPLv3.": "GPL-3.0",
        "Released under the GNU GPL version 2": "GPL-2.0",
        "Licensed under the GNU General Public License v3.0": "GPL-3.0",
        "Distributed under the terms of the LGPLv2.1": "LGPL-2.1",
        "made available under the terms of the Eclipse Public License v. 2.0": "EPL-2.0",
        "Licensed under CC BY-NC 3.0.": "CC-BY-NC-3.0",
        "licensed under a Creative Commons Attribution-NoDerivs 3.0 License": "CC-BY-ND-3.0",
        "available under the Creative Commons Attribution-ShareAlike 4.0 License": "CC-BY-SA-4.0",
    }
    actual = [
        [finding["license"] for finding in findings]
        for findings in collect_findings(spark, notices)
    ]
    assert actual == [[license_id] for license_id in notices.values()]


def test_reports_every_license_in_spdx_expression(spark):
    expressions = {
        "MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        "(MIT OR ISC) AND GPL-3.0": ["MIT", "ISC", "GPL-3.0"],
        "Acme-1.0 AND GPL-2.0 WITH Classpath-exception-2.0": ["Acme-1.0", "GPL-2.0"],
        **{identifier: [identifier] for identifier in FAMILY_BY_LICENSE},
    }
    texts = [
        f"/* SPDX-License-Identifier: {expression} */ this OR MPL-2.0"
        for expression in expressions
    ]
    for text, findings, expected in zip(
        texts, collect_findings(spark, texts), expressions.values(), strict=True
    ):
        assert [finding["license"] for finding in findings] == expected
        assert [
            text[finding["end"] - len(finding["license"]) : finding["end"]]
            for finding in findings
        ] == expected


def test_spdx_identifiers_are_not_truncated_or_dropped(spark):
    no_nuclear_id = "BSD-3-Clause-No-Nuclear-License"
    tags = {
        "MIT AND SSPL-1.0": (["MIT", "SSPL-1.0"], "restricted"),
        "MIT AND LicenseRef-Ours": (["LicenseRef-Ours", "MIT"], "unknown"),
        "BUSL-1.1": (["BUSL-1.1"], "restricted"),
        "lgpl-2.0-ONLY": (["LGPL-2.0-only"], "copyleft"),
        "GPL-2.0+ or MIT, and some prose.": (["GPL-2.0+", "MIT"], "copyleft"),
        "MIT-0-->": (["MIT-0"], "permissive"),
        no_nuclear_id: ([no_nuclear_id], "unknown"),
        "(" * 50_000 + "MIT/ISC OR": (["ISC", "MIT"], "permissive"),
        "": ([], None),
    }
    assert_detected_licenses(
        spark,
        {f"SPDX-License-Identifier: {tag}": expected for tag, expected in tags.items()},
    )


def test_most_permissive_choice_respects_precedence_and_parentheses(spark):
    def get_required_licenses(expression):
        operands = parse_license_tags(f"SPDX-License-Identifier: {expression}")
        return [
            (operand.license, operand.exception)
            for operand in operands
            if not operand.optional
        ]

    assert get_required_licenses("ISC OR MIT AND GPL-3.0") == [("ISC", None)]
    assert get_required_licenses("(ISC OR MIT) AND GPL-3.0") == [
        ("ISC", None),
        ("GPL-3.0", None),
    ]
    assert get_required_licenses("Acme OR (GPL-2.0 WITH Linux-syscall-note)") == [
        ("GPL-2.0", "Linux-syscall-note")
    ]
    scanned_df = scan_licenses(
        make_documents_df(spark, {1: "SPDX-License-Identifier: GPL-3.0 OR MIT"})
    )
    assert_rows_equal(
        scanned_df.select("license_family", "required_family"),
        [("copyleft", "permissive")],
    )


def test_grant_overrides_all_rights_reserved_in_its_copyright_header(spark):
    # These headers are synthetic test data.
    header = "Copyright (c) 2001 Some Body.\nAll rights reserved.\n\n"
    reserved_id = "LicenseRef-All-Rights-Reserved"
    grant_with_holder = GRANT_TEXTS["BSD-4-Clause"].replace(
        "copyright holder", "University of Somewhere"
    )
    assert_detected_licenses(
        spark,
        {
            header + GRANT_TEXTS["BSD-3-Clause"]: (["BSD-3-Clause"], "permissive"),
            header + grant_with_holder: (["BSD-4-Clause"], "permissive"),
            header + "Licensed under the MIT License.": (["MIT"], "permissive"),
            header + "SPDX-License-Identifier: ISC": (["ISC"], "permissive"),
            header: ([reserved_id], "proprietary"),
            header
            + ENGLISH_TEXT * 3
            + GRANT_TEXTS["MIT"]: ([reserved_id, "MIT"], "proprietary"),
        },
    )


def test_grant_with_changed_terms_is_reported_as_modified(spark):
    # These modifications are synthetic test data.
    mit = GRANT_TEXTS["MIT"]
    expected_modified = (["LicenseRef-Modified-MIT"], "unknown")
    non_commercial = mit.replace(
        "copies of the Software,", "copies for non-commercial purposes only,"
    )
    assert_detected_licenses(
        spark,
        {
            non_commercial.replace(" and/or sell", ""): expected_modified,
            non_commercial: expected_modified,
            mit.replace(" and/or sell", ""): expected_modified,
            mit.replace("is hereby", "is not"): expected_modified,
            mit.replace("Software", "Materials"): (["MIT"], "permissive"),
        },
    )


def test_detects_opening_lines_of_full_license_texts(spark):
    gnu_header = (
        "   GNU {} PUBLIC LICENSE\n      Version 3, 29 June 2007\n\n Copyright (C) 2007"
    )
    apache_header = "    Apache License\n  Version 2.0, January 2004\n\n TERMS AND CONDITIONS FOR USE"
    assert_detected_licenses(
        spark,
        {
            apache_header: (["Apache-2.0"], "permissive"),
            gnu_header.format("GENERAL"): (["GPL-3.0"], "copyleft"),
            gnu_header.format("LESSER GENERAL"): (["LGPL-3.0"], "copyleft"),
        },
    )


def test_templates_are_ranked_once_per_block_and_cached(monkeypatch):
    def reduction_spy(template, *args):
        calls.append(template)
        return original_reduction(template, *args)

    calls = []
    original_reduction = license_scan._CompiledTemplate.reduction
    monkeypatch.setattr(license_scan._CompiledTemplate, "reduction", reduction_spy)
    scanner = license_scan._Scanner(ScanRules())
    page = "".join(f"Photo {i:03d}: all rights reserved. " for i in range(300))
    assert len(scanner.scan(page)) == len(scanner.scan(page)) == 300
    assert (
        len(calls) == len(TEMPLATES) * len(scanner._blocks(page)) <= len(TEMPLATES) * 3
    )


def test_near_misses_are_not_reported(spark):
    texts = [
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under the Acme License.",
        "Licensed under CC BY-NC 2.5.",
        "Licensed under the GPLv4.",
        "Add an SPDX-License-Identifier line to each file.",
        "She was licensed under the general rules for public drivers.",
        "Not all rights are equal, and some seats are reserved.",
    ]
    assert collect_findings(spark, texts) == [[]] * len(texts)


def test_near_miss_does_not_mask_adjacent_notice(spark):
    # These notices are synthetic test data.
    near_miss = "Text is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 2.5"
    notices = {
        "Photos: all rights reserved": "LicenseRef-All-Rights-Reserved",
        "Code: released under the MIT License": "MIT",
        "SPDX-License-Identifier: ISC": "ISC",
        "Released under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0": (
            "CC-BY-NC-SA-4.0"
        ),
    }
    cases = {
        text: [license_id]
        for notice, license_id in notices.items()
        for text in (
            f"{near_miss} License. {notice}.",
            f"{notice}. {near_miss} License.",
        )
    }
    results = collect_findings(spark, cases)
    assert [
        [finding["license"] for finding in findings] for findings in results
    ] == list(cases.values())
    for text, expected in cases.items():
        assert (
            "SPDX" in text
            or [license_id for license_id, _ in all_templates_scan(text)] == expected
        )


def test_detects_every_occurrence_of_repeated_notice(spark):
    (findings,) = collect_findings(
        spark, ["Licensed under CC BY-SA 4.0, with thanks. " * 300]
    )
    assert [finding["start"] for finding in findings] == list(range(0, 42 * 300, 42))
    assert {
        (finding["license"], len(finding["differences"])) for finding in findings
    } == {("CC-BY-SA-4.0", 0)}


def test_handles_edge_case_rows_and_reports_strictest_family(spark):
    filler = random_text(random.Random(0), 200_000)
    two_license_text = (
        f"SPDX-License-Identifier: MIT {filler} Licensed under CC BY-ND 4"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, two_license_text),
        (None, two_license_text),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, rows), "licenses start")
    )
    assert_rows_equal(
        scanned_df.select("doc_id", "start", "licenses", "license_family"),
        [(doc_id, "mine", [], None) for doc_id in range(len(EDGE_CASE_TEXTS))]
        + [(None, "mine", ["CC-BY-ND-4.0", "MIT"], "restricted")] * 2,
    )


def test_detects_notices_in_sample_dataset(spark, sample_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    assert_rows_equal(
        jobs.license_scan(spark, sample_dir).select("doc_id", "licenses"),
        [
            (
                doc_id,
                [
                    license_id
                    for license_id, notice in notices.items()
                    if notice in text
                ],
            )
            for doc_id, text in read_texts(sample_dir).items()
        ],
    )
