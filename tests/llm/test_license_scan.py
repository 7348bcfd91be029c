import re
import string

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, Phase, find, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airshed.llm import license_signatures as known
from airshed.llm.license_scan import (
    PRIORITY,
    TYPOGRAPHIC_SEPARATORS,
    Rule,
    extract_keyword,
    scan_licenses,
    standard_rules,
)
from airshed.llm.queries import filter_by_license, license_report
from tests.llm.support import EDGE_CASE_ROWS, make_documents, make_random_text
from tests.support import get_physical_plan, collect_sorted_tuples

RULES = standard_rules()
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic notices based on real license wording, each mapped to its expected license labels.
BSD = "(c) Nobody. All rights reserved.\n * Redistribution and use in source and binary forms, with or without\n"
BSD += " * modification, are permitted provided that some conditions are met. "
ENDORSEMENT_CLAUSE = "Neither name may be used to endorse or promote products derived from this software."
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: MIT AND SSPL-1.0": ["mit", "sspl-1.0"],
    "SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note OR MIT-0) AND Zlib": [
        "gpl-2.0",
        "mit-0",
        "zlib",
    ],
    "SPDX-License-Identifier: ISC\nWe use wget or curl and zlib.": ["isc"],
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0": [
        "cc-by-sa-4.0"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "modify it under the terms of the GNU Lesser General Public\n# License as published by the Free Software "
    "Foundation; either version 2.1 of the License, or (at your option) any later version.": [
        "lgpl-2.1-or-later"
    ],
    "Either GPLv2 or the Apache License, Version 2.0": ["apache-2.0", "gpl-2.0"],
    "Licensed under CC BY-NC-SA 4.0. Tous droits réservés.": [
        "all-rights-reserved",
        "cc-by-nc-sa-4.0",
    ],
    "😀 <https://creativecommons.org/licenses/by-sa/3.0/>": ["cc-by-sa-3.0"],
    BSD: ["bsd-2-clause"],
    BSD + ENDORSEMENT_CLAUSE: ["bsd-3-clause"],
    BSD
    + "All advertising materials must name us. "
    + ENDORSEMENT_CLAUSE: ["bsd-4-clause"],
    "This is not licensed under the MIT License, but under the new BSD license.": [
        "bsd-3-clause"
    ],
    "Send me a cc by email. The server runs Apache 2.0.64, and we permit licenses.": [],
    '{"license": "MIT", "description": "Parts are available under the MPL-2.0."}': [
        "mit",
        "mpl-2.0",
    ],
    "Sie studiert am MIT und spielt mit der EPL.": [],
    "cc by cc by CC-BY": ["cc-by"],
    "écc by, mit licenseé, mit\u00a0license": [],
}


def reference_detections(text: str | None, rules=RULES) -> list[tuple]:
    """Run every rule on the full text and check each match for suppression against all accepted matches."""
    words = list(WORD.finditer((text or "").translate(LOWER_CASE)))
    normalised = f" {' '.join(word[0] for word in words)} "
    matches = [
        (
            *(
                normalised.count(" ", 0, offset)
                for offset in hit.span("place" if "<place>" in rule.pattern else 0)
            ),
            rule,
        )
        for rule in rules
        for hit in re.finditer(f" (?:{rule.pattern})(?= )", normalised)
    ]
    accepted, detections = [], []
    for start_word, end_word, rule in sorted(
        matches, key=lambda match: (-PRIORITY[match[2].kind], match[0] - match[1])
    ):
        suppressed = any(
            start <= start_word
            and end_word <= end
            or priority > PRIORITY[rule.kind]
            and start < end_word
            and start_word < end
            for start, end, priority in accepted
        )
        accepted += [] if suppressed else [(start_word, end_word, PRIORITY[rule.kind])]
        detections.append(
            (
                start_word,
                end_word,
                words[start_word].start(),
                words[end_word - 1].end(),
                rule.label,
                suppressed,
            )
        )
    return sorted(detections, key=lambda detection: detection[0])


def extract_detections(row) -> list[tuple]:
    return [
        (hit.start_word, hit.end_word, hit.start, hit.end, hit.label, hit.suppressed)
        for hit in row.detections
    ]


def test_detects_exactly_the_expected_licenses(spark):
    result = scan_licenses(make_documents(spark, enumerate(NOTICES)))
    rows = {row.text: row for row in result.collect()}
    assert {text: row.licenses for text, row in rows.items()} == NOTICES
    assert all(
        (row.license_score > 0) == bool(row.licenses) == bool(row.license_terms)
        for row in rows.values()
    )
    dual_licensed = rows["Either GPLv2 or the Apache License, Version 2.0"]
    assert (dual_licensed.license_terms, dual_licensed.license_score) == (
        "copyleft",
        0.5,
    )
    assert "Exchange" not in get_physical_plan(result)


def test_prefiltered_scan_matches_brute_force_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS[:3],
        *EDGE_CASE_ROWS[-2:],
        (None, " ".join(NOTICES)),
        *[(1, "\n".join(reversed(NOTICES)))] * 2,
    ]
    scanned = scan_licenses(make_documents(spark, rows)).collect()
    assert len(scanned) == len(rows)
    for row in scanned:
        assert extract_detections(row) == reference_detections(row.text)
        assert row.n_words == len(WORD.findall((row.text or "").translate(LOWER_CASE)))


def test_generated_rule_examples_pass_prefilter_and_are_detected(spark):
    fast_settings = settings(
        database=None,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
        derandomize=True,
    )
    rules = [
        rule
        for rule in RULES
        if rule.kind in ("name", "clause", "address") and "(?=" not in rule.pattern
    ]
    patterns = (
        rule.pattern.replace("[^ ]+", "word").replace(r"\W?", "") for rule in rules
    )
    examples = [
        find(st.from_regex(pattern, fullmatch=True), bool, settings=fast_settings)
        for pattern in patterns
    ]
    assert len(rules) > 300
    for row in scan_licenses(make_documents(spark, enumerate(examples))).collect():
        assert rules[row.doc_id].label in row.licenses, row.text


@pytest.mark.parametrize(
    "pattern, keyword",
    [
        (r"(?:a (?:very )?long )?short", "short"),
        (r"colou?rs", "colo"),
        (r"ab{0,3}cde+?f", "cd"),
        (r"x[)|\]]\dyy", "yy"),
        (r"either|or", ""),
        (r"\x61bc", ""),
    ],
)
def test_extract_keyword_returns_required_literal(pattern, keyword):
    assert extract_keyword(pattern) == keyword


def test_standard_rules_have_nontrivial_prefilter_keywords():
    assert min(len(extract_keyword(rule.pattern).strip()) for rule in RULES) >= 3


def test_custom_rules_need_no_keyword_and_rule_order_breaks_ties(spark):
    rules = [
        Rule("first", "name", "a b|c d"),
        Rule("second", "name", "(?:a b)"),
        Rule("across", "name", "b c|x"),
    ]
    (row,) = scan_licenses(make_documents(spark, [(1, "A, b. C")]), rules).collect()
    assert row.licenses == ["across", "first"] and extract_detections(
        row
    ) == reference_detections(row.text, rules)


def test_scans_multi_megabyte_text_without_truncation(spark):
    text = (
        make_random_text(1, 200) + " MIT License\n"
    ) * 3_000 + "Licensed under CC BY 4.0"
    (row,) = scan_licenses(make_documents(spark, [(1, text)])).collect()
    last_hit = [hit for hit in row.detections if not hit.suppressed][-1]
    assert (
        row.licenses == ["cc-by-4.0", "mit"]
        and text[last_hit.start : last_hit.end] == "Licensed under CC BY 4.0"
    )
    assert sum(hit.kind == "mention" for hit in row.detections) == 3_001


def test_typographic_separators_preserve_original_offsets(spark):
    text = "© “Licensed under CC\u00a0BY–NC–ND 4.0”"
    (row,) = scan_licenses(
        make_documents(spark, [(1, text)]), separators=TYPOGRAPHIC_SEPARATORS
    ).collect()
    accepted = [
        (hit.label, text[hit.start : hit.end])
        for hit in row.detections
        if not hit.suppressed
    ]
    assert accepted == [("cc-by-nc-nd-4.0", text[3:-1])] and row.text == text


def test_filter_drops_stricter_licenses_and_preserves_columns(spark, tmp_path):
    texts = [
        None,
        "no notice",
        "MIT License",
        "SPDX-License-Identifier: MIT AND GPL-3.0",
        "©All rights reserved",
    ]
    docs = make_documents(spark, enumerate(texts)).withColumn(
        "license_terms", F.lit("given")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_sorted_tuples(filter_by_license(spark, str(tmp_path)))
        == collect_sorted_tuples(docs)[:3]
    )
    assert (
        collect_sorted_tuples(filter_by_license(spark, str(tmp_path), "copyleft"))
        == collect_sorted_tuples(docs)[:4]
    )
    with pytest.raises(ValueError, match="terms"):
        filter_by_license(spark, str(tmp_path), "lenient")


def test_report_detects_typographic_notices_but_counts_words_by_ascii_separators(
    spark, tmp_path
):
    texts = [
        "“Licensed under CC\u00a0BY–NC 4.0”",
        "— the MIT License",
        "Licensed under the MIT License",
        None,
    ]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_tuples(
        license_report(spark, str(tmp_path)).drop("last_word", "terms")
    ) == [
        (0, 5, 0, None, "", "cc-by-nc-4.0", 0.9),
        (1, 4, 1, 2, "mit", "mit", 0.5),
        (2, 5, 1, 3, "mit", "mit", 0.9),
        (3, 0, 0, None, "", "", 0),
    ]


def test_report_matches_reference_on_sample(spark, sample):
    report_by_id = {row.doc_id: row for row in license_report(spark, sample).collect()}
    for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        words, row = WORD.findall(
            (doc["text"] or "").translate(LOWER_CASE)
        ), report_by_id.pop(doc["doc_id"])
        phrases = [(label, phrase.split()) for label, phrase in known.MENTIONS.items()]
        mentions = {
            i: label
            for label, tokens in phrases
            for i in range(len(words))
            if words[i : i + len(tokens)] == tokens
        }
        labels = sorted(set(mentions.values()))
        expected = (
            len(words),
            len(mentions),
            min(mentions, default=None),
            max(mentions, default=None),
            ",".join(labels),
        )
        assert (
            row[1:6] == expected
            and set(labels) <= set(row.labels.split(","))
            and 0 <= row.score <= 1
        )
