"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airshed.llm import queries, trigrams
from airshed.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    SecretRule,
    redacted,
    scan_secrets,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_random_text,
    uses_python_udf,
)
from tests.support import get_physical_plan, collect_sorted_tuples

HEX = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
TEXTS = [
    f'é😀 token = "{HEX}" and {ACCESS_KEY}.',
    f"{HEX[:23]} {HEX[:24]} {HEX.upper()} {ACCESS_KEY[:19]} {ACCESS_KEY.lower()}",
    "PassWord': 'made-up.value' api_key=12345 APIKEY:123456 passwd\t=nothing",
    "token=token =swallowed secret=secret=both",
    f"{ACCESS_KEY}{'1' * 30}{ACCESS_KEY}",
    f"ghp_{'m' * 36} xoxb-made-up-token Bearer {'z' * 30} https://me:made-up@example.org",
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    f"eyJ{'m' * 10}.eyJ{'n' * 10}.{'o' * 10}",
    f"\ufeffto\u212aen=kelvin-sign {HEX}\ufeff",
    f"é secret={HEX} " * 3000,
]
ROWS = [*enumerate(TEXTS), *EDGE_CASE_ROWS, (None, TEXTS[0]), (905, TEXTS[2])]


def reference_base_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    base_rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in base_rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_all_spans(text: str) -> list[tuple]:
    format_spans = [
        (rule.kind, *match.span())
        for rule in FORMAT_RULES
        for match in re.finditer(rule.pattern, text, re.A)
    ]
    return sorted(reference_base_spans(text) + format_spans, key=lambda span: span[1])


def satisfies(text: str, term: trigrams.Query | str) -> bool:
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        satisfies(text, subterm) for subterm in term.terms
    )


def test_spans_and_redaction_match_reference_scan(spark):
    scanned_df = scan_secrets(make_documents(spark, ROWS)).withColumn(
        "masked", redacted(F.col("text"), F.col("secrets"), "█")
    )
    assert not uses_python_udf(
        scanned_df
    ) and "hashpartitioning" not in get_physical_plan(scanned_df)
    results = scanned_df.collect()
    assert len(results) == len(ROWS)
    assert {span.kind for row in results for span in row.secrets} == {
        rule.kind for rule in RULES
    }
    for row in results:
        assert list(map(tuple, row.secrets)) == reference_all_spans(row.text or "")
        characters = list(row.text or "")
        for _, start, end in row.secrets:
            characters[start:end] = "█" * (end - start)
        assert row.masked == (row.text and re.sub("█+", "█", "".join(characters)))


@settings(max_examples=200, deadline=None)
@given(st.data())
def test_every_regex_match_satisfies_its_trigram_query(data):
    patterns = [
        r"ab(cd|e)?f{2,}g",
        r"(abc|d+)xyz",
        r"a[bc]d(?=e)e.fgh",
        r"(?:né)+abc",
        r"x[^a]yz*abc|hello",
    ]
    pattern = data.draw(st.sampled_from(patterns + [rule.pattern for rule in RULES]))
    text = data.draw(st.from_regex(re.compile(pattern, re.A)))
    assert satisfies(text, trigrams.build_trigram_query(pattern))


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "abc|d", "(abc)?", r"\p{L}abc", "[a[b]]cde", "(?iu)kelvin"],
)
def test_pattern_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert trigrams.build_trigram_query(pattern) == trigrams.MATCH_ALL


def random_pattern(rng: random.Random, depth: int = 2) -> str:
    atoms = [
        *"aaabbbB-]",
        r"\-",
        r"\x61",
        r"\]",
        "[ab]",
        "[a-b-]",
        r"[\]a]",
        "[^a]",
        r"[\wb]",
        "[a-z&&b]",
        ".",
        r"\w",
    ]

    def make_term() -> str:
        quantifier = rng.choice(
            [""] * 12 + ["?", "*", "+", "??", "++", "{2}", "{0,1}", "{1,}", "{0,2}"]
        )
        if not depth or rng.random() < 0.8:
            return rng.choice(atoms) + quantifier
        alternation = "|".join(
            random_pattern(rng, depth - 1) for _ in range(rng.randint(1, 2))
        )
        return f"{rng.choice(['(', '(?:', '(?i:', '(?>', '(?=', '(?!'])}{alternation}){quantifier}"

    return "".join(make_term() for _ in range(rng.randint(1 + depth, 2 + depth)))


def test_trigram_query_has_no_false_negatives_for_java_regexes(spark):
    rng = random.Random(0)
    edge_case_patterns = [
        "[^]ab]",
        "[]ab]ab",
        r"a\Q-]\E?b",
        "ab{1}{3}",
        r"(?<x>a)\1?b-",
        r"a\055b",
        "(?x)a b -",
        r"[\Q]\Eab]",
    ]
    patterns = edge_case_patterns + [random_pattern(rng) for _ in range(2_000)]
    docs = make_documents(spark, [*enumerate(map("".join, product("abB-]", repeat=5)))])
    pairs_df = docs.agg(F.collect_list("text").alias("texts")).select(
        "texts", F.explode(F.lit(patterns)).alias("rule")
    )
    n_selective_queries = 0
    for pattern, matched_texts in pairs_df.select(
        "rule", F.expr("filter(texts, text -> rlike(text, rule))")
    ).collect():
        query = trigrams.build_trigram_query(pattern)
        assert all(satisfies(text, query) for text in matched_texts), pattern
        n_selective_queries += bool(matched_texts) and query != trigrams.MATCH_ALL
    assert n_selective_queries > 50


def test_java_style_named_group_uses_index():
    assert trigrams.build_trigram_query(r"(?<name>key)\h*=").trigrams() == {"key"}


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind
        for rule in RULES
        if trigrams.build_trigram_query(rule.pattern) == trigrams.MATCH_ALL
    ] == ["hex"]


def test_stored_index_prunes_candidates_and_supports_new_rules(spark, tmp_path):
    docs = make_documents(
        spark,
        [
            (0, "a Needle"),
            (1, make_random_text(1, 50)),
            (63, "needle"),
            (64, "nee dle"),
            (200, "needles"),
        ],
    )
    trigrams.build_trigram_index(docs).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert collect_sorted_tuples(
        trigrams.search_index(index_df, [trigrams.build_trigram_query("needle")])
    ) == [(0, [1 - 2**63]), (3, [1 << 8])]
    for pattern in (r"needle\b", r"n\w{2}d\w{2}\b"):
        scanned_df = scan_secrets(docs, [SecretRule("needle", pattern)], index_df)
        assert collect_sorted_tuples(
            scanned_df.filter(F.size("secrets") > 0), "doc_id"
        ) == [(63,)]


def test_secret_report_matches_reference_scan(spark, sample):
    def serialize_spans(spans: list[tuple]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    expected = []
    for row in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        base_spans = reference_base_spans(row["text"])
        counts = (
            sum(span[0] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        )
        digest = hashlib.sha256(serialize_spans(base_spans).encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *counts,
                digest,
                serialize_spans(reference_all_spans(row["text"])),
            )
        )
    assert collect_sorted_tuples(queries.secret_report(spark, sample)) == sorted(
        expected
    )
