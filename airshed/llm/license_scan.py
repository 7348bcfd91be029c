"""Detect the licenses declared in a text using an ordered list of signature rules.

Each rule is a regular expression over the normalized text, prefiltered by a keyword that every match must
contain. A single Aho-Corasick pass finds all keywords, so only a few rules are evaluated per text. When matches
overlap, the higher-priority kind of evidence takes precedence; within a kind, the enclosing match does.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from airshed.llm import license_signatures as known
from airshed.llm.columns import text_or_empty
from airshed.llm.frames import add_result_columns
from airshed.llm.words import slice_batches

# Confidence per kind of evidence, in ascending priority order. A denial only suppresses other matches.
CONFIDENCE = {
    "mention": 0.3,
    "name": 0.5,
    "address": 0.7,
    "grant": 0.9,
    "clause": 0.95,
    "tag": 1.0,
    "denial": 0.0,
}
PRIORITY = {kind: rank for rank, kind in enumerate(CONFIDENCE)}
TERMS = tuple(known.NAMES)

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(SEPARATORS),
)

# Non-ASCII separators found in typeset text: special spaces, dashes, quotes and a few symbols.
TYPOGRAPHIC_SEPARATORS = (
    "\u00a0\u2009\u202f\u3000\ufeff‐‑–—‘’“”„«»©®™…·•、。，：（）「」"
)

DETECTION_TYPE = pa.struct(
    {
        **dict.fromkeys(("label", "kind", "terms"), pa.string()),
        **dict.fromkeys(("start_word", "end_word", "start", "end"), pa.int64()),
        "confidence": pa.float64(),
        "suppressed": pa.bool_(),
    }
)
SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(DETECTION_TYPE)}
)


def extract_keyword(pattern: str) -> str:
    """Return the longest literal outside a pattern's groups, character classes and quantified elements.

    Every match contains this literal, which may be empty.
    """
    simplified = re.sub(r"\\.|\[\^?(?:\\.|.)(?:\\.|[^]])*\]", ".", pattern)
    n_replaced = 1
    while n_replaced:
        simplified, n_replaced = re.subn(r"\([^()]*\)", ".", simplified)
    if "|" in simplified or re.search(r"\\[0-9NUux]", pattern):
        return ""
    return max(
        re.split(r".(?:[?*+]|\{[0-9,]*\})+|[.^$]", simplified),
        key=lambda literal: len(literal.strip()),
    )


@dataclass(frozen=True)
class Rule:
    """A detection rule that maps a regex ``pattern`` to a license ``label``, its ``terms`` and an evidence ``kind``.

    If the pattern has a group named ``place``, only that group's span is reported and the rest is context.
    """

    label: str | None
    kind: str
    pattern: str
    terms: str | None = None

    def __post_init__(self):
        if self.kind not in CONFIDENCE or self.terms not in (*TERMS, None):
            raise ValueError(
                f"A rule's kind is one of {list(CONFIDENCE)}, and its terms are one of {list(TERMS)}."
            )


def _label_to_words(label: str) -> str:
    return re.sub(r"[-.]", " ", label)


def _gnu_rules() -> Iterator[Rule]:
    for family, (terms, full_name, versions) in known.GNU.items():
        for name in (rf"{full_name}(?: {family})?", rf"(?:gnu )?{family}"):
            yield Rule(family, "name", name, terms)
            for version in versions:
                version_pattern = _label_to_words(version).replace(
                    " 0", "(?: 0|(?! [0-9] ))"
                )
                versioned_name = rf"{name}(?: as published by the free software foundation(?: either)?)? ?"
                versioned_name += (
                    rf"{known.VERSION}{version_pattern}(?: of the license)?"
                )
                yield Rule(f"{family}-{version}", "name", versioned_name, terms)
                yield Rule(
                    f"{family}-{version}-or-later",
                    "name",
                    f"{versioned_name} {known.OR_LATER}",
                    terms,
                )
        for version in versions:
            url_pattern = rf"gnu org licenses (?:old licenses )?{family} {_label_to_words(version)}"
            yield Rule(f"{family}-{version}", "address", url_pattern, terms)


def _creative_commons_rules() -> Iterator[Rule]:
    for code, (terms, conditions) in known.CREATIVE_COMMONS.items():
        for version in (
            "",
            *(f"-{number}" for number in known.CREATIVE_COMMONS_VERSIONS),
        ):
            label = f"cc-{code}{version}"
            yield Rule(label, "name", _label_to_words(label), terms)
            version_pattern = (
                version and f"(?: {known.LICENSE})?{_label_to_words(version)}"
            )
            yield Rule(
                label,
                "name",
                f"creative commons attribution{conditions}{version_pattern}",
                terms,
            )
            yield Rule(
                label,
                "address",
                f"creativecommons org licenses {_label_to_words(code + version)}",
                terms,
            )


def _spdx_tag_rules(terms_by_label: Mapping[str, str]) -> Iterator[Rule]:
    """Yield rules matching each license as the first or a later SPDX operand, with no prose in between."""
    tokens = sorted(
        {token for label in terms_by_label for token in _label_to_words(label).split()}
        | {"and", "only", "or"}
    )
    preceding_operands = f"(?:(?:{'|'.join(tokens)}|{known.EXCEPTION}) ){{1,40}}?"
    for label, terms in terms_by_label.items():
        for operand in (
            _label_to_words(label),
            f"{preceding_operands}(?:and|or)(?P<place> {_label_to_words(label)})",
        ):
            yield Rule(label, "tag", f"spdx license identifier {operand}", terms)


def standard_rules() -> list[Rule]:
    """Build a rule per known signature, plus grant and denial rules per name and SPDX tag rules per license."""
    rules = [
        Rule(label, "name", name, terms)
        for terms, names in known.NAMES.items()
        for label, name in names.items()
    ]
    rules += [*_gnu_rules(), *_creative_commons_rules()]
    terms_by_label = {rule.label: rule.terms for rule in rules}
    names = [(rule.label, rule.pattern) for rule in rules if rule.kind == "name"]
    for label, name in [*names, *known.ABBREVIATIONS.items()]:
        rules.append(
            Rule(
                label, "grant", f"(?:{known.GRANT_PREFIX}){name}", terms_by_label[label]
            )
        )
        rules.append(Rule(None, "denial", f"(?:{known.DENIAL_PREFIX}){name}"))
    for label, abbreviation in known.ABBREVIATIONS.items():
        rules.append(
            Rule(label, "name", f"license {abbreviation}", terms_by_label[label])
        )
    rules += _spdx_tag_rules(terms_by_label)
    terms_by_label |= known.UNNAMED_LICENSE_TERMS
    for kind, signatures in (
        ("clause", known.CLAUSES),
        ("address", known.URL_PATTERNS),
        ("mention", known.MENTIONS.items()),
    ):
        rules += [
            Rule(label, kind, pattern, terms_by_label[label])
            for label, pattern in signatures
        ]
    return rules + [
        Rule(None, "denial", pattern) for pattern in known.FALSE_POSITIVE_PATTERNS
    ]


class _Match(NamedTuple):
    start_word: int
    end_word: int
    rule: Rule


def _resolve_overlaps(matches: Sequence[_Match]) -> Iterator[tuple[_Match, bool]]:
    """Yield each match with a flag indicating whether it is suppressed.

    A match is suppressed if an accepted match contains it, or overlaps it and has higher priority.
    Matches are processed by descending priority, then descending length, then rule order.
    """
    max_end_by_word = defaultdict(int)
    priority_by_word = defaultdict(int)
    for match in sorted(
        matches,
        key=lambda match: (
            -PRIORITY[match.rule.kind],
            match.start_word - match.end_word,
        ),
    ):
        span, priority = (
            range(match.start_word, match.end_word),
            PRIORITY[match.rule.kind],
        )
        suppressed = max_end_by_word[span.start] >= span.stop or any(
            priority_by_word[pos] > priority for pos in span
        )
        if not suppressed:
            for pos in span:
                max_end_by_word[pos], priority_by_word[pos] = (
                    max(max_end_by_word[pos], span.stop),
                    priority,
                )
        yield match, suppressed


def _word_bounds(text: str) -> np.ndarray:
    """Return one row of start and end code point offsets per space-delimited word."""
    in_word = np.frombuffer(text.encode("utf-32-le"), np.uint32) != ord(" ")
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)


class _Scanner:
    """Per-task rule matcher that prefilters rules by keyword and compiles patterns lazily."""

    def __init__(self, rules: Sequence[Rule], keywords: Sequence[str]):
        self.rules = rules
        self.compiled = {}
        self.gates = ahocorasick.Automaton()
        self.ungated = [
            rule_index for rule_index, keyword in enumerate(keywords) if not keyword
        ]
        for rule_index, keyword in enumerate(keywords):
            if keyword:
                self.gates.add_word(keyword, (*self.gates.get(keyword, ()), rule_index))
        self.gates.make_automaton()

    def _hits(self, search_text: str) -> Iterator[tuple[int, int, Rule]]:
        candidate_groups = (
            {rule_indices for _, rule_indices in self.gates.iter(search_text)}
            if len(self.gates)
            else ()
        )
        for rule_index in sorted(set(self.ungated).union(*candidate_groups)):
            rule = self.rules[rule_index]
            if rule_index not in self.compiled:
                self.compiled[rule_index] = re.compile(f" (?:{rule.pattern})(?= )")
            group_index = self.compiled[rule_index].groupindex.get("place", 0)
            yield from (
                (*match.span(group_index), rule)
                for match in self.compiled[rule_index].finditer(search_text)
            )

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        normalized = text.translate(NORMALIZATION_TABLE)
        tokens = normalized.split()
        search_text = b" ".join([b"", *tokens, b""]).decode()
        if not (hits := list(self._hits(search_text))):
            return len(tokens), []
        spans = np.searchsorted(
            _word_bounds(search_text)[:, 0], [hit[:2] for hit in hits]
        ).tolist()
        matches = [_Match(*span, rule) for span, (_, _, rule) in zip(spans, hits)]
        starts, ends = _word_bounds(normalized.decode()).T
        detections = []
        for (start_word, end_word, rule), suppressed in sorted(
            _resolve_overlaps(matches), key=lambda resolved: resolved[0].start_word
        ):
            offsets = start_word, end_word, starts[start_word], ends[end_word - 1]
            detections.append(
                (
                    rule.label,
                    rule.kind,
                    rule.terms,
                    *offsets,
                    CONFIDENCE[rule.kind],
                    suppressed,
                )
            )
        return len(tokens), detections


def _result_columns(scan: Column) -> dict[str, Column]:
    accepted = F.filter(
        scan["detections"],
        lambda detection: ~detection["suppressed"] & detection["label"].isNotNull(),
    )
    strictness = F.transform(
        accepted,
        lambda detection: F.array_position(F.lit(list(TERMS)), detection["terms"]),
    )
    return {
        "n_words": scan["n_words"],
        "detections": scan["detections"],
        "licenses": F.array_sort(F.array_distinct(accepted["label"])),
        "license_terms": F.get(
            F.lit(list(TERMS)), (F.array_max(strictness) - 1).cast("int")
        ),
        "license_score": F.coalesce(F.array_max(accepted["confidence"]), F.lit(0.0)),
    }


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] | None = None, separators: str = ""
) -> DataFrame:
    """Add each text's sorted ``licenses``, strictest ``license_terms`` and highest ``license_score``.

    Also adds ``n_words`` and ``detections``, which lists all matches, including suppressed ones, by start position.
    Word and code point offsets are zero-based and end-exclusive. Words are runs of ASCII letters, digits and
    non-ASCII characters. Pass ``separators``, such as ``TYPOGRAPHIC_SEPARATORS``, to split on additional characters.
    For matches with the same span and kind, the earlier rule takes precedence.

    Matching uses only the text, so IDs may be null or duplicated. Texts are never truncated. A null, empty or
    unmatched text has no licenses, null terms and a score of 0. No shuffle is required.
    """
    rules = standard_rules() if rules is None else list(rules)
    keywords = [
        extract_keyword(rule.pattern) and extract_keyword(f" {rule.pattern} ")
        for rule in rules
    ]

    @F.arrow_udf(from_arrow_type(SCAN_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(rules, keywords)
        for texts in slice_batches(batches):
            yield pa.array(list(map(scanner.scan, texts.to_pylist())), SCAN_RESULT_TYPE)

    text = F.make_valid_utf8(text_or_empty())
    cleaned_text = (
        F.translate(text, separators, " " * len(separators)) if separators else text
    )
    return add_result_columns(docs, scan(cleaned_text.cast("binary")), _result_columns)


def is_license_allowed(terms: str) -> Column:
    """Check that a scanned text has no license stricter than ``terms``. True if no license was detected."""
    if terms not in TERMS:
        raise ValueError(f"The terms are one of {list(TERMS)}.")
    return F.col("license_terms").isNull() | F.col("license_terms").isin(
        *TERMS[: TERMS.index(terms) + 1]
    )
