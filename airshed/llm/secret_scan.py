"""Credential detection and redaction, using a trigram index to prefilter the documents each rule scans."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm import trigrams
from airshed.llm.columns import end_offsets, let, merge_spans, mask_spans, text_or_empty
from airshed.llm.frames import join_results, checkpoint_with_broadcast_hint


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    Matches are leftmost and non-overlapping. Those whose capture ``group`` is shorter than ``min_length``
    characters are filtered out after matching.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Patterns for secret assignments, access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Patterns for the documented formats of common tokens and keys.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(?:-----END [A-Z ]*-----)?",
    ),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer [A-Za-z0-9._~+/=-]{24,}"),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s:/@]{3,}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def _find_match_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's match spans, with offsets computed from the cumulative lengths of preceding gaps and matches."""
    pattern = F.lit(rule.pattern)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        match_records = F.arrays_zip(
            matches.alias("match"),
            F.regexp_extract_all(text, pattern, rule.group).alias("value"),
            end_offsets(
                F.zip_with(gaps, matches, lambda gap, match: F.concat(gap, match))
            ).alias("end"),
        )
        return F.transform(
            F.filter(match_records, lambda m: F.length(m["value"]) >= rule.min_length),
            lambda m: F.struct(
                (m["end"] - F.length(m["match"])).alias("start"),
                F.lit(rule_index).alias("rank"),
                m["end"].alias("end"),
            ),
        )

    return let(F.regexp_extract_all(text, pattern, 0), build_spans)


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a ``secrets`` column with the kind, start and end of every match, sorted by start and then rule order.

    Offsets are zero-based, end-exclusive and in code points. Rules with required trigrams scan only the
    candidates from the index, which is built from ``docs`` unless one is provided. Other rules scan every
    document. Each row is verified against its own text, so null or duplicate ids do not affect the result.
    Null or empty text yields no secrets. Text is indexed and verified in full, regardless of length.
    """
    queries = {rule: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule in rules if queries[rule] != trigrams.MATCH_ALL]
    blocks_df = trigrams.search_index(
        trigrams.build_trigram_index(docs) if index is None else index,
        [queries[r] for r in indexed_rules],
    )
    kinds = F.lit([rule.kind for rule in rules])

    def apply_rule(block: Column, rule: SecretRule, rule_index: int) -> Column:
        has_match = text_or_empty().rlike(rule.pattern)
        if rule in indexed_rules:
            candidate_bitmap = F.coalesce(
                block["candidates"][indexed_rules.index(rule)], F.lit(0)
            )
            has_match = (
                candidate_bitmap.bitwiseAND(trigrams.posting_bit()) != 0
            ) & has_match
        return F.when(
            has_match, _find_match_spans(text_or_empty(), rule, rule_index)
        ).otherwise(F.array())

    def label_span(span: Column) -> Column:
        return F.struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    def build_result_columns(block: Column) -> dict[str, Column]:
        spans = F.concat(
            *(
                apply_rule(block, rule, rule_index)
                for rule_index, rule in enumerate(rules)
            )
        )
        return {"secrets": F.transform(F.sort_array(spans), label_span)}

    return join_results(
        docs,
        trigrams.posting_block(),
        checkpoint_with_broadcast_hint(blocks_df),
        build_result_columns,
    )


def redacted(text: Column, secrets: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each group of overlapping or adjacent secret spans with a single ``mask``. Null text returns null."""
    return F.when(
        F.size(secrets) > 0,
        let(merge_spans(secrets), lambda spans: mask_spans(text, spans, mask)),
    ).otherwise(text)
