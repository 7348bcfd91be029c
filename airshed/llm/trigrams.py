"""A trigram inverted index, searched with Boolean queries derived from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index is lowercased, and each
posting is a 64-bit bitmap over a block of consecutive documents, so AND and OR are single instructions.
"""

import operator
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ALTERNATIVES = 16
CONTROL_ESCAPES = {"t": "\t", "n": "\n", "r": "\r", "f": "\f"}
ESCAPE_PATTERN = r"\\x[0-9A-Fa-f]{2}|\\[tnrf]|\\[^A-Za-z0-9]"
CLASS_MEMBER = re.compile(
    rf"({ESCAPE_PATTERN}|[^\\])(?:-({ESCAPE_PATTERN}|[^\\]))?|\\."
)
# The subset of Java regex syntax supported for trigram extraction. Any other syntax falls back to a full scan.
TOKEN = re.compile(
    rf"""
      (?P<empty>    [$^] | \\[bBAZz] | \(\?[idms-]+\) )
    | (?P<look>     \(\?<?[=!] )
    | (?P<group>    \((?!\?) | \(\?(?:[idms-]*: | > | <[A-Za-z0-9]+>) )
    | (?P<close>    \) )
    | (?P<bar>      \| )
    | (?P<repeat>   [?*+] | \{{\d+(?:,\d*)?\}} ) [?+]?
    | (?P<members>  \[\^?+(?:\\[^cQ] | [^\[\]\\])+\] )
    | (?P<anything> \. | \\[dDhHsSvVwWR] | \\[1-9]\d* )
    | (?P<literal>  {ESCAPE_PATTERN} | [^\\\[({{] )
    | (?P<other>    . )
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR over trigrams and subqueries."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())

# The exact set of strings a subpattern can match if that set is small, otherwise a query that every match satisfies.
MatchInfo = set[str] | Query


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)


def _as_query(known: MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in known
    )


def _code_point(literal: str) -> int:
    if literal.startswith(r"\x"):
        return int(literal[2:], 16)
    return ord(
        literal if len(literal) == 1 else CONTROL_ESCAPES.get(literal[1], literal[1])
    )


def _analyse_character_class(members: str) -> MatchInfo:
    """Return the lowercased members of a small ASCII character class, or ``MATCH_ALL`` for any other class."""
    parsed_members = CLASS_MEMBER.findall(members)
    if (
        members.startswith("^")
        or "&&" in members
        or not all(first for first, _ in parsed_members)
    ):
        return MATCH_ALL
    ranges = [
        (_code_point(first), _code_point(last or first))
        for first, last in parsed_members
    ]
    if any(last > 127 for _, last in ranges):
        return MATCH_ALL
    characters = {
        chr(code).lower() for first, last in ranges for code in range(first, last + 1)
    }
    return characters if 0 < len(characters) <= MAX_ALTERNATIVES else MATCH_ALL


def _analyse_repetition(body: MatchInfo, quantifier: str) -> MatchInfo:
    min_repeats = (
        int(quantifier.strip("{}").split(",")[0])
        if quantifier.startswith("{")
        else int(quantifier == "+")
    )
    if min_repeats > 0:
        return _as_query(_analyse_concatenation([body] * min(min_repeats, 3)))
    return (
        body | {""}
        if quantifier in ("?", "{0,1}") and isinstance(body, set)
        else MATCH_ALL
    )


def _analyse_concatenation(parts: Iterable[MatchInfo]) -> MatchInfo:
    clauses, strings = [], {""}
    for part in parts:
        if isinstance(part, Query):
            clauses += [_as_query(strings), part]
            strings = {""}
        elif len(strings) * len(part) > MAX_ALTERNATIVES:
            clauses.append(_as_query(strings))
            strings = part
        else:
            strings = {prefix + suffix for prefix in strings for suffix in part}
    return _all_of([*clauses, _as_query(strings)]) if clauses else strings


def _analyse_alternation(branches: Iterable[Iterable[MatchInfo]]) -> MatchInfo:
    first, *rest = alternatives = list(map(_analyse_concatenation, branches))
    if all(isinstance(alternative, set) for alternative in alternatives):
        return first.union(*rest)
    return _any_of(map(_as_query, alternatives)) if rest else first


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every text matching a Java regex satisfies. Return ``MATCH_ALL`` if no trigram is required."""
    group_stack, branches = [], [[]]
    for token in TOKEN.finditer(pattern):
        kind = token.lastgroup
        token_text = token[token.lastgroup]
        parts = branches[-1]
        match kind:
            case "literal" | "members":
                parts.append(
                    _analyse_character_class(
                        token_text if kind == "literal" else token_text[1:-1]
                    )
                )
            case "empty" | "anything":
                parts.append({""} if kind == "empty" else MATCH_ALL)
            case "repeat" if (
                parts and TOKEN.match(f"{pattern}|", token.end()).lastgroup != "repeat"
            ):
                parts.append(_analyse_repetition(parts.pop(), token_text))
            case "bar":
                branches.append([])
            case "group" | "look":
                group_stack.append((kind, branches))
                branches = [[]]
            case "close" if group_stack:
                group_info, (group_kind, branches) = (
                    _analyse_alternation(branches),
                    group_stack.pop(),
                )
                branches[-1].append(group_info if group_kind == "group" else {""})
            case _:
                return MATCH_ALL
    return MATCH_ALL if group_stack else _as_query(_analyse_alternation(branches))


def _posting_id() -> Column:
    """Return a document's index id. Rows with colliding ids share postings, which can only add false positives."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def posting_block() -> Column:
    """Return the id of the 64-document block that contains a document."""
    return F.shiftright(_posting_id(), 6)


def posting_bit() -> Column:
    """Return a document's bitmask within its block."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), _posting_id().bitwiseAND(63).cast("int")
    )


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Return one row per byte ``trigram`` and ``block``, with a bitmap of the ``documents`` that contain it.

    Write the index out to reuse it across scans. If it stays lazy, a search's trigram filter is pushed down
    below the aggregation, so only matching postings are shuffled.
    """
    texts = docs.filter(F.octet_length("text") >= 3).select(
        posting_block().alias("block"),
        posting_bit().alias("bit"),
        F.lower("text").cast("binary").alias("bytes"),
    )
    positions = texts.select(
        "*", F.explode(F.sequence(F.lit(1), F.length("bytes") - 2)).alias("at")
    )
    trigram = F.substring("bytes", F.col("at"), 3).cast("string").alias("trigram")
    return positions.groupBy(trigram, "block").agg(F.bit_or("bit").alias("documents"))


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return the matching blocks, with one bitmap per query in ``candidates``. Queries must not be ``MATCH_ALL``."""

    def build_bitmap(term: Query | str) -> Column:
        if isinstance(term, str):
            return F.coalesce(F.col("postings")[term], F.lit(0))
        bitwise_op = "bitwiseAND" if term.needs_all else "bitwiseOR"
        return reduce(
            lambda left, right: getattr(left, bitwise_op)(right),
            map(build_bitmap, term.terms),
        )

    query_trigrams = sorted(
        reduce(operator.or_, (query.trigrams() for query in queries), set())
    )
    postings = F.map_from_entries(
        F.collect_list(F.struct("trigram", "documents"))
    ).alias("postings")
    blocks = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings)
    )
    candidates = blocks.select(
        "block",
        F.array(*map(build_bitmap, queries)).cast("array<long>").alias("candidates"),
    )
    return candidates.filter(F.exists("candidates", lambda bitmap: bitmap != 0))
