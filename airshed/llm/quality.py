"""Heuristic quality rules, run as a short-circuit cascade ordered by rows rejected per unit of cost.

The thresholds follow the filters of Rae et al., "Scaling Language Models" (2021).
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.columns import let, text_or_empty
from airshed.llm.frames import stored, add_result_columns

WORD_PATTERN = r"\S++"  # Java regexes treat only ASCII whitespace as whitespace.
SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
ALLOWED_REPEATS = 2  # A short text may legitimately repeat its header as a footer.
POSITION_BITS = 31  # Enough for any array index.
SAMPLE_ROWS = 2_000
TIMING_RUNS = 3
MIN_SECONDS = 1e-3

Rule = Callable[[Column], Column]


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(items: Column) -> Column:
    return (F.size(items) - F.size(F.array_distinct(items))).cast("long")


def _count_characters(tokens: Column) -> Column:
    return F.length(F.array_join(tokens, "")).cast("long")


def _duplicate_positions(
    items: Column, value: Callable[[Column], Column], place: Callable[[Column], Column]
) -> Column:
    """Return the positions of items with duplicate values. Sorting ``items`` must make equal values adjacent."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        indices = F.sequence(F.lit(1), F.size(sorted_items) - 1)
        duplicate_indices = F.filter(
            indices, lambda i: value(sorted_items[i]) == value(sorted_items[i - 1])
        )
        positions = F.flatten(
            F.transform(
                duplicate_indices,
                lambda i: F.array(place(sorted_items[i - 1]), place(sorted_items[i])),
            )
        )
        return F.when(F.size(sorted_items) > 1, F.array_distinct(positions)).otherwise(
            F.array()
        )

    return let(F.sort_array(items), find_adjacent_duplicates)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Trigrams are sorted as integers, with a hash packed above the position. Only hash matches are compared as text.
    """

    def pack_trigram(start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(tokens[start], tokens[start + 1], tokens[start + 2]),
            POSITION_BITS,
        ).bitwiseOR(start)

    def build_trigram(start: Column) -> Column:
        phrase = F.concat_ws(" ", tokens[start], tokens[start + 1], tokens[start + 2])
        return F.struct(phrase.alias("phrase"), start.alias("at"))

    candidates = _duplicate_positions(
        F.transform(F.sequence(F.lit(0), F.size(tokens) - 3), pack_trigram),
        value=lambda packed: F.shiftright(packed, POSITION_BITS),
        place=lambda packed: packed.bitwiseAND(2**POSITION_BITS - 1).cast("int"),
    )
    starts = _duplicate_positions(
        F.transform(candidates, build_trigram),
        value=lambda trigram: trigram["phrase"],
        place=lambda trigram: trigram["at"],
    )
    covered_positions = F.array_distinct(
        F.flatten(
            F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        )
    )
    return (
        F.when(F.size(tokens) > 3, F.size(covered_positions)).otherwise(0).cast("long")
    )


def _is_repetitive(repeated: Column, total: Column) -> Column:
    return 100 * repeated > MAX_REPEATED_PERCENT * total.cast("long")


def _frequency_rule(
    pattern: str, max_ratio: float, split_text: Callable[[Column], Column]
) -> Rule:
    """Build a rule that rejects over ``max_ratio`` matches per word or line. Texts with no match are not split."""
    return lambda text: let(
        _count_matches(text, pattern),
        lambda n_matches: (n_matches > 0)
        & (n_matches > max_ratio * F.size(split_text(text))),
    )


# Each rule evaluates to true for a text that it rejects.
BASE_RULES: Mapping[str, Rule] = {
    "too_short": lambda text: _count_matches(text, WORD_PATTERN) < MIN_WORDS,
    "repeated_phrases": lambda text: let(
        words(text),
        lambda tokens: _is_repetitive(_count_repeated_words(tokens), F.size(tokens)),
    ),
}
CONTENT_RULES: Mapping[str, Rule] = {
    "odd_word_length": lambda text: let(
        words(text),
        lambda tokens: ~_count_characters(tokens).between(
            3.0 * F.size(tokens), 10.0 * F.size(tokens)
        ),
    ),
    "symbols": _frequency_rule(SYMBOL_PATTERN, 0.1, words),
    "few_letters": _frequency_rule(r"(?<!\S)[^\s\p{L}]++(?!\S)", 0.2, words),
    "shouting": _frequency_rule(r"\p{Lu}{2,}", 0.5, words),
    "repeated_lines": lambda text: let(
        _non_blank_lines(text),
        lambda lines: _count_duplicates(lines)
        > F.greatest(0.3 * F.size(lines), F.lit(ALLOWED_REPEATS)),
    ),
    "bullet_list": _frequency_rule(r"(?md)^[ \t]*[-*•]", 0.9, _non_blank_lines),
    "cut_off_lines": _frequency_rule(
        r"(?md)(?:\.\.\.|…)[ \t\r]*$", 0.3, _non_blank_lines
    ),
    "placeholder": lambda text: text.rlike("(?i)lorem ipsum"),
}
RULES = {**BASE_RULES, **CONTENT_RULES}


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its rejection rate on the sample rows that reached it, and its runtime on the full sample."""

    name: str
    rejects: Rule
    selectivity: float
    seconds: float


def order_rules(
    rules: Mapping[str, Rule],
    seconds: Mapping[str, float],
    outcome_counts: Mapping[frozenset[str], int],
) -> list[CascadeStep]:
    """Order rules greedily by remaining rows rejected per second, breaking ties by lowest cost.

    ``outcome_counts`` counts rows by the set of rules that they fail, so a rule gets no credit for rows
    that an earlier one already rejects.
    """
    steps, remaining = [], list(rules)
    while remaining:
        rejection_counts = {
            name: sum(
                count
                for failed_rules, count in outcome_counts.items()
                if name in failed_rules
            )
            for name in remaining
        }
        best = max(
            remaining,
            key=lambda name: (rejection_counts[name] / seconds[name], -seconds[name]),
        )
        steps.append(
            CascadeStep(
                best,
                rules[best],
                rejection_counts[best] / max(sum(outcome_counts.values()), 1),
                seconds[best],
            )
        )
        outcome_counts = {
            failed_rules: count
            for failed_rules, count in outcome_counts.items()
            if best not in failed_rules
        }
        remaining.remove(best)
    return steps


def time_rules(sample: DataFrame, rules: Mapping[str, Rule]) -> dict[str, float]:
    """Return each rule's runtime in seconds on the sample's ``text``, minus the baseline read time.

    The rules run round-robin ``TIMING_RUNS`` times and the fastest run is used, so that neither first-run
    compilation nor transient cluster load inflates a rule's cost.
    """

    def time_rule(rule: Rule) -> float:
        writer = (
            sample.select(rule(F.col("text")).alias("rejected"))
            .write.format("noop")
            .mode("append")
        )
        start_time = time.perf_counter()
        writer.save()
        return time.perf_counter() - start_time

    rules_to_time = [lambda text: F.octet_length(text) > 0, *rules.values()]
    timings = [list(map(time_rule, rules_to_time)) for _ in range(TIMING_RUNS)]
    baseline, *best_times = map(min, zip(*timings))
    return {
        name: max(seconds - baseline, MIN_SECONDS)
        for name, seconds in zip(rules, best_times)
    }


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[CascadeStep]:
    """Order the rules by their runtime and rejection counts on a sample of about ``sample_rows`` texts."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = stored(
        docs.select(text_or_empty().alias("text"))
        .sample(fraction, seed=0)
        .hint("rebalance")
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(rule(F.col("text")), name) for name, rule in rules.items()))
    )
    outcome_counts = {
        frozenset(names): count
        for names, count in sample.groupBy(failed_rules).count().collect()
    }
    return order_rules(rules, time_rules(sample, rules), outcome_counts)


def apply_cascade(docs: DataFrame, steps: Sequence[CascadeStep]) -> DataFrame:
    """Add ``rejected_by``, the first step that rejects a text, and ``kept``. Later steps are skipped for that text.

    ``kept`` does not depend on step order. Each row is evaluated on its own full text, regardless of id or length.
    A null text is treated as empty, and a rule that returns null does not reject.
    """
    rejections = (F.when(step.rejects(text_or_empty()), step.name) for step in steps)
    reason = F.coalesce(*rejections, F.lit(None).cast("string"))
    return add_result_columns(
        docs, reason, lambda name: {"rejected_by": name, "kept": name.isNull()}
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add text quality metrics. All counts are 0 for a null or empty text.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words``. ``base_failed`` is true if any of ``BASE_RULES`` rejects the text.
    """

    def compute_word_stats(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("total"),
            _count_characters(tokens).alias("characters"),
            _count_repeated_words(tokens).alias("repeated"),
        )

    def build_metric_columns(counts: Column) -> dict[str, Column]:
        return {
            "n_words": counts["total"],
            "word_chars": counts["characters"],
            "n_symbols": _count_matches(text_or_empty(), SYMBOL_PATTERN),
            "n_dup_lines": let(_non_blank_lines(text_or_empty()), _count_duplicates),
            "n_repeat_words": counts["repeated"],
            "base_failed": (counts["total"] < MIN_WORDS)
            | _is_repetitive(counts["repeated"], counts["total"]),
        }

    return add_result_columns(
        docs, let(words(text_or_empty()), compute_word_stats), build_metric_columns
    )
