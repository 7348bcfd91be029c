import re
from collections import Counter
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from airshed.llm import quality, queries
from airshed.llm.quality import CascadeStep
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_random_text,
    uses_python_udf,
)
from tests.support import collect_sorted_tuples

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text: str | None) -> list:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    n_repeat_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


def test_counts_match_brute_force(spark):
    half_repeated_text = (
        f"{make_random_text(1, 15)} {make_random_text(2, 30)} {make_random_text(1, 15)}"
    )
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n\n \nx\n \nx\r\n<é>|",
        half_repeated_text,
        "z " * 50_000,
    ]
    metrics_df = quality.measure(
        make_documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    )
    assert not uses_python_udf(metrics_df)
    for row in metrics_df.collect():
        assert [row[name] for name in COUNTS] == brute_force(row.text)


def test_measure_ignores_hash_collisions_and_splits_only_on_ascii_whitespace(spark):
    # This many distinct windows produce about fifteen collisions in a 33-bit hash.
    distinct_words = " ".join(map(str, range(500_000)))
    whitespace_text = "x".join(
        chr(code) for code in range(0x3001) if code < 0x100 or chr(code).isspace()
    )
    for row in quality.measure(
        make_documents(spark, enumerate([f"{distinct_words} 7 8 9", whitespace_text]))
    ).collect():
        assert [row[name] for name in COUNTS] == brute_force(row.text)


def test_each_rule_rejects_its_target_text_regardless_of_rule_order(spark):
    clean_text = make_random_text(3, 120)
    bad_text_by_rule = {
        "too_short": make_random_text(4, 49),
        "repeated_phrases": " ".join([make_random_text(5, 11)] * 9),
        "odd_word_length": clean_text.replace(" ", "mmmmmmmmm "),
        "symbols": clean_text.replace(" ", "# "),
        "few_letters": " ".join(
            f"{word} {i}00" for i, word in enumerate(clean_text.split())
        ),
        "shouting": clean_text.upper(),
        "repeated_lines": "\nagain\n".join(clean_text.split("\n")),
        "bullet_list": "-" + clean_text.replace("\n", "\n-"),
        "cut_off_lines": clean_text.replace("\n", "...\n"),
        "placeholder": f"Lorem ipsum {clean_text}",
    }
    assert set(bad_text_by_rule) == set(quality.RULES)
    docs = make_documents(
        spark, [*enumerate([*bad_text_by_rule.values(), clean_text]), (None, None)]
    )
    steps = quality.plan_cascade(docs)
    for ordered_steps in (steps, steps[::-1]):
        results = collect_sorted_tuples(
            quality.apply_cascade(docs, ordered_steps), "doc_id", "rejected_by", "kept"
        )
        assert [row[1:] for row in results] == [
            *((name, False) for name in ["too_short", *bad_text_by_rule]),
            (None, True),
        ]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = dict.fromkeys(["slow", "cheap", "shadowed", "idle"])
    seconds = {"slow": 10, "cheap": 1, "shadowed": 2, "idle": 0.5}
    outcomes = {
        frozenset({"slow"}): 50,
        frozenset({"cheap", "shadowed"}): 20,
        frozenset(): 30,
    }
    steps = quality.order_rules(rules, seconds, outcomes)
    assert [(step.name, step.selectivity) for step in steps] == [
        ("cheap", 0.2),
        ("slow", 0.625),
        ("idle", 0),
        ("shadowed", 0),
    ]


def test_rule_timing_ignores_cold_starts_and_outliers(spark, monkeypatch):
    # Mock durations in seconds for three trials: (baseline read, cheap rule, expensive rule).
    trials = [(9, 30, 8), (1, 2, 50), (40, 60, 6)]
    clock = iter(
        [
            timestamp
            for trial in trials
            for seconds in trial
            for timestamp in (0, seconds)
        ]
    )
    monkeypatch.setattr(
        quality, "time", SimpleNamespace(perf_counter=lambda: next(clock))
    )
    rules = {"cheap": quality.RULES["placeholder"], "dear": quality.RULES["shouting"]}
    assert quality.time_rules(make_documents(spark, [(1, "a text")]), rules) == {
        "cheap": 1,
        "dear": 5,
    }


def test_cascade_short_circuits_after_first_rejection(spark):
    steps = [
        CascadeStep("short", lambda text: F.length(text) < 5, 0, 0),
        CascadeStep(
            "fragile", lambda text: F.assert_true(F.length(text) >= 5).isNotNull(), 0, 0
        ),
    ]
    docs = make_documents(spark, [(1, "abc"), (2, "abcdef")]).repartition(2)
    assert collect_sorted_tuples(
        quality.apply_cascade(docs, steps), "doc_id", "rejected_by"
    ) == [(1, "short"), (2, None)]


def test_quality_report_matches_brute_force_and_labels(spark, sample):
    report = (
        queries.quality_report(spark, sample)
        .toPandas()
        .merge(pd.read_parquet(f"{sample}/documents.parquet"))
    )
    assert report[COUNTS].values.tolist() == [
        brute_force(text) for text in report["text"]
    ]
    assert not report[report["base_failed"]]["kept"].any()
    kept_by_label = (
        report[~report["base_failed"]]
        .merge(pd.read_parquet(f"{sample}/labels.parquet"))
        .groupby("quality")["kept"]
    )
    assert kept_by_label.mean()[1] > 0.97 and kept_by_label.mean()[0] < 0.2
