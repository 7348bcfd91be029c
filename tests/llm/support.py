"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def make_random_text(seed: int, n_words: int, per_line: int = 12) -> str:
    """Generate random text that shares no long passage with text from a different seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioukmnprstvé", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, n_words, per_line)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words and return the text as a single line."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


# Nulls, empty and very long texts, duplicate rows, duplicate IDs and int64 boundary IDs.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (None, None),
    (None, make_random_text(901, 90)),
    (None, make_random_text(902, 90)),
    (904, make_random_text(903, 90)),
    (904, make_random_text(903, 90)),
    (905, make_random_text(904, 90)),
    (905, make_random_text(905, 90)),
    (906, make_random_text(906, 30_000)),
    (-(2**63), "İstanbul 😀 \x00 ǅ\u00a0ß\u2028 K"),
    (2**63 - 1, "one"),
]


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
