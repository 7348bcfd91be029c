"""Convert raw documents to training tokens: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage processes the full output of the previous one. All but the last preserve their input columns,
regardless of column names. Empty input produces empty output. Null or empty text is treated as clean
and has no tokens, and a null ID alone never causes a row to be dropped. No stage truncates text,
regardless of its length.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import bpe
from airshed.llm.decontamination import find_leaks
from airshed.llm.frames import repartition_if_needed
from airshed.llm.near_duplicates import keep_one_of_each_group
from airshed.llm.secret_scan import redacted, scan_secrets
from airshed.llm.tables import read_table, read_training_labels
from airshed.llm.toxicity import fit_toxicity, score_toxicity
from airshed.runtime import build_session
from airshed.sources.outputs import Outputs


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Alias the extra columns by position to avoid name collisions with operator output."""
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"column_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_input_columns(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    return result_df.select(_alias_extra_columns(docs).columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove toxic documents using a model fitted on the labelled documents in ``sf_dir``."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return _restore_input_columns(
        docs,
        score_toxicity(repartition_if_needed(_alias_extra_columns(docs)), model).filter(
            "NOT is_toxic"
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate group to a single row with the lowest ID, even if that ID is repeated."""
    return _restore_input_columns(
        docs, keep_one_of_each_group(_alias_extra_columns(docs))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain at least half of a benchmark item."""
    flagged_df = find_leaks(
        _alias_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_input_columns(docs, flagged_df.filter("NOT contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``, if present, for the modified documents."""
    redacted_df = scan_secrets(_alias_extra_columns(docs)).withColumn(
        "text", redacted(F.col("text"), F.col("secrets"))
    )
    if "n_chars" in docs.columns:
        n_chars_field = redacted_df.schema[docs.columns.index("n_chars")]
        redacted_length = F.when(
            F.size("secrets") > 0, F.length("text").cast(n_chars_field.dataType)
        )
        redacted_df = redacted_df.withColumn(
            n_chars_field.name, F.coalesce(redacted_length, n_chars_field.name)
        )
    return _restore_input_columns(docs, redacted_df)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids`` and ``n_tokens``. The job fails if the tokens do not decode to the input text."""
    encoded_df = bpe.encode(
        _alias_extra_columns(docs),
        bpe.serialise_model(bpe.read_ranks()),
        round_trip=True,
    )
    round_trip_ok = F.col("decoded") == F.make_valid_utf8(
        F.coalesce("text", F.lit(""))
    ).cast("binary")
    token_ids = F.when(round_trip_ok, F.col("token_ids")).otherwise(
        F.raise_error("Tokens do not decode to their text.")
    )
    name_pairs = zip(encoded_df.columns, docs.columns)
    input_cols = (
        F.col(alias).alias(name)
        for alias, name in name_pairs
        if name.lower() not in ("token_ids", "n_tokens")
    )
    return encoded_df.select(*input_cols, token_ids.alias("token_ids"), "n_tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet for the next stage to read.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    outputs = Outputs(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = outputs.once(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and tokenise a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="where to keep the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
