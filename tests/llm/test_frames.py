from collections import Counter

from pyspark.sql import functions as F

from airshed.llm import frames
from tests.llm.support import EDGE_CASE_ROWS, make_documents, make_random_text

ROWS = [
    *((doc_id, make_random_text(doc_id, 5)) for doc_id in range(900)),
    *EDGE_CASE_ROWS,
]


def round_trip_parquet(spark, folder, rows, n_files: int):
    make_documents(spark, rows).repartition(n_files).write.parquet(str(folder))
    return spark.read.parquet(str(folder))


def test_repartitions_single_small_file_across_all_cores_and_preserves_rows(
    spark, tmp_path
):
    repartitioned = frames.repartition_if_needed(
        round_trip_parquet(spark, tmp_path / "one", ROWS, 1)
    )
    assert (
        repartitioned.select(F.spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert Counter(map(tuple, repartitioned.collect())) == Counter(ROWS)
    assert (
        frames.repartition_if_needed(
            round_trip_parquet(spark, tmp_path / "empty", [], 1)
        ).collect()
        == []
    )


def test_skips_repartition_for_many_files_or_one_large_file(
    spark, tmp_path, monkeypatch
):
    multi_file_df = round_trip_parquet(
        spark, tmp_path / "many", ROWS, spark.sparkContext.defaultParallelism
    )
    assert frames.repartition_if_needed(multi_file_df) is multi_file_df
    monkeypatch.setattr(frames, "TASK_BYTES", 100)
    large_file_df = round_trip_parquet(spark, tmp_path / "large", ROWS, 1)
    assert frames.repartition_if_needed(large_file_df) is large_file_df
