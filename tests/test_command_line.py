"""Tests for the CLI and job working directories."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from airshed import cli, runtime
from airshed.catalog import JOBS
from airshed.sources.outputs import Outputs
from tests.support import collect_sorted_tuples


def test_job_accepts_as_of_date_and_writes_result(spark, awkward, tmp_path, capsys):
    cli.main(
        [
            "forecast_exceedance",
            "--data-dir",
            awkward,
            "--output-dir",
            str(tmp_path),
            "--as-of",
            "2024-12-30",
        ]
    )
    assert "probability of dangerous pollution in" in capsys.readouterr().out
    for name in ("results/forecast_exceedance", "alerts/2024-12-30"):
        assert set(
            collect_sorted_tuples(Outputs(spark, tmp_path).read(name), "date")
        ) == {(date(2024, 12, 31),), (date(2025, 1, 1),)}


def test_options_are_parsed_using_parameter_types(spark, awkward, capsys):
    cli.main(
        [
            "city_catalog_search",
            "--data-dir",
            awkward,
            "--country",
            "XB",
            "--limit",
            "1",
        ]
    )
    stdout = capsys.readouterr().out
    assert "Moor  Side" in stdout and "Mz" not in stdout


def test_filters_by_city_and_date_range(spark, awkward, tmp_path):
    filter_args = [
        "--cities",
        "Twin",
        "--first-day",
        "2023-05-01",
        "--last-day",
        "2023-06-30",
    ]
    cli.main(
        [
            "monthly_profile",
            "--data-dir",
            awkward,
            "--output-dir",
            str(tmp_path),
            *filter_args,
        ]
    )
    profile_df = Outputs(spark, tmp_path).read("results/monthly_profile")
    assert collect_sorted_tuples(profile_df, "city", "month") == [
        ("Twin", 5),
        ("Twin", 6),
    ]


def test_missing_required_option_exits_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["fetch_city", "--data-dir", "anywhere", "--kind", "weather"])
    assert "--city" in capsys.readouterr().err


def test_every_job_is_listed_in_help_and_readme():
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []


def cluster_session(shared_folder):
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = shared_folder
    return session


def test_work_folder_is_under_configured_shared_folder():
    assert runtime.new_work_folder(cluster_session("hdfs:///shared/")).startswith(
        "hdfs:///shared/airshed-"
    )


def test_cluster_without_shared_folder_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_work_folder(cluster_session(None))
