"""The command line: ``python -m airshed <job> --data-dir … [--output-dir …] [options]``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from airshed.catalog import JOBS, Jobs
from airshed.runtime import build_session
from airshed.sources.outputs import Outputs
from airshed.sources.tables import DataDir, Selection

OPTION_TYPES = {date: date.fromisoformat, int: int, float: float}
COMMON_PARAMETERS = ("spark", "data_dir", "output_dir")
SELECTION_OPTIONS = ("data_dir", "cities", "first_day", "last_day", "stores_dir")


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job-specific parameter."""
    parser = argparse.ArgumentParser(
        prog="airshed", description="Air-quality analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output-dir", help="where to keep the job's tables and results/<job>"
        )
        if inspect.signature(job).parameters["data_dir"].annotation == DataDir:
            subparser.add_argument(
                "--cities", nargs="+", help="study only these registered cities"
            )
            subparser.add_argument(
                "--first-day", type=date.fromisoformat, help="study no earlier day"
            )
            subparser.add_argument(
                "--last-day", type=date.fromisoformat, help="study no later day"
            )
            subparser.add_argument(
                "--stores-dir",
                help="read the stores from this output folder of bucketed_panel",
            )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in COMMON_PARAMETERS:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=OPTION_TYPES.get(parameter.annotation, str),
                    required=required,
                    default=parameter.default,
                    help=None if required else "default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job, write its result if an output directory is given, and show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("output_dir")
    if "output_dir" in inspect.signature(jobs[job_name]).parameters:
        options["output_dir"] = output_dir
    if "cities" in options:
        options["data_dir"] = Selection(*map(options.pop, SELECTION_OPTIONS))
    spark = build_session()
    result_df = jobs[job_name](spark, **options)
    if output_dir is not None:
        result_df = Outputs(spark, output_dir).write(f"results/{job_name}", result_df)
    result_df.show(truncate=False)
