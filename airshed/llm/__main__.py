"""The corpus jobs on the command line: ``python -m airshed.llm <job> --data-dir … [--output-dir …]``."""

from airshed.catalog import discover_jobs
from airshed.cli import main
from airshed.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
