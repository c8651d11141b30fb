"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from tillflow.cli import monitoring, payments, queries, sales, shop
from tillflow.session import create_session
from tillflow.storage import discarding_intermediates

JOBS = (*sales.JOBS, *payments.JOBS, *monitoring.JOBS, *shop.JOBS, *queries.JOBS)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillflow", description="Run one of the library's jobs on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.name, help=job.run.__doc__, description=job.run.__doc__
        )
        for option in job.options:
            subparser.add_argument(option.flag, **option.settings)
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    with discarding_intermediates():
        args.job.run(create_session(f"tillflow {args.job.name}"), args)
