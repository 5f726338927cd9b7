"""Command-line interface. All jobs are idempotent, so a scheduler can safely retry failures."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fraudloom.catalog import all_queries, summary
from fraudloom.commands import batch, live
from fraudloom.errors import DataError
from fraudloom.session import create_job_session
from fraudloom.sources.scratch import scratch_space

logger = logging.getLogger("fraudloom")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. The exit code is 1 for a failed data check and 2 for invalid arguments.

    If `spark` is not provided, create a session and clean up its scratch space on exit.
    """
    args = _parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:34} {summary(query)}")
        return 0
    if spark:
        return _run_command(spark, args)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    with create_job_session(args.command) as job_session, scratch_space(job_session):
        return _run_command(job_session, args)


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = ArgumentParser(prog="fraudloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.").set_defaults(check=None)
    batch.add_commands(subparsers)
    live.add_commands(subparsers)
    args = parser.parse_args(argv)
    if args.check and (error_message := args.check(args)):
        parser.error(error_message)
    return args


def _run_command(spark: SparkSession, args: Namespace) -> int:
    try:
        args.job(spark, args)
    except DataError as error:
        logger.error("%s", error)
        return 1
    return 0
