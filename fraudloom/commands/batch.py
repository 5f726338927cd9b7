"""CLI subcommands for batch jobs."""

from argparse import Action, Namespace
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from fraudloom.catalog import all_queries, accepts_target_dir
from fraudloom.commands import add_command
from fraudloom.plans.curation.datasets import curate_csv_files, curate_json_files
from fraudloom.plans.curation.landing import land_raw_files, require_sources
from fraudloom.plans.curation.storage import convert_table
from fraudloom.plans.curation.transactions import curate_transaction_files
from fraudloom.plans.ingestion.checks import require_published
from fraudloom.plans.ingestion.daily import daily_batch_refresh
from fraudloom.plans.ingestion.lake import Lake
from fraudloom.plans.modelling.serving import score_with_saved_model
from fraudloom.plans.quality.gates import require_passed, run_quality_gates
from fraudloom.sources import datasets
from fraudloom.sources.formats import FORMATS
from fraudloom.sources.landing import LandingZone
from fraudloom.sources.tables import overwrite_table


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a query by name."""
    target_args = [args.target] if args.target else []
    result = all_queries()[args.query](spark, args.data, *target_args)
    if args.output:
        overwrite_table(result, args.output)
    else:
        result.show(truncate=40)


def _validate_run_args(args: Namespace) -> str | None:
    if args.target and not accepts_target_dir(all_queries()[args.query]):
        return f"{args.query} takes no --target; use --output"
    return None


def land(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw files into the landing zone; fail if any are missing."""
    report = land_raw_files(spark, args.data, args.landing)
    report.groupBy("dataset", "status").count().orderBy("dataset", "status").show()
    require_sources(report)


def curate(spark: SparkSession, args: Namespace) -> None:
    """Build a dataset's curated table from its landed files."""
    zone = LandingZone(spark, args.landing)
    dataset = datasets.DATASETS_BY_NAME[args.dataset]
    partition_cols = tuple(args.partition_by or dataset.partition_by)
    if dataset is datasets.TRANSACTIONS:
        curate_transaction_files(zone, args.curated, partition_cols)
    elif dataset in datasets.JSON_DATASETS:
        curate_json_files(
            zone, replace(dataset, partition_by=partition_cols), args.curated
        )
    else:
        curate_csv_files(
            zone, replace(dataset, partition_by=partition_cols), args.curated
        )


def gates(spark: SparkSession, args: Namespace) -> None:
    """Run the data quality gates; fail if any do not pass."""
    report = run_quality_gates(spark, args.data, args.analytics)
    report.show()
    require_passed(report)


def daily(spark: SparkSession, args: Namespace) -> None:
    """Run the daily batch; fail if the latest day's analytics are not published."""
    run_log = daily_batch_refresh(spark, args.data, args.lake, args.dates)
    run_log.orderBy("run_date", ascending=False).show()
    require_published(Lake(spark, args.lake))


def score(spark: SparkSession, args: Namespace) -> None:
    """Score newly delivered transactions with the saved model."""
    score_with_saved_model(spark, args.data, args.analytics, args.model, args.lake)


def convert(spark: SparkSession, args: Namespace) -> None:
    """Copy a table into another storage format."""
    convert_table(
        spark, args.source, args.source_format, args.target, args.format, args.schema
    )


def add_commands(subparsers: Action) -> None:
    parser = add_command(subparsers, "run", run, "data", check=_validate_run_args)
    parser.add_argument(
        "query", choices=all_queries(), metavar="query", help="see `list`"
    )
    parser.add_argument(
        "--target", help="zone or lake for a query that writes its own tables"
    )
    parser.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )

    add_command(subparsers, "land", land, "data", "landing")

    parser = add_command(subparsers, "curate", curate, "landing", "curated")
    parser.add_argument("dataset", choices=datasets.DATASETS_BY_NAME)
    parser.add_argument(
        "--partition-by", nargs="+", help="default: the dataset's usual layout"
    )

    add_command(subparsers, "gates", gates, "data", "analytics")

    parser = add_command(subparsers, "daily", daily, "data", "lake")
    parser.add_argument(
        "--dates", nargs="+", type=date.fromisoformat, help="default: all open"
    )

    parser = add_command(subparsers, "score", score, "data", "analytics")
    parser.add_argument(
        "--model", help="zone with the saved model; default: the analytics zone"
    )
    parser.add_argument(
        "--lake", help="lake that takes the deliveries; default: a temporary one"
    )

    parser = add_command(subparsers, "convert", convert)
    parser.add_argument("--source", required=True, help="table to read")
    parser.add_argument("--source-format", choices=FORMATS, default="parquet")
    parser.add_argument("--target", required=True, help="table to overwrite")
    parser.add_argument("--format", choices=FORMATS, required=True)
    parser.add_argument(
        "--schema", help="such as 'id string, n int'; default: inferred"
    )
