"""CLI subcommands for running and monitoring the streaming stages."""

from argparse import Action, Namespace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from fraudloom.commands import DIRECTORY_ARGS, add_command
from fraudloom.sources.commits import CommitTable
from fraudloom.sources.tables import Tables
from fraudloom.sources.topic import stream_topic
from fraudloom.streaming import windows
from fraudloom.streaming.compaction import compact_output
from fraudloom.streaming.deviation import start_deviations
from fraudloom.streaming.facts import FACT_DEPENDENT_STAGES, LiveFacts
from fraudloom.streaming.ingest import live_transactions, start_ingest
from fraudloom.streaming.job import StreamJob
from fraudloom.streaming.latency import (
    SLA_SECONDS,
    monitor_scoring_latency,
    require_sla,
)
from fraudloom.streaming.monitoring import ProgressLog, report_alert_health
from fraudloom.streaming.profiles import start_versioned_scoring
from fraudloom.streaming.reconciliation import reconcile_day
from fraudloom.streaming.rolling import start_rolling_velocity
from fraudloom.streaming.scoring import read_scores, start_scoring, start_kafka_sinks
from fraudloom.streaming.serving import start_model_scoring
from fraudloom.streaming.totals import start_hourly_totals

PROGRESS_INTERVAL_SECONDS = 30
PROFILE_WAIT_TIMEOUT = timedelta(minutes=30)

WINDOW_STAGES = {
    "tumbling-velocity": windows.start_tumbling_velocity,
    "sliding-velocity": windows.start_sliding_velocity,
    "bursts": windows.start_bursts,
    "closed-bursts": windows.start_closed_bursts,
}
STAGES = (*FACT_DEPENDENT_STAGES, *WINDOW_STAGES, "rolling-velocity", "hourly-totals")


def _start_stage(name: str, job: StreamJob, facts: LiveFacts, data_dir: str) -> None:
    match name:
        case "scoring":
            start_scoring(job, facts.cards)
        case "versioned-scoring":
            start_versioned_scoring(
                job, facts.cards, facts.profiles, PROFILE_WAIT_TIMEOUT
            )
        case "model-scoring":
            start_model_scoring(job, facts.model, data_dir)
        case "deviations":
            start_deviations(job, facts.habits)
        case "rolling-velocity":
            start_rolling_velocity(job)
        case "hourly-totals":
            start_hourly_totals(job)
        case _:
            WINDOW_STAGES[name](job, live_transactions(job).stream())


def publish_facts(spark: SparkSession, args: Namespace) -> None:
    """Publish new reference data, which running stages pick up in their next micro-batch."""
    facts = LiveFacts.at(spark, args.facts)
    facts.publish(Tables(spark, args.data), args.stages, datetime.now(UTC).date())


def stream(spark: SparkSession, args: Namespace) -> None:
    """Ingest the topic and run the selected downstream stages."""
    job = StreamJob(spark, args.live, args.state, args.interval, args.horizon)
    facts = LiveFacts.at(spark, args.facts)
    if not facts.exists():
        facts.publish(Tables(spark, args.data), args.stages, datetime.now(UTC).date())
    with ProgressLog(job) as progress:
        ingest_query = start_ingest(job, stream_topic(spark, args.source))
        for name in args.stages:
            _start_stage(name, job, facts, args.data)
        if args.send_to:
            start_kafka_sinks(job, args.send_to)
        while args.interval and not spark.streams.awaitAnyTermination(
            PROGRESS_INTERVAL_SECONDS
        ):
            progress.record(ingest_query)
        progress.record(ingest_query)


def _validate_stream_args(args: Namespace) -> str | None:
    if not args.data and set(FACT_DEPENDENT_STAGES) & set(args.stages):
        return f"{', '.join(FACT_DEPENDENT_STAGES)} need --data"
    if not args.horizon and "closed-bursts" in args.stages:
        return "closed-bursts needs --horizon-hours"
    return None


def alert_health(spark: SparkSession, args: Namespace) -> None:
    """Report hourly alert rates up to the current time."""
    report = report_alert_health(read_scores(spark, args.live), args.analytics)
    report.orderBy("hour_start", ascending=False).show()


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile one day's streaming decisions with the batch scores."""
    report = reconcile_day(read_scores(spark, args.live), args.analytics, args.date)
    report.groupBy("outcome").count().show()


def latency(spark: SparkSession, args: Namespace) -> None:
    """Report hourly scoring latency; fail if the SLA was missed."""
    report = monitor_scoring_latency(spark, args.data, args.analytics, args.sla_seconds)
    report.orderBy("hour_start", ascending=False).show()
    require_sla(report)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files of a streaming output without stopping its stages."""
    table = CommitTable.found_at(spark, args.output)
    print("{} files became {}".format(*compact_output(table, *args.keys)))
    for directory in table.superseded():
        print(f"superseded: {directory}")


def positive_hours(text: str) -> timedelta:
    if int(text) <= 0:
        raise ValueError(text)
    return timedelta(hours=int(text))


def add_commands(subparsers: Action) -> None:
    parser = add_command(
        subparsers, "stream", stream, "live", "state", check=_validate_stream_args
    )
    parser.add_argument(
        "--source", required=True, help="record folder or kafka://servers/topic"
    )
    parser.add_argument("--stages", nargs="+", choices=STAGES, default=[])
    parser.add_argument("--data", help=DIRECTORY_ARGS["data"])
    parser.add_argument(
        "--facts",
        help=f"{DIRECTORY_ARGS['facts']}; default: computed once at the start",
    )
    parser.add_argument(
        "--interval", help="such as '5 seconds'; default: catch up, then stop"
    )
    parser.add_argument(
        "--horizon-hours",
        dest="horizon",
        type=positive_hours,
        help="forget state after this long",
    )
    parser.add_argument(
        "--send-to", help="Kafka servers that get the score and alert records"
    )

    parser = add_command(subparsers, "publish-facts", publish_facts, "data", "facts")
    parser.add_argument(
        "--stages",
        nargs="+",
        choices=FACT_DEPENDENT_STAGES,
        default=FACT_DEPENDENT_STAGES,
    )

    parser = add_command(subparsers, "compact", compact)
    parser.add_argument("output", help="folder of a live output")
    parser.add_argument(
        "--keys", nargs="+", default=[], help="keep only each key's last version"
    )

    parser = add_command(subparsers, "latency", latency, "data", "analytics")
    parser.add_argument("--sla-seconds", type=float, default=SLA_SECONDS)

    add_command(subparsers, "alert-health", alert_health, "live", "analytics")

    parser = add_command(subparsers, "reconcile", reconcile, "live", "analytics")
    parser.add_argument("--date", required=True, type=date.fromisoformat)
