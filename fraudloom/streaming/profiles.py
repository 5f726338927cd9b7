"""Live scoring against daily customer profile versions that take effect at midnight UTC."""

import time
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudloom.errors import MissingVersionError
from fraudloom.functions.times import MICROS_PER_DAY, floor_div, utc_date
from fraudloom.operators.dedup import last_per_key
from fraudloom.operators.joins import lookup_join, semi_join
from fraudloom.sources import schemas
from fraudloom.sources.commits import CommitTable
from fraudloom.sources.scratch import materialize, scratch_dir
from fraudloom.sources.tables import Tables
from fraudloom.sources.topic import record_columns
from fraudloom.streaming import scoring
from fraudloom.streaming.ingest import start_ingest
from fraudloom.streaming.job import BatchData, StreamJob, current
from fraudloom.streaming.replay import TopicReplay

VERSIONED_MESSAGE_SCHEMA = {
    "txn_id": "string",
    "card_id": "string",
    "profile_date": "date",
    "snapshot_id": "bigint",
    "avg_monthly_spend": schemas.PROFILE_HISTORY_SCHEMA["avg_monthly_spend"],
    **scoring.VERDICT_SCHEMA,
}

_VERSION_ORDER_COLUMNS = ["effective_at", "snapshot_id"]
_POLL_SECONDS = 5


@dataclass(frozen=True)
class ProfileVersions:
    """Daily profile versions, stored as a changelog with a `valid_from` date per row.

    Each commit is numbered by the ordinal of the last date it publishes. Late-arriving, backdated
    rows take effect on the first unpublished date, so published versions are immutable.
    """

    spark: SparkSession
    path: str

    @property
    def _changes(self) -> CommitTable:
        return CommitTable(
            self.spark,
            self.path,
            {**schemas.PROFILE_HISTORY_SCHEMA, "valid_from": "date"},
        )

    def publish(self, history_df: DataFrame, end_date: date) -> None:
        """Publish all unpublished versions up to and including `end_date`."""
        first_unpublished_date = date.fromordinal(
            max(self._changes.last_number(), 0) + 1
        )
        if end_date < first_unpublished_date:
            return
        next_midnight = floor_div(
            F.unix_micros("effective_at") + MICROS_PER_DAY - 1, MICROS_PER_DAY
        ).cast("int")
        min_valid_from = F.to_date(F.lit(first_unpublished_date.isoformat()))
        valid_from = F.greatest(F.date_from_unix_date(next_midnight), min_valid_from)
        unpublished_df = (
            history_df.dropna(subset=["card_id", "effective_at"])
            .join(self._changes.read(), "snapshot_id", "left_anti")
            .withColumn("valid_from", valid_from)
        )
        self._changes.commit(
            unpublished_df.filter(F.col("valid_from") <= end_date), end_date.toordinal()
        )

    def wait_for(self, version_date: date, patience: timedelta) -> None:
        """Block until the version for `version_date` is published.

        Raises `MissingVersionError` if the `patience` timeout expires first.
        """
        deadline = time.monotonic() + patience.total_seconds()
        while self._changes.last_number() < version_date.toordinal():
            if time.monotonic() >= deadline:
                raise MissingVersionError(
                    f"the profiles of {version_date} have not been published"
                )
            time.sleep(_POLL_SECONDS)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the card's `snapshot_id` and `avg_monthly_spend` as of each row's `profile_date`."""
        join_key = F.struct("card_id", "profile_date").alias("card_day")
        changes_df = semi_join(self._changes.read(), df, "card_id")
        candidates_df = (
            df.select("card_id", "profile_date").distinct().join(changes_df, "card_id")
        )
        valid_df = candidates_df.filter("valid_from <= profile_date").select(
            join_key, *changes_df.columns
        )
        latest_df = last_per_key(valid_df, ["card_day"], _VERSION_ORDER_COLUMNS)
        profiles_df = latest_df.select("card_day", "snapshot_id", "avg_monthly_spend")
        return lookup_join(df.select("*", join_key), profiles_df, "card_day").drop(
            "card_day"
        )


def versioned_scores(job: StreamJob) -> CommitTable:
    """Return the versioned scores table, which has one record per transaction, keyed by card.

    The JSON fields of each record are also stored as columns.
    """
    return job.table(
        "versioned-scores", {**scoring.RECORD_SCHEMA, **VERSIONED_MESSAGE_SCHEMA}
    )


def start_versioned_scoring(
    job: StreamJob,
    cards: BatchData,
    versions: ProfileVersions,
    patience: timedelta = timedelta(),
) -> StreamingQuery:
    """Score like `start_scoring`, using the average monthly spend as of the arrival date.

    Each batch waits for the profile versions it needs, so results do not depend on publish timing.
    """

    def score_batch(batch_df: DataFrame, totals_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("profile_date", utc_date("arrived_at"))
        versions.wait_for(dated_df.agg(F.max("profile_date")).first()[0], patience)
        card_facts_df = current(cards).drop("avg_monthly_spend")
        enriched_df = scoring.with_card_facts(
            versions.attach(dated_df), batch_df, card_facts_df
        )
        scores = scoring.add_verdict(enriched_df, batch_df, totals_df)
        records = scores.withColumns(
            record_columns("card_id", list(VERSIONED_MESSAGE_SCHEMA))
        )
        versioned_scores(job).commit(records, batch_id)

    return scoring.start_arrivals_stage(job, "versioned-scoring", score_batch)


def stream_follow_profile_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic while publishing profile versions; return scores with the version used."""
    tables = Tables(spark, data_dir)
    job = StreamJob.in_scratch(spark)
    replay = TopicReplay(tables, min_spans=2)
    versions = ProfileVersions(spark, scratch_dir(spark, "profiles"))
    cards = materialize(scoring.build_card_facts(tables.transactions, tables.profiles))
    ingest_stage = partial(start_ingest, records=replay.records)
    scoring_stage = partial(start_versioned_scoring, cards=cards, versions=versions)
    with job.running(ingest_stage, scoring_stage) as process_available:
        for span, last_date in replay.spans().items():
            versions.publish(tables.profile_history, last_date)
            replay.release(span)
            process_available()
    return versioned_scores(job).read().select(*VERSIONED_MESSAGE_SCHEMA)
