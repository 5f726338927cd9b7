"""Serve a trained fraud model on the transaction stream.

Features have the same definitions in training and serving: a card's mean amount and payment count
come from its prior stored history, and its activity is the payment's rank among the card's
payments in the same ten-minute tumbling window.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudloom.functions.logic import alias_columns, ratio
from fraudloom.functions.times import time_bucket, utc_date
from fraudloom.operators.dedup import drop_copies
from fraudloom.operators.joins import semi_join
from fraudloom.operators.timeline import Timeline, transform_timelines, sum_preceding
from fraudloom.plans.behaviour.cards import (
    VELOCITY_WINDOW_MICROS,
    transform_card_timelines,
    has_card_and_time,
)
from fraudloom.plans.behaviour.deviation import MIN_PRIOR_AMOUNTS, amount_habit
from fraudloom.plans.context import (
    get_card_profiles,
    with_device_features,
    with_fraud,
    with_merchant_risk,
)
from fraudloom.plans.modelling import classifier
from fraudloom.plans.modelling.features import PROFILE_COLUMNS, stated_features
from fraudloom.session import run_concurrently
from fraudloom.sources import schemas
from fraudloom.sources.commits import CommitTable
from fraudloom.sources.filesystem import join_path
from fraudloom.sources.scratch import materialize, scratch_dir
from fraudloom.sources.tables import Tables
from fraudloom.sources.topic import first_arrival_date, record_columns
from fraudloom.streaming.ingest import replay_through_stages
from fraudloom.streaming.job import StreamJob
from fraudloom.streaming.scoring import (
    RECORD_SCHEMA,
    start_arrivals_stage,
    with_card_facts,
)

MODEL_MESSAGE_SCHEMA = {
    "txn_id": "string",
    "card_id": "string",
    "fraud_score": "double",
}

_CARD_FEATURES_SCHEMA = {
    "card_id": "string",
    "prior_amounts": "bigint",
    "prior_avg": "double",
    **{name: schemas.PROFILES_SCHEMA[name] for name in PROFILE_COLUMNS},
}
# These features need the card's full payment history, which a streaming stage does not keep.
_BATCH_ONLY_INPUTS = ("merchants_10m", "merchants_24h", "unusual_hour")


def _streaming_input_columns() -> dict[str, Column]:
    features = classifier.model_feature_columns()
    return {
        name: column
        for name, column in features.items()
        if name not in _BATCH_ONLY_INPUTS
    }


def _card_comparison_columns() -> dict[str, Column]:
    """Return columns comparing a payment with its card's features, so those features can be pruned."""
    has_enough_history = F.col("prior_amounts") >= MIN_PRIOR_AMOUNTS
    return {
        **stated_features(),
        "prior_count": F.col("prior_amounts"),
        "amount_ratio": F.when(has_enough_history, ratio("amount", "prior_avg")),
    }


def _build_model_inputs(
    payments: DataFrame,
    merchants: DataFrame,
    sessions: DataFrame,
    keys_like: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Build model inputs for payments that already have their card features and `txn_count_10m`.

    Hot merchant keys are detected in `keys_like`, so `payments` is computed only once.
    """
    enriched = with_merchant_risk(
        with_device_features(payments, sessions), merchants, keys_like
    )
    return enriched.select(
        "txn_id", "card_id", *extra_columns, *alias_columns(_streaming_input_columns())
    )


@dataclass(frozen=True)
class ModelBundle:
    """A directory containing the saved model and its batch feature tables."""

    spark: SparkSession
    path: str

    @property
    def cards(self) -> CommitTable:
        return CommitTable(
            self.spark, join_path(self.path, "cards"), _CARD_FEATURES_SCHEMA
        )

    @property
    def merchants(self) -> CommitTable:
        return CommitTable(
            self.spark, join_path(self.path, "merchants"), schemas.MERCHANTS_SCHEMA
        )

    def prepare(self, tables: Tables, history: DataFrame) -> None:
        """Save new versions of the feature tables and, if the history has both classes, of the model."""
        profiles = get_card_profiles(tables.profiles, *PROFILE_COLUMNS)
        amount_stats = (
            drop_copies(history.filter(has_card_and_time()), "txn_id")
            .groupBy("card_id")
            .agg(
                F.count("amount").alias("prior_amounts"),
                ratio(F.sum("amount"), F.count("amount")).alias("prior_avg"),
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.cards.commit(amount_stats.join(profiles, "card_id", "full")),
            lambda: self.merchants.commit(tables.merchants),
            lambda: self._train(tables, history, profiles),
        )

    def _train(self, tables: Tables, history: DataFrame, profiles: DataFrame) -> None:
        def add_point_in_time_features(timeline: Timeline, df: DataFrame) -> DataFrame:
            df = timeline.derive(df, amount_habit())
            df = df.withColumn(
                "window", time_bucket("txn_time", VELOCITY_WINDOW_MICROS)
            )
            df = timeline.per("window").scan(df, earlier=sum_preceding(F.lit(1)))
            with_counts = df.withColumn("txn_count_10m", F.col("earlier") + 1)
            return timeline.attach(with_counts, profiles, "card_id")

        columns = [
            "amount",
            "merchant_id",
            "merchant_category",
            "channel",
            "is_international",
        ]
        payments = transform_card_timelines(
            history, columns, add_point_in_time_features
        ).withColumns(_card_comparison_columns())
        labelled = with_fraud(payments, tables.reports)
        inputs = _build_model_inputs(
            labelled, tables.merchants, tables.sessions, history, "is_fraud"
        )
        training_df = materialize(inputs)
        if model := classifier.fit_model(training_df, _streaming_input_columns()):
            classifier.save_model(self.spark, model, self.path)


def _add_txn_count_10m(batch_df: DataFrame, window_counts: DataFrame) -> DataFrame:
    """Add `txn_count_10m`: the window's cumulative count minus its later arrivals in this micro-batch."""
    reverse_sort_keys = {
        "time_back": -F.unix_micros("arrived_at"),
        "partition_back": F.bitwise_not("topic_partition"),
        "offset_back": F.bitwise_not("record_offset"),
    }
    window_key = F.struct("card_id", "window").alias("card_window")

    def count_later_arrivals(timeline: Timeline, df: DataFrame) -> DataFrame:
        df = timeline.scan(df, later=sum_preceding(F.lit(1)))
        return timeline.attach(
            df, window_counts.select(window_key, "total"), "card_window"
        )

    keyed_df = batch_df.select("*", window_key, *alias_columns(reverse_sort_keys))
    with_counts = transform_timelines(
        keyed_df, ["card_window"], list(reverse_sort_keys), count_later_arrivals
    )
    return with_counts.withColumn("txn_count_10m", F.col("total") - F.col("later"))


def model_scores(job: StreamJob) -> CommitTable:
    """Return the model scores table: one record per transaction, keyed by card, plus its fields as columns."""
    return job.table("model-scores", {**RECORD_SCHEMA, **MODEL_MESSAGE_SCHEMA})


def start_model_scoring(
    job: StreamJob, served: ModelBundle, data_dir: str
) -> StreamingQuery:
    """Score each ingested transaction with the saved model; scores are null if there is no model.

    Each micro-batch reads the latest batch features and loads its device sessions from `data_dir`.
    """
    model = classifier.load_model(job.spark, served.path)

    def score_batch(
        batch_df: DataFrame, window_counts: DataFrame, batch_id: int
    ) -> None:
        if model is None:
            scores = batch_df.withColumn("fraud_score", F.lit(None).cast("double"))
        else:
            with_counts = _add_txn_count_10m(batch_df, window_counts)
            enriched = with_card_facts(with_counts, batch_df, served.cards.newest())
            merchants = semi_join(served.merchants.newest(), batch_df, "merchant_id")
            sessions = semi_join(
                Tables(job.spark, data_dir).sessions, batch_df, "txn_id"
            )
            inputs = _build_model_inputs(
                enriched.withColumns(_card_comparison_columns()),
                merchants,
                sessions,
                batch_df,
            )
            scores = classifier.with_fraud_score(inputs, model)
        records = scores.withColumns(
            record_columns("card_id", list(MODEL_MESSAGE_SCHEMA))
        )
        model_scores(job).commit(records, batch_id)

    return start_arrivals_stage(job, "model-scoring", score_batch, more_than=0)


def stream_serve_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the payments before the topic's first day, then score the topic's records on arrival."""
    tables = Tables(spark, data_dir)
    bundle = ModelBundle(spark, scratch_dir(spark, "model"))
    is_before_cutoff = utc_date("txn_time") < first_arrival_date(tables.topic_records)
    bundle.prepare(tables, tables.transactions.filter(is_before_cutoff))
    job = replay_through_stages(
        tables, partial(start_model_scoring, served=bundle, data_dir=data_dir)
    )
    return model_scores(job).read().select(*MODEL_MESSAGE_SCHEMA)
