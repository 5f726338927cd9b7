"""Score newly landed payments with the saved fraud model."""

from pyspark.sql import DataFrame, SparkSession

from fraudloom.operators.joins import semi_join, unseen
from fraudloom.plans.context import with_device_features
from fraudloom.plans.ingestion.lake import Lake
from fraudloom.plans.ingestion.loading import StoredSources, load_deliveries
from fraudloom.plans.modelling.classifier import (
    input_rows,
    load_model,
    train_fraud_model,
    with_fraud_score,
)
from fraudloom.plans.modelling.features import behaviour_features, card_histories
from fraudloom.sources.commits import CommitTable
from fraudloom.sources.datasets import CUSTOMERS, DEVICES, MERCHANTS, TRANSACTIONS
from fraudloom.sources.filesystem import join_path
from fraudloom.sources.scratch import materialize, scratch_dir
from fraudloom.sources.tables import Tables

MODEL_SCORES = "fraud-model-scores"

_SCORES_SCHEMA = {
    "txn_id": "string",
    "card_id": "string",
    "txn_time": "timestamp",
    "fraud_score": "double",
}


def build_inference_features(unscored: DataFrame, sources: StoredSources) -> DataFrame:
    """Build model inputs for unscored payments, filtering out historical rows before the joins."""
    histories = card_histories(sources.transactions, unscored, "load_date")
    landed = behaviour_features(histories, sources.profiles, "load_date").dropna(
        subset="load_date"
    )
    sessions = semi_join(sources.sessions, unscored, "txn_id")
    features = with_device_features(
        landed.join(unscored.select("txn_id"), "txn_id"), sessions
    )
    return input_rows(sources._replace(transactions=histories), features, "card_id")


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    analytics_dir: str | None = None,
    model_dir: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Incrementally score landed payments that have no score yet, and return all stored scores.

    Loads the model that `train_fraud_model` saved in `model_dir`, which defaults to the analytics
    zone. Scoring is skipped if no model exists. If neither directory is given, a model is first
    trained in a scratch zone. Features use each card's full history. Landed reports are not read.
    """
    tables = Tables(spark, data_dir)
    zone_dir = analytics_dir or scratch_dir(spark, "zone")
    if not (model_dir or analytics_dir):
        train_fraud_model(spark, data_dir, zone_dir)
    scores = CommitTable(spark, join_path(zone_dir, MODEL_SCORES), _SCORES_SCHEMA)
    if model := load_model(spark, model_dir or zone_dir):
        datasets = [TRANSACTIONS, DEVICES, CUSTOMERS, MERCHANTS]
        sources = load_deliveries(Lake.at(spark, lake_dir), tables, datasets)
        landed = sources.transactions.dropna(subset="load_date").select(
            "txn_id", "card_id"
        )
        unscored = materialize(unseen(landed, scores.read(), "txn_id"))
        scores.commit(
            with_fraud_score(build_inference_features(unscored, sources), model)
        )
    return scores.read()
