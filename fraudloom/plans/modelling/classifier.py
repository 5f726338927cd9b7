"""A fraud classifier trained on earlier payments and evaluated on the most recent ones."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudloom.functions.logic import alias_columns, ratio
from fraudloom.functions.times import utc_date
from fraudloom.plans.behaviour.cards import has_card_and_time
from fraudloom.plans.context import with_fraud, with_merchant_risk
from fraudloom.plans.modelling.signals import (
    to_numeric_feature,
    log2_scale,
    build_point_in_time_features,
    payment_feature_columns,
)
from fraudloom.sources.filesystem import Folder, join_path
from fraudloom.sources.scratch import materialize, scratch_dir
from fraudloom.sources.tables import Sources, Tables, create_empty_df, publish

HOLDOUT_DAYS = 60
THRESHOLDS = (0.5, 0.7, 0.9)
FRAUD_MODEL = "fraud-model"
MODEL_METRICS = "fraud-model-metrics"

_SCORES_SCHEMA = {"txn_id": "string", "is_fraud": "boolean", "fraud_score": "double"}
_IMPORTANCES_SCHEMA = {
    "feature": "string",
    "weight": "double",
    "importance": "double",
    "importance_rank": "int",
}


def model_feature_columns() -> dict[str, Column]:
    """Return `payment_feature_columns` plus additional amount, card and merchant features."""
    risk_score = F.col("merchant_risk_score")
    return {
        **payment_feature_columns(),
        "amount_size": log2_scale("amount"),
        "card_history": log2_scale("prior_count"),
        "account_age": log2_scale("account_age_months"),
        "merchant_risk": to_numeric_feature(
            F.when(risk_score.between(1, 10), risk_score)
        ),
    }


def input_rows(
    tables: Sources, features_df: DataFrame | None = None, *keep_columns: str
) -> DataFrame:
    """Return `txn_id`, `txn_time` and model features for `features_df` (default: all payments)."""
    features_df = (
        build_point_in_time_features(tables) if features_df is None else features_df
    )
    df = with_merchant_risk(features_df, tables.merchants, tables.transactions)
    return df.select(
        "txn_id", "txn_time", *alias_columns(model_feature_columns()), *keep_columns
    )


@dataclass(frozen=True)
class Examples:
    """Labelled training and holdout sets, split by time to avoid leaking future data."""

    earlier: DataFrame
    held_out: DataFrame

    @classmethod
    def of(cls, tables: Tables, holdout_days: int = HOLDOUT_DAYS) -> "Examples":
        last_date = tables.transactions.filter(has_card_and_time()).agg(
            utc_date(F.max("txn_time"))
        )
        is_holdout = F.datediff(last_date.scalar(), utc_date("txn_time")) < holdout_days
        features_df = with_fraud(build_point_in_time_features(tables), tables.reports)
        labelled_df = input_rows(tables, features_df, "is_fraud")
        df = materialize(labelled_df.withColumn("is_held_out", is_holdout))
        return cls(df.filter("NOT is_held_out"), df.filter("is_held_out"))


def fit_model(
    train_df: DataFrame, feature_names: Iterable[str]
) -> PipelineModel | None:
    """Fit a class-balanced logistic regression, or return None if either class is missing."""
    n_fraud, n_non_fraud = train_df.agg(
        F.count_if("is_fraud"), F.count_if(~F.col("is_fraud"))
    ).first()
    if not n_fraud or not n_non_fraud:
        return None
    assembler = VectorAssembler(inputCols=list(feature_names), outputCol="features")
    weighted_df = train_df.withColumns(
        {
            "label": F.col("is_fraud").cast("double"),
            "weight": F.when(F.col("is_fraud"), n_non_fraud / n_fraud).otherwise(1.0),
        }
    )
    estimator = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4)
    return PipelineModel([assembler, estimator.fit(assembler.transform(weighted_df))])


def _list_model_versions(spark: SparkSession, zone_dir: str) -> list[int]:
    names = Folder(spark, join_path(zone_dir, FRAUD_MODEL)).names()
    return [int(name) for name in names if name.isdigit()]


def save_model(spark: SparkSession, model: PipelineModel, zone_dir: str) -> None:
    """Atomically save the model to the zone as its next version."""
    temp_dir = join_path(zone_dir, FRAUD_MODEL, f"_writing-{uuid.uuid4().hex}")
    version = max(_list_model_versions(spark, zone_dir), default=0) + 1
    model.save(temp_dir)
    Folder(spark, temp_dir).rename_to(
        Folder(spark, join_path(zone_dir, FRAUD_MODEL, str(version)))
    )


def load_model(spark: SparkSession, zone_dir: str) -> PipelineModel | None:
    """Load the latest model version from the zone, or return None if none exists."""
    versions = _list_model_versions(spark, zone_dir)
    if not versions:
        return None
    return PipelineModel.load(join_path(zone_dir, FRAUD_MODEL, str(max(versions))))


def with_fraud_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a `fraud_score` between 0 and 1 to a DataFrame containing the model's features."""
    score = vector_to_array("probability")[1].alias("fraud_score")
    return model.transform(df).select(*df.columns, score)


def compute_threshold_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute precision and recall when flagging scores at or above each threshold."""
    is_flagged = F.col("fraud_score") >= F.col("threshold")
    is_fraud = F.col("is_fraud")
    true_positives = F.count_if(is_flagged & is_fraud)
    return (
        scored_df.withColumn("threshold", F.explode(F.lit(list(THRESHOLDS))))
        .groupBy("threshold")
        .agg(
            F.count_if(is_flagged).alias("flagged_count"),
            ratio(true_positives, F.count_if(is_flagged)).alias("flag_precision"),
            ratio(true_positives, F.count_if(is_fraud)).alias("flag_recall"),
        )
    )


def train_fraud_model(
    spark: SparkSession, data_dir: str, analytics_dir: str | None = None
) -> DataFrame:
    """Train on all but the last 60 days and return scores for that holdout period.

    The model and its holdout precision and recall are saved to the analytics zone.
    """
    examples = Examples.of(Tables(spark, data_dir))
    model = fit_model(examples.earlier, model_feature_columns())
    if model is None:
        return create_empty_df(spark, _SCORES_SCHEMA)
    analytics_dir = analytics_dir or scratch_dir(spark, "zone")
    save_model(spark, model, analytics_dir)
    scored_df = with_fraud_score(examples.held_out, model).select(*_SCORES_SCHEMA)
    publish(compute_threshold_metrics(scored_df), analytics_dir, MODEL_METRICS)
    return scored_df


def compute_feature_importances(model: PipelineModel, examples: Examples) -> DataFrame:
    """Compute the increase in holdout loss when each feature is replaced by its training mean.

    Uses class-balanced log loss. The model is linear, so all feature ablations can be evaluated
    in a single pass.
    """
    assembler, classifier = model.stages
    weights = dict(
        zip(assembler.getInputCols(), classifier.coefficients.toArray().tolist())
    )
    means = examples.earlier.agg(*[F.avg(name).alias(name) for name in weights]).first()
    margin = sum(
        (F.col(name) * weight for name, weight in weights.items()), classifier.intercept
    )

    def log_loss(log_odds: Column) -> Column:
        return F.avg(
            F.log1p(F.exp(F.when(F.col("is_fraud"), -log_odds).otherwise(log_odds)))
        )

    def compute_loss_increase(name: str) -> Column:
        ablated_margin = F.col("margin") - (F.col(name) - means[name]) * weights[name]
        metrics = {
            "feature": F.lit(name),
            "weight": F.lit(weights[name]),
            "rise": log_loss(ablated_margin) - log_loss(F.col("margin")),
        }
        return F.struct(alias_columns(metrics))

    return (
        examples.held_out.withColumn("margin", margin)
        .groupBy("is_fraud")
        .agg(F.array(*map(compute_loss_increase, weights)).alias("rises"))
        .select(F.inline("rises"))
        .groupBy("feature", "weight")
        .agg(F.avg("rise").alias("importance"))
        .withColumn(
            "importance_rank",
            F.row_number().over(Window.orderBy(F.desc("importance"), "feature")),
        )
    )


def fraud_model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the fraud model's features by their importance on the holdout set."""
    examples = Examples.of(Tables(spark, data_dir))
    model = fit_model(examples.earlier, model_feature_columns())
    return (
        compute_feature_importances(model, examples)
        if model
        else create_empty_df(spark, _IMPORTANCES_SCHEMA)
    )
