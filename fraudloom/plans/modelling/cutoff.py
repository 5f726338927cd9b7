"""Cost-based selection of the model score cutoff for manual review."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudloom.domain import REVIEW_COST
from fraudloom.functions.logic import alias_columns
from fraudloom.functions.money import coalesce_zero, total
from fraudloom.functions.times import floor_div
from fraudloom.operators.dedup import drop_copies
from fraudloom.operators.timeline import transform_timelines, sum_preceding
from fraudloom.plans.context import with_review_flag
from fraudloom.plans.modelling.classifier import train_fraud_model
from fraudloom.sources.scratch import materialize
from fraudloom.sources.tables import Tables


def _aggregate_by_percentile(scored_df: DataFrame) -> DataFrame:
    """Aggregate payments into percentile buckets, ranked by descending fraud score."""
    n_rows = max(scored_df.count(), 1)
    ranked_df = transform_timelines(
        scored_df.withColumns({"ranking": F.lit(0), "lowered": -F.col("fraud_score")}),
        ["ranking"],
        ["lowered", "txn_id"],
        lambda timeline, df: timeline.scan(df, ahead=sum_preceding(F.lit(1))),
    )
    percentile = floor_div(100 * (F.col("ahead") + 1) + n_rows - 1, n_rows).alias(
        "review_percent"
    )
    is_fraud = F.col("is_fraud")
    is_flagged = F.col("is_flagged")
    return ranked_df.groupBy(percentile).agg(
        F.min("fraud_score").alias("least_score"),
        F.count_if(is_fraud).alias("frauds"),
        F.count_if(~is_fraud).alias("others"),
        total("amount", where=is_fraud).alias("at_stake"),
        total("amount", where=is_fraud & ~is_flagged).alias("missed_today"),
        F.count_if(is_flagged & ~is_fraud).alias("wronged_today"),
    )


def compute_cutoff_costs(scored_df: DataFrame) -> DataFrame:
    """Compute the cost of reviewing the top N% of materialized, scored payments for each N.

    Ranking a large input is distributed across tasks; only the 100 percentile aggregates are
    shuffled to a single partition.
    """
    running_window = Window.orderBy("review_percent")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def running_sum(name: str) -> Column:
        return F.zeroifnull(F.sum(name).over(running_window))

    def grand_total(name: str) -> Column:
        return F.sum(name).over(full_window)

    missed_amount = grand_total("at_stake") - running_sum("at_stake")
    metrics = {
        "flagged_count": running_sum("frauds") + running_sum("others"),
        "cutoff_score": F.min("least_score").over(running_window),
        "caught_count": running_sum("frauds"),
        "false_positives": running_sum("others"),
        "missed_amount": coalesce_zero(missed_amount),
        "total_cost": coalesce_zero(
            missed_amount + running_sum("others") * REVIEW_COST
        ),
        "current_cost": coalesce_zero(
            grand_total("missed_today") + grand_total("wronged_today") * REVIEW_COST
        ),
        "has_payments": grand_total("frauds").isNotNull(),
    }
    is_best = F.row_number().over(Window.orderBy("total_cost", "review_percent")) == 1
    return (
        scored_df.sparkSession.range(101)
        .toDF("review_percent")
        .join(_aggregate_by_percentile(scored_df), "review_percent", "left")
        .select(F.col("review_percent").cast("int"), *alias_columns(metrics))
        .filter("has_payments")
        .drop("has_payments")
        .withColumn("is_best", is_best)
    )


def choose_model_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare missed fraud and false positive costs at each review rate on the holdout set."""
    tables = Tables(spark, data_dir)
    amounts = drop_copies(tables.transactions.select("txn_id", "amount"), "txn_id")
    scored_df = train_fraud_model(spark, data_dir).join(amounts, "txn_id")
    return compute_cutoff_costs(
        materialize(with_review_flag(scored_df, tables.review_flags))
    )
