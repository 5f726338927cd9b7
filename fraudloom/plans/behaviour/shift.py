"""Compare fraud and non-fraud payments on the same card."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudloom.functions.codes import is_online, is_not_in_codes
from fraudloom.functions.logic import alias_columns
from fraudloom.functions.times import is_night
from fraudloom.plans.context import labelled_payments, with_profile
from fraudloom.sources.tables import Tables

# Relative tolerance: a standard deviation within this fraction of the mean is floating-point noise.
_EPSILON = 1e-12


def _paired_difference_stats(measure: str) -> Column:
    fraud = F.col(f"fraud_{measure}")
    normal = F.col(f"normal_{measure}")
    difference = fraud - normal
    mean = F.avg(difference)
    stddev = F.stddev_samp(difference)
    return F.struct(
        F.lit(measure).alias("measure"),
        F.count(difference).alias("card_count"),
        F.avg(F.when(normal.isNotNull(), fraud)).alias("fraud_mean"),
        F.avg(F.when(fraud.isNotNull(), normal)).alias("normal_mean"),
        F.when(stddev > F.abs(mean) * _EPSILON, F.try_divide(mean, stddev)).alias(
            "standardized_shift"
        ),
    )


def compute_behaviour_shifts(labelled_df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each measure's difference between fraud and non-fraud payments, paired by card."""
    measures = {
        "amount": F.col("amount"),
        "international": F.col("is_international"),
        "online": is_online("channel"),
        "night": is_night("txn_time"),
        "unusual_category": is_not_in_codes("merchant_category", "typical_categories"),
    }
    label_conditions = {"fraud": F.col("is_fraud"), "normal": ~F.col("is_fraud")}
    mean_aggs = {
        f"{label}_{name}": F.avg(F.when(condition, value.cast("double")))
        for label, condition in label_conditions.items()
        for name, value in measures.items()
    }
    enriched_df = with_profile(
        labelled_df.dropna(subset="card_id"), profiles, "typical_categories"
    )
    card_means_df = enriched_df.groupBy("card_id").agg(*alias_columns(mean_aggs))
    summary_df = card_means_df.agg(
        F.array(*map(_paired_difference_stats, measures)).alias("summaries")
    )
    rank_window = Window.orderBy(
        F.abs("standardized_shift").desc_nulls_last(), "measure"
    )
    return summary_df.select(F.inline("summaries")).withColumn(
        "shift_rank", F.row_number().over(rank_window)
    )


def behaviour_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank measures by how far fraud deviates from the cardholder's normal behaviour."""
    tables = Tables(spark, data_dir)
    return compute_behaviour_shifts(labelled_payments(tables), tables.profiles)
