"""Analyze which deviations from a card's historical behaviour indicate each fraud type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.functions.codes import lower_code
from fraudloom.functions.logic import is_true, alias_columns, ratio
from fraudloom.operators.timeline import Timeline, sum_strictly_earlier
from fraudloom.plans.behaviour.cards import transform_card_timelines
from fraudloom.plans.behaviour.deviation import amount_habit, hour_habit
from fraudloom.plans.context import is_confirmed, with_device_features, with_fraud
from fraudloom.plans.risk.devices import MANY_LOGINS
from fraudloom.sources.scratch import materialize
from fraudloom.sources.tables import Tables

HIGH_AMOUNT_RATIO = 3

_NOVELTY_COLUMNS = {"new_country": "country", "new_category": "merchant_category"}


def compute_compromise_signals(
    transactions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return `txn_id`, `card_id` and one flag per signal; missing inputs yield false."""

    def add_history_features(timeline: Timeline, df: DataFrame) -> DataFrame:
        df = timeline.timed_sums(df, earlier=sum_strictly_earlier(F.lit(1)))
        df = timeline.derive(df, amount_habit(), hour_habit())
        for signal, column in _NOVELTY_COLUMNS.items():
            is_new = (
                (F.col("earlier") > 0)
                & (F.col("alike") == 0)
                & F.col(column).isNotNull()
            )
            df = timeline.per(column).timed_sums(
                df, alike=sum_strictly_earlier(F.lit(1))
            )
            df = df.withColumn(signal, is_new).drop("alike")
        return df

    normalized_df = transactions.withColumns(
        {column: lower_code(column) for column in _NOVELTY_COLUMNS.values()}
    )
    features_df = transform_card_timelines(
        normalized_df, ["amount", *_NOVELTY_COLUMNS.values()], add_history_features
    )
    signal_cols = {
        "high_amount": is_true(F.col("amount_ratio") > HIGH_AMOUNT_RATIO),
        "unusual_hour": F.col("is_unusual_hour"),
        "unknown_device": is_true(~F.col("all_known")),
        "many_logins": is_true(F.col("max_login_attempts") >= MANY_LOGINS),
    }
    enriched_df = with_device_features(features_df, sessions, transactions.count())
    return enriched_df.select(
        "txn_id", "card_id", *_NOVELTY_COLUMNS, *alias_columns(signal_cols)
    )


def summarize_signals_by_fraud_type(
    signals_df: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compare each signal's rate per fraud type with its non-fraud rate on the affected cards."""
    signal_names = [
        name for name in signals_df.columns if name not in ("txn_id", "card_id")
    ]
    labelled_df = materialize(with_fraud(signals_df, reports))
    fraud_type = lower_code("fraud_type").alias("fraud_type")
    fraud_types_df = (
        reports.filter(is_confirmed()).select("txn_id", fraud_type).distinct()
    )

    def build_count_aggs(prefix: str) -> list[Column]:
        signal_counts = {f"{prefix}_{name}": F.count_if(name) for name in signal_names}
        return alias_columns({f"{prefix}_count": F.count("*"), **signal_counts})

    def build_signal_stats(name: str) -> Column:
        fraud_count = F.sum("fraud_count")
        normal_count = F.zeroifnull(F.sum("normal_count"))
        fraud_share = ratio(F.sum(f"fraud_{name}"), fraud_count)
        normal_share = ratio(F.sum(f"normal_{name}"), normal_count)
        metrics = {
            "signal": F.lit(name),
            "fraud_count": fraud_count,
            "fraud_share": fraud_share,
            "normal_count": normal_count,
            "normal_share": normal_share,
            "lift": ratio(fraud_share, normal_share),
        }
        return F.struct(alias_columns(metrics))

    fraud_groups = (
        labelled_df.filter("is_fraud")
        .join(fraud_types_df, "txn_id")
        .groupBy("card_id", "fraud_type")
    )
    normal_groups = labelled_df.filter("NOT is_fraud").groupBy("card_id")
    return (
        fraud_groups.agg(*build_count_aggs("fraud"))
        .join(normal_groups.agg(*build_count_aggs("normal")), "card_id", "left")
        .groupBy("fraud_type")
        .agg(F.array(*map(build_signal_stats, signal_names)).alias("comparisons"))
        .select("fraud_type", F.inline("comparisons"))
    )


def account_compromise_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize signals by fraud type to distinguish account takeover from other fraud."""
    tables = Tables(spark, data_dir)
    signals_df = compute_compromise_signals(tables.transactions, tables.sessions)
    return summarize_signals_by_fraud_type(signals_df, tables.reports)
