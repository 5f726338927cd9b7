"""Encode features as model inputs: finite, comparably scaled numbers with nulls imputed as 0.

No input depends on a fraud report, which prevents label leakage. The device trust score uses
past fraud, so only its other components are included.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.logic import ColumnOrName
from fraudloom.functions.rules import risk_indicators
from fraudloom.functions.times import is_night
from fraudloom.plans.behaviour.attacks import is_probe
from fraudloom.plans.context import with_device_features
from fraudloom.plans.modelling.features import behaviour_features
from fraudloom.sources.tables import Sources


def build_point_in_time_features(tables: Sources) -> DataFrame:
    """Build the card behaviour and device features available at the time of each payment."""
    return with_device_features(
        behaviour_features(tables.transactions, tables.profiles), tables.sessions
    )


def log2_scale(value: ColumnOrName) -> Column:
    """Return the base-2 logarithm of the value, or 0 if the value is null or less than 1."""
    return F.log2(F.greatest(value, F.lit(1)))


def to_numeric_feature(value: Column) -> Column:
    """Cast a boolean or numeric column to double, replacing nulls with 0."""
    return F.coalesce(value.cast("double"), F.lit(0.0))


def payment_feature_columns() -> dict[str, Column]:
    """Return named model input expressions over the output of `build_point_in_time_features`."""
    features = {
        **risk_indicators(),
        "probe_amount": is_probe(),
        "above_usual_amount": log2_scale("amount_ratio"),
        "above_daily_spend": log2_scale(F.col("spend_ratio") * 30),
        "payments_10m": log2_scale("txn_count_10m"),
        "merchants_10m": log2_scale("merchant_count_10m"),
        "merchants_24h": log2_scale("merchant_count_24h"),
        "night": is_night("txn_time"),
        "unusual_hour": F.col("is_unusual_hour"),
        "unusual_category": F.col("is_unusual_category"),
        "login_attempts": log2_scale("max_login_attempts"),
    }
    return {name: to_numeric_feature(value) for name, value in features.items()}
