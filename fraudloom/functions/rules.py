"""Risk indicators and rule-based decision logic shared by batch and streaming scoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudloom.domain import LARGE_AMOUNT, OVER_SPEND_FACTOR
from fraudloom.functions.codes import is_high_risk, is_online
from fraudloom.functions.logic import (
    ColumnOrName,
    as_column,
    is_true,
    matching_condition_names,
)

# Any single rule triggers a review; velocity plus any other rule blocks the transaction.
RULE_WEIGHTS = {"over_spend": 30, "velocity": 40, "domestic_only": 30}
REVIEW_THRESHOLD = 30
BLOCK_THRESHOLD = 70


def is_over_spend(amount: ColumnOrName, monthly_spend: ColumnOrName) -> Column:
    """Return whether an amount exceeds `OVER_SPEND_FACTOR` times the cardholder's monthly spend.

    Returns false if either input is null.
    """
    return is_true(as_column(amount) > as_column(monthly_spend) * OVER_SPEND_FACTOR)


def decision_columns() -> dict[str, Column]:
    """Build the triggered rules, risk score and recommended action columns.

    Expects one boolean input column named after each rule.
    """
    score = sum(
        F.when(F.col(rule), weight).otherwise(0)
        for rule, weight in RULE_WEIGHTS.items()
    )
    action = F.when(score >= BLOCK_THRESHOLD, "block").when(
        score >= REVIEW_THRESHOLD, "review"
    )
    return {
        "triggered_rules": matching_condition_names(
            {rule: F.col(rule) for rule in RULE_WEIGHTS}
        ),
        "risk_score": score,
        "recommended_action": action.otherwise("approve"),
    }


def risk_indicators() -> dict[str, Column]:
    """Build boolean risk flags from transaction and device columns, treating null as false."""
    return {
        "international": is_true("is_international"),
        "online": is_true(is_online("channel")),
        "large_amount": is_true(F.col("amount") > LARGE_AMOUNT),
        "high_risk_category": is_high_risk("merchant_category"),
        "vpn": is_true("any_vpn"),
        "unknown_device": is_true(~F.col("all_known")),
    }
