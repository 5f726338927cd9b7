"""Helpers for categorical codes, which arrive with inconsistent casing and space padding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.domain import HIGH_RISK_CATEGORIES
from fraudloom.functions.logic import ColumnOrName, as_column, is_true

UPPER_CASE_CODES = ("currency", "country", "home_country", "ip_country")
LOWER_CASE_CODES = (
    "merchant_category",
    "category",
    "channel",
    "income_bracket",
    "reported_by",
    "fraud_type",
    "resolution",
    "device_type",
    "os",
    "browser",
)


def lower_code(code: ColumnOrName) -> Column:
    return F.lower(F.trim(code))


def normalize_upper_code(code: ColumnOrName) -> Column:
    return F.upper(F.trim(code))


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def standardize_codes(df: DataFrame) -> DataFrame:
    """Trim all code columns, uppercasing countries and currencies and lowercasing the rest."""
    upper = {
        name: normalize_upper_code(name)
        for name in df.columns
        if name in UPPER_CASE_CODES
    }
    lower = {name: lower_code(name) for name in df.columns if name in LOWER_CASE_CODES}
    return df.withColumns(upper | lower)


def normalize_lower_codes(codes: ColumnOrName) -> Column:
    """Trim and lowercase each element of an array of codes."""
    return F.transform(codes, lower_code)


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse 'true' or 'false' case-insensitively; return null for any other value."""
    lowercased = F.lower(text)
    return F.when(lowercased == "true", True).when(lowercased == "false", False)


def is_high_risk(category: ColumnOrName) -> Column:
    return is_true(lower_code(category).isin(*HIGH_RISK_CATEGORIES))


def is_online(channel: ColumnOrName) -> Column:
    """Return whether the channel is online (card not present), or null if the channel is null."""
    return lower_code(channel) == "online"


def is_not_in_codes(code: ColumnOrName, codes: ColumnOrName) -> Column:
    """Return whether `code` is absent from the standardized `codes`, or null if either is null."""
    both_not_null = as_column(code).isNotNull() & as_column(codes).isNotNull()
    return F.when(both_not_null, ~is_true(F.array_contains(codes, lower_code(code))))
