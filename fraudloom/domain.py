"""Categorical codes for the transaction data and business thresholds shared across jobs."""

from decimal import Decimal

# Allowed values of the categorical columns, after standardization.
HIGH_RISK_CATEGORIES = (
    "luxury_goods",
    "gambling",
    "digital_goods",
    "money_transfer",
    "jewelry",
)
COUNTRIES = (
    "US",
    "CA",
    "UK",
    "DE",
    "FR",
    "BR",
    "MX",
    "IN",
    "CN",
    "NG",
    "RU",
    "JP",
    "AU",
)
CHANNELS = ("online", "in_store", "atm", "contactless")
CARD_PRESENT_CHANNELS = ("in_store", "atm", "contactless")
CURRENCIES = ("USD", "CAD", "GBP", "EUR")
FRAUD_TYPES = ("card_not_present", "counterfeit", "account_takeover", "identity_theft")
REPORTERS = ("customer", "bank", "merchant")
RESOLUTIONS = ("confirmed_fraud", "false_alarm")
DEVICE_TYPES = ("mobile", "desktop", "tablet")
OPERATING_SYSTEMS = ("ios", "android", "windows", "macos", "linux")
BROWSERS = ("chrome", "safari", "firefox", "edge", "samsung_internet", "opera")

# Detection rules: more than 5 transactions per card in 10 minutes, or a single transaction above
# 3 times the cardholder's monthly spend.
VELOCITY_SECONDS = 600
VELOCITY_LIMIT = 5
OVER_SPEND_FACTOR = 3
LARGE_AMOUNT = 1000

# Upper bound for card-testing transactions, which fraudsters use to verify a stolen card.
CARD_TESTING_AMOUNT = 5

# Cost of reviewing one false positive.
REVIEW_COST = Decimal("3.50")

# Data quality thresholds: maximum plausible amount and expected range of the daily fraud rate.
MAX_AMOUNT = 100_000
FRAUD_RATE_BOUNDS = (0.005, 0.05)
