"""Table schemas, declared as ordered mappings of column name to Spark type."""

from collections.abc import Mapping

from fraudloom.functions.money import MONEY

Schema = Mapping[str, str]

TRANSACTIONS_SCHEMA = {
    "txn_id": "string",
    "txn_time": "timestamp",
    "card_id": "string",
    "merchant_id": "string",
    "amount": MONEY,
    "currency": "string",
    "merchant_category": "string",
    "country": "string",
    "channel": "string",
    "is_international": "boolean",
}
PROFILES_SCHEMA = {
    "customer_id": "string",
    "card_id": "string",
    "age": "int",
    "income_bracket": "string",
    "account_age_months": "int",
    "avg_monthly_spend": MONEY,
    "home_country": "string",
    "typical_categories": "array<string>",
    "credit_limit": "int",
}
MERCHANTS_SCHEMA = {
    "merchant_id": "string",
    "merchant_name": "string",
    "category": "string",
    "country": "string",
    "risk_score": "int",
    "avg_transaction_amount": MONEY,
    "monthly_volume": "int",
}
REPORTS_SCHEMA = {
    "report_id": "string",
    "txn_id": "string",
    "report_time": "string",
    "reported_by": "string",
    "fraud_type": "string",
    "amount_disputed": MONEY,
    "resolution": "string",
}
SESSIONS_SCHEMA = {
    "session_id": "string",
    "txn_id": "string",
    "device_type": "string",
    "os": "string",
    "browser": "string",
    "ip_country": "string",
    "ip_city": "string",
    "is_vpn": "boolean",
    "is_known_device": "boolean",
    "login_attempt_count": "int",
}
REVIEW_FLAGS_SCHEMA = {
    "flag_id": "bigint",
    "txn_id": "string",
    "flagged_at": "timestamp",
    "rule_id": "string",
}
PROFILE_HISTORY_SCHEMA = {
    "snapshot_id": "bigint",
    "card_id": "string",
    "effective_at": "timestamp",
    "avg_monthly_spend": MONEY,
    "credit_limit": "int",
}
TOPIC_RECORDS_SCHEMA = {
    "topic_partition": "bigint",
    "record_offset": "bigint",
    "arrived_at": "timestamp",
    "record_key": "string",
    "record_value": "string",
}
CONSUMER_COMMITS_SCHEMA = {
    "commit_id": "bigint",
    "consumer_group": "string",
    "topic_partition": "bigint",
    "committed_at": "timestamp",
    "committed_offset": "bigint",
}
DELIVERIES_SCHEMA = {
    "delivery_id": "bigint",
    "dataset": "string",
    "file_name": "string",
    "delivered_at": "timestamp",
    "file_text": "string",
}

# Columns that have a different field name in source files and topic records.
SOURCE_FIELD_NAMES = {
    "txn_time": "timestamp",
    "report_time": "timestamp",
    "merchant_name": "name",
}


def source_name(column: str) -> str:
    return SOURCE_FIELD_NAMES.get(column, column)


def to_source_schema(schema: Schema) -> Schema:
    """Return the schema with the field names used in source files and topic records."""
    return {source_name(name): dtype for name, dtype in schema.items()}


def to_ddl(schema: Schema) -> str:
    """Return the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
