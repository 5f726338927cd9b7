"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudloom.functions.logic import ColumnOrName, as_column

# Durations in microseconds, the resolution of Spark's timestamps.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

NIGHT_END_HOUR = 6

# Source timestamps use yyyy-MM-dd HH:mm:ss, with a space or T between the date and time.
_SOURCE_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    dividend = as_column(dividend)
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket(timestamp: ColumnOrName, bucket_micros: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), bucket_micros)


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: ColumnOrName) -> Column:
    return F.pmod(time_bucket(timestamp, MICROS_PER_HOUR), F.lit(24)).cast("int")


def is_night(timestamp: ColumnOrName) -> Column:
    return utc_hour(timestamp) < NIGHT_END_HOUR


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def parse_utc(text: ColumnOrName) -> Column:
    """Parse a source timestamp as UTC; return null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(
        text.rlike(_SOURCE_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )
