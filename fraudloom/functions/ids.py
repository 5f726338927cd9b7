"""Entity ID formats: an uppercase prefix, a hyphen and a zero-padded number."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudloom.functions.logic import ColumnOrName, as_column

MAX_DIGITS = 18


@dataclass(frozen=True)
class IdFormat:
    """The format of one ID type, such as TXN-0000042."""

    prefix: str
    min_digits: int

    def matches(self, text: ColumnOrName) -> Column:
        pattern = rf"\A{self.prefix}-[0-9]{{{self.min_digits},{MAX_DIGITS}}}\z"
        return as_column(text).rlike(pattern)

    def number(self, text: ColumnOrName) -> Column:
        """Extract the numeric part of an ID; return null if the ID is malformed."""
        return F.when(
            self.matches(text), F.substring_index(text, "-", -1).try_cast("bigint")
        )

    def text(self, number: ColumnOrName) -> Column:
        """Format a number as an ID string."""
        formatted = F.format_string(f"{self.prefix}-%0{self.min_digits}d", number)
        return F.when(as_column(number).isNotNull(), formatted)


# Prefix and minimum digit count for each ID type.
TRANSACTION_ID = IdFormat("TXN", 7)
CARD_ID = IdFormat("CARD", 6)
MERCHANT_ID = IdFormat("MERCH", 5)
REPORT_ID = IdFormat("FR", 6)
SESSION_ID = IdFormat("DSESS", 7)
