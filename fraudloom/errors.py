"""Exceptions caused by bad or missing data. Retrying will not help until the data is fixed."""


class DataError(Exception):
    """Base class for data validation failures."""


class MissingSourceError(DataError):
    """One or more expected source files are missing."""


class QualityGateError(DataError):
    """The data failed a quality gate and must not be published."""


class DuplicateKeyError(DataError):
    """A table that should have one row per key contains duplicate keys."""


class RowMismatchError(DataError):
    """The rows of a rewritten table do not match the original."""


class MissingVersionError(DataError):
    """Streaming scoring reached a date whose profiles have not been published."""


class MissedSlaError(DataError):
    """Streaming scoring latency exceeded the SLA."""
