"""Card-fraud data lake, analytics and live scoring on Apache Spark."""

__version__ = "0.1.0"
