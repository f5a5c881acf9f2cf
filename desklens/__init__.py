"""Trade-flow and interest-rate analytics for a dealing desk, on Apache Spark."""

__version__ = "0.1.0"
