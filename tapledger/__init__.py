"""Mobile ad attribution and device lifecycle analytics on Apache Spark."""

__version__ = "0.1.0"
