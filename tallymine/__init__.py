"""Word statistics, basket mining, classification and clustering on Apache Spark."""

__version__ = "0.1.0"
