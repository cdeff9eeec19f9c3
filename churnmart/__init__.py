"""A customer-churn warehouse, feature store and scoring library for Apache Spark."""

__version__ = "0.1.0"
