"""Batch jobs that load the warehouse, populate the feature store and handle database I/O."""
