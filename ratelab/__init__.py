"""Explicit-rating analytics on Spark: ingestion, validation, splits, profiles and effect models."""
