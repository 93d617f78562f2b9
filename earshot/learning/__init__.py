"""Spark ML models trained on post data."""
