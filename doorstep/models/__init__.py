"""Spark MLlib models trained on the raw archive."""
