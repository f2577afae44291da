"""Spark ML models that suggest a class for unreviewed items and a faculty for unmapped ones."""
