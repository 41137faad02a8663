"""Spark ML models trained on position histories."""
