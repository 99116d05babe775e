"""Spark ML stages, training loops, model persistence and feature importance."""
