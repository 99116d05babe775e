"""Spark jobs and operators for vehicle data: cleaning, training, evaluation and scoring."""

__version__ = "1.0.0"
