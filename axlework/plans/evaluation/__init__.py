"""Evaluation of predictions from external models."""
