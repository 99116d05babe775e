"""Fuel economy pipeline: ingest a headerless text file and train a model that predicts miles per gallon."""
