"""Used-car prices: target analysis, model training, scoring and feature importance."""
