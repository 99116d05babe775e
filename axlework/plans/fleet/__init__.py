"""Jobs for the fleet price service: training data, training with experiment tracking, and request validation."""
