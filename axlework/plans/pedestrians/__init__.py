"""Pedestrian detection: ground truth, detection post-processing and evaluation."""
