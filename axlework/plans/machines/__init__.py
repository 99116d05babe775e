"""Predictive maintenance: failure probability estimation from machine sensor logs."""
