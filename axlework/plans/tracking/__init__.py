"""Analysis of experiment tracking logs from training runs."""
