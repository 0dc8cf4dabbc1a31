"""Prediction, clustering and outlier detection models trained on historical flight data."""
