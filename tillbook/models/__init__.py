"""Prediction and scoring models trained on warehouse data."""
