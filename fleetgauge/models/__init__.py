"""Forecasting, classification and other models trained on historical fleet metrics."""
