"""Forecasting, recommendation and scoring models trained on the source tables."""
