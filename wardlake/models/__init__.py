"""Prediction and scoring models trained on the silver tables."""
