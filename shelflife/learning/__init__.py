"""Predictions and suggestions from models trained on the catalog's history. Results are deterministic."""
