"""Predictions and suggestions."""
