"""Ingestion of raw exports and change batches."""
