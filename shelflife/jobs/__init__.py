"""Batch jobs that read a `Catalog`, run operators and write to an `OutputFolder`. All are safe to rerun."""
