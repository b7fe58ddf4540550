"""Structured Streaming jobs that keep output tables up to date.

Each `start_*` function streams one `Catalog` table into an `OutputFolder` and returns the query.
Rows may be out of order, late or duplicated. The streams use no watermark so that no row is dropped, and the
final tables do not depend on micro-batch boundaries or restarts.
"""
