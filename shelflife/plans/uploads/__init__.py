"""Upload log analysis."""
