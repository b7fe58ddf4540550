"""Volume metrics for published data."""
