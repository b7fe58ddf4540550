"""Report publishing jobs."""
