"""Streaming jobs that process all currently available input."""
