"""Dataset freshness relative to the declared update frequency."""
