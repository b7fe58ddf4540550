"""Asset lineage and dependencies."""
