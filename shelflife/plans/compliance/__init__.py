"""Compliance queries that check whether planned releases are on time."""
