"""Ownership over time: filed changes, holding history and point-in-time holder lookups."""
