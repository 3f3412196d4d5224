"""Incremental and streaming upkeep of stored results."""
