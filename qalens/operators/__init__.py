"""Reusable DataFrame operators: deduplication, merges, storage and ranking."""
