"""Structured Streaming jobs: running totals, latest dates and keyed forecast upserts."""
