"""Structured Streaming jobs: feed document streams, keyed current-state tables, windows, dedup."""
