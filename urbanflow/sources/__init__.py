"""Readers for the feed message tables and the poller's whole-feed snapshots."""
