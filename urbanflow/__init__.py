"""urbanflow: Spark jobs that turn raw urban-mobility feeds into clean, map-ready tables.

Five message feeds (bike-share stations, road congestion, bike racks, loop-detector
intensity and bike lanes) are decoded and validated, reshaped into documents for a
live map, and summarised by batch and streaming analytics.  Every job is a
DataFrame-to-DataFrame function built from Spark SQL expressions, so the same code
serves backfills and Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
