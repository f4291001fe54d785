"""Query plans: each public function takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the feed tables (``station_msgs.parquet`` ...).
The plans are lazy; Spark runs them when the result is written or collected.
"""
