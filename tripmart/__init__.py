"""tripmart: trip-record warehouse jobs on Apache Spark.

The library turns landed taxi-trip files and a zone lookup into a cleaned staging
table, a star schema, governed extracts, layout-tuned copies, dashboard tables and
usage-cost reports. Every step is a function from DataFrames (or paths) to
DataFrames, so jobs compose and Catalyst sees one plan per step.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
