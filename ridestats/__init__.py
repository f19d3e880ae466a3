"""ridestats: bike-trip and daily-weather analytics on Apache Spark.

The package lands raw trip archives and weather responses, validates and
prepares both sides, joins them by day and reports daily ride counts, mean
trip durations and mean temperatures, with audits, quarantines, idempotent
refreshes and streaming variants. Every operator is a function from
DataFrames to a DataFrame built from built-in Spark expressions; Python runs
on executors only where archives or remote services must be opened.
"""

__version__ = "0.1.0"
