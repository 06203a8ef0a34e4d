"""emberlog: log analytics and alerting on Spark.

Parse JSON log records from a topic or landing files into typed DataFrames,
set malformed records aside, store them, count errors per micro-batch and over
a trailing time window, raise threshold alerts and purge expired rows, using
the DataFrame and Structured Streaming APIs.
"""

__version__ = "0.1.0"
