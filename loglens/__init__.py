"""loglens: find anomalies in executor logs with Spark.

The library turns raw log lines or log-topic messages into structured
records, extracts task events, measures task durations and timing skew in
event-time windows, flags outliers by rule, by deviation or by a trained
decision tree, captures labelled datasets from a stream, and reports on log
health. Every operator is a plain ``DataFrame -> DataFrame`` function built
from Spark's own DataFrame, Structured Streaming and MLlib operators, so the
same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
