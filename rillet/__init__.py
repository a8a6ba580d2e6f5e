"""rillet: event-stream operators on Spark DataFrames.

Plain functions from DataFrames to DataFrames, usable with ``df.transform``,
for parsing, routing, running aggregates, tumbling windows, watermark audits,
enrichment from a changing dimension, and restartable sinks.  Batch and
Structured Streaming share the same column expressions.
"""

__version__ = "0.1.0"
