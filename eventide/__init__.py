"""eventide: keyed event-stream analytics on Spark.

Tumbling event-time and arrival-time windows, watermark lateness rules,
keyed and two-input processing, as-of enrichment from versioned broadcast
configuration, job-wide parameters, distributed generators and sinks.
Every operator is a function from DataFrame to DataFrame built on Spark's
DataFrame API, so it runs on tables and, where noted, on streams.
"""

__version__ = "0.1.0"
