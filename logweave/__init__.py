"""logweave: Spark jobs that turn Hadoop cluster telemetry into typed tables.

Records arrive from a message bus (or its Parquet archive) as
``topic, partition, offset, timestamp, key, value`` rows whose ``value`` is a
JSON envelope around a log line.  The package decodes the envelopes, parses
service logs, file-system audit logs and metrics-sink lines with built-in
Spark expressions, sets malformed records aside with a reason, aggregates
audit and metric activity, and delivers results to JDBC tables, bus topics,
search indexes and SQL views.  Every transformation is a DataFrame to
DataFrame function, so the same code serves batch backfills and Structured
Streaming.
"""

__version__ = "0.1.0"
