"""Structured Streaming flows: metrics to JDBC, audit to a topic, service logs to search."""
