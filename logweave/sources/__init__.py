"""Readers for bus records: the Parquet archive (batch or stream) and Kafka."""

from logweave.sources.records import (
    RECORD_SCHEMA,
    ROUTE_SCHEMA,
    RECORD_TABLES,
    table_path,
    read_records,
    read_records_stream,
    read_routes,
    read_topics,
    subscribe,
)

__all__ = [
    "RECORD_SCHEMA",
    "ROUTE_SCHEMA",
    "RECORD_TABLES",
    "table_path",
    "read_records",
    "read_records_stream",
    "read_routes",
    "read_topics",
    "subscribe",
]
