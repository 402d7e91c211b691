"""Writers for the flows' results: JDBC tables, bus topics, search indexes, SQL views."""

from logweave.sinks.writers import (
    FLUSH_TABLE_TYPES,
    audit_view,
    bulk_ndjson_lines,
    flush_table_rows,
    publish_action_count,
    publish_stream,
    read_search_files,
    search_index_documents,
    write_jdbc,
    write_search,
    write_search_bulk,
    write_search_files,
    write_topic,
)

__all__ = [
    "FLUSH_TABLE_TYPES",
    "audit_view",
    "bulk_ndjson_lines",
    "flush_table_rows",
    "publish_action_count",
    "publish_stream",
    "read_search_files",
    "search_index_documents",
    "write_jdbc",
    "write_search",
    "write_search_bulk",
    "write_search_files",
    "write_topic",
]
