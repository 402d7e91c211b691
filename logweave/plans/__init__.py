"""One function per report, ``(spark, base_dir) -> DataFrame``, over an archive folder.

``base_dir`` holds one Parquet table per record type and the topic
configuration.  ``plans.sql`` states what many of these reports return as
DuckDB SQL over the same tables.
"""
