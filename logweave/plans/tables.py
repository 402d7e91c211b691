"""Typed tables built from an archive folder, shared by the query functions.

``base_dir`` is a folder holding ``<table>.parquet`` for each record table
and the topic configuration.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.audit import audit_events_from_records
from logweave.operators.envelopes import check_envelopes, decode_envelopes, only_metric_files
from logweave.operators.metrics import (
    FLUSH_FIELDS,
    datanode_flush_checked,
    metric_records,
)
from logweave.operators.service import service_logs_from_records
from logweave.sources.records import read_records, read_routes, table_path

SERVICE = "service_log_records"
AUDIT = "audit_log_records"
JMX = "jmx_records"
ROUTES = "topic_routes"


def records(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A record table."""
    return read_records(spark, table_path(base_dir, table))


def routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic configuration table."""
    return read_routes(spark, table_path(base_dir, ROUTES))


def envelopes(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Envelopes of one record table."""
    return decode_envelopes(records(spark, base_dir, table))


def audit_events_of(spark: SparkSession, base_dir: str, keep: Iterable[str] = ()) -> DataFrame:
    """Typed audit events of the archive (UTC)."""
    return audit_events_from_records(records(spark, base_dir, AUDIT), keep=keep)


def service_logs_of(spark: SparkSession, base_dir: str, keep: Iterable[str] = ()) -> DataFrame:
    """Typed service-log lines of the archive (+08:00)."""
    return service_logs_from_records(records(spark, base_dir, SERVICE), keep=keep)


def metric_records_of(spark: SparkSession, base_dir: str, datanode_files_only: bool = False,
                      keep: Iterable[str] = ()) -> DataFrame:
    """Metric records of the archive, optionally only from data-node metrics files."""
    env = check_envelopes(records(spark, base_dir, JMX)).where(F.col("error").isNull()).drop("error")
    if datanode_files_only:
        env = only_metric_files(env)
    return metric_records(env, keep)


def flush_rows_of(spark: SparkSession, base_dir: str, keep: Iterable[str] = (),
                  fields=FLUSH_FIELDS) -> DataFrame:
    """Accepted flush rows with presence flags (``has_<column>``)."""
    metrics = metric_records_of(spark, base_dir, datanode_files_only=True, keep=keep)
    carry = ["topic", "partition", "offset", "timestamp",
             *[c for c in keep if c not in ("topic", "partition", "offset", "timestamp")]]
    return datanode_flush_checked(metrics, fields, carry).where(F.col("error").isNull()).drop("error")
