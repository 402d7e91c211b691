"""Metric queries over an archive folder: each takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import metric_analysis as MA
from logweave.operators import metrics as M
from logweave.operators.audit import audit_events_from_records
from logweave.operators.metrics import FLUSH_COLUMNS, WIDE_FIELDS
from logweave.plans.tables import AUDIT, flush_rows_of, metric_records_of, records


def metric_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metric records of every metrics file."""
    return metric_records_of(spark, base_dir)


def only_datanode_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metric records named exactly dfs.datanode."""
    return M.only_datanode_records(metric_records_of(spark, base_dir))


def metric_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per name=value pair of every metric record."""
    return M.metric_samples(metric_records_of(spark, base_dir))


def datanode_flush(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-node flush rows: payload host name, flush count and mean flush time."""
    return flush_rows_of(spark, base_dir).select(*FLUSH_COLUMNS)


def datanode_metrics_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-node rows with the flush fields and bytes, blocks and heartbeat metrics."""
    rows = flush_rows_of(spark, base_dir, fields=WIDE_FIELDS)
    return rows.select("topic", "partition", "offset", "timestamp", "hostname",
                       *[column for _, column, _, _ in WIDE_FIELDS])


def jvm_gc_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Garbage-collection counts and heap use of every daemon's JVM metrics."""
    return M.jvm_gc_metrics(metric_records_of(spark, base_dir))


def metric_name_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which metric names each record type carries, how often numeric, from how many hosts."""
    samples = M.metric_samples(metric_records_of(spark, base_dir), keep=["host"])
    return MA.metric_name_catalog(samples)


def flush_hourly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per data node and hour: samples, highest flush count and mean flush time."""
    return MA.flush_hourly_stats(flush_rows_of(spark, base_dir))


def flush_counter_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-sample increments of each data node's flush counter; drops count as restarts."""
    return MA.flush_counter_deltas(flush_rows_of(spark, base_dir))


def flush_time_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of mean flush time per data node."""
    return MA.flush_time_percentiles_approx(flush_rows_of(spark, base_dir))


def metric_heartbeat_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silences over a minute in a host's samples of a record type."""
    return MA.metric_heartbeat_gaps(metric_records_of(spark, base_dir), 60_000)


def host_name_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flush records whose payload host name differs from the shipping host."""
    return MA.host_name_mismatch(flush_rows_of(spark, base_dir, keep=["host"]))


def arrival_lag_by_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival lag of audit events (logged time) and metric records (sample time)."""
    audit = audit_events_from_records(records(spark, base_dir, AUDIT), keep=["arrival_time"]).select(
        "topic", "partition", "offset", F.col("time").alias("event_ms"),
        F.unix_millis("arrival_time").alias("arrival_ms"))
    metrics = metric_records_of(spark, base_dir, keep=["arrival_time"]).select(
        "topic", "partition", "offset", F.col("timestamp").alias("event_ms"),
        F.unix_millis("arrival_time").alias("arrival_ms"))
    return MA.arrival_lag_by_topic(audit.unionByName(metrics), 60_000)


def rpc_latency_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """RPC queue and processing time per host and hour."""
    return MA.rpc_latency_hourly(metric_records_of(spark, base_dir))


def nodemanager_capacity_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Node-manager memory and failed containers per host and hour."""
    return MA.nodemanager_capacity_hourly(metric_records_of(spark, base_dir))


def namenode_rpc_saturation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call-queue length and times of every name node, minute by minute."""
    return MA.namenode_rpc_saturation(metric_records_of(spark, base_dir))


def slow_datanodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data nodes that flush over three times slower than the fleet's median on a day."""
    return MA.slow_datanodes(flush_rows_of(spark, base_dir, keep=["host"]))
