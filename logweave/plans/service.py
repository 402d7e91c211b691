"""Service-log queries over an archive folder: each takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import service as S
from logweave.operators import service_analysis as SA
from logweave.operators.envelopes import decode_envelopes
from logweave.operators.metrics import jvm_gc_metrics
from logweave.plans.tables import AUDIT, JMX, SERVICE, metric_records_of, records, service_logs_of


def service_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed service-log lines (zone +08:00)."""
    return service_logs_of(spark, base_dir)


def search_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-field search documents with lineage."""
    return S.search_documents(service_logs_of(spark, base_dir))


def service_log_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per topic, host, level and logged hour."""
    return SA.service_log_level_counts(service_logs_of(spark, base_dir))


def error_rate_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of ERROR and FATAL lines per host and logged day."""
    return SA.error_rate_by_host(service_logs_of(spark, base_dir))


def exception_signature_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stack traces grouped by their heading exception, per topic."""
    return SA.exception_signature_counts(service_logs_of(spark, base_dir))


def top_error_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic, the ten classes logging the most errors."""
    return SA.top_error_classes(service_logs_of(spark, base_dir), 10)


def frequent_stack_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent stack frames."""
    return SA.frequent_stack_frames(service_logs_of(spark, base_dir), 20)


def error_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts and minutes with at least ten error lines."""
    return SA.error_bursts(service_logs_of(spark, base_dir), "1 minute", 10)


def host_log_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest volume per host, topic and arrival hour over all three record tables."""
    envs = [decode_envelopes(records(spark, base_dir, t)) for t in (SERVICE, AUDIT, JMX)]
    union = envs[0].unionByName(envs[1]).unionByName(envs[2])
    return SA.host_log_volume(union)


def log_message_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message patterns per topic, with when each was first and last seen."""
    return SA.log_message_patterns(service_logs_of(spark, base_dir))


def error_jvm_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every error line beside the latest JVM sample of its host."""
    logs = S.service_logs_from_records(records(spark, base_dir, SERVICE), tz="UTC")
    return SA.error_jvm_context(logs, jvm_gc_metrics(metric_records_of(spark, base_dir)))
