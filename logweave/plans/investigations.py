"""Queries that follow up trouble over an archive folder: each takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import overload as O
from logweave.operators import summaries as SU
from logweave.operators.action_chains import suspicious_action_sequences as action_sequences
from logweave.operators.audit import audit_events_from_records
from logweave.operators.change_points import lasting_flush_slowdowns as slowdowns
from logweave.operators.file_history import file_present_paths as present_paths
from logweave.operators.metric_analysis import namenode_rpc_saturation
from logweave.operators.stitching import stitched_service_logs as stitch
from logweave.plans.tables import AUDIT, SERVICE, audit_events_of, envelopes, flush_rows_of, metric_records_of, records
from logweave.session import scratch_folder


def suspicious_action_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identities that create, rename and delete files in this order within an hour."""
    return action_sequences(audit_events_of(spark, base_dir))


def stitched_service_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service-log lines with the text of all records that they were sent in."""
    return stitch(envelopes(spark, base_dir, SERVICE))


def users_during_namenode_overload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who used each name node during its overloads, and how much."""
    periods = O.overload_periods(namenode_rpc_saturation(metric_records_of(spark, base_dir)))
    return O.users_during_overload(audit_events_from_records(records(spark, base_dir, AUDIT), keep=["host"]), periods)


def lasting_flush_slowdowns(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each data node's flush times changed for good, and whether it became slow."""
    return slowdowns(flush_rows_of(spark, base_dir, keep=["host"]))


def audit_summary_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store hourly summaries of the audit log; return what they say about every day."""
    path = f"{scratch_folder(spark, 'audit-summaries')}/hours"
    SU.hourly_summaries(audit_events_of(spark, base_dir, keep=["arrival_time"])).write.parquet(path)
    day = F.col("hour_start_ms") - F.pmod(F.col("hour_start_ms"), F.lit(86_400_000))
    return SU.summary_answers(SU.merge_summaries(spark.read.parquet(path), day, "day_start_ms"))


def file_present_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permitted audit events with the path at which the file they touched lies now."""
    return present_paths(audit_events_of(spark, base_dir))
