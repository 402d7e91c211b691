"""Audit queries over an archive folder: each takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import audit as A
from logweave.operators import audit_analysis as AA
from logweave.operators import yarn as Y
from logweave.plans.tables import AUDIT, audit_events_of, records


def audit_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed audit events of the live audit file (UTC)."""
    return audit_events_of(spark, base_dir)


def audit_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outbound JSON feed of every audit event."""
    return A.audit_feed(audit_events_of(spark, base_dir))


def only_allowed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit events whose action was permitted."""
    return A.only_allowed(audit_events_of(spark, base_dir))


def action_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of audit events."""
    return A.action_count(audit_events_of(spark, base_dir))


def success_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of permitted audit events."""
    return A.success_count(audit_events_of(spark, base_dir))


def command_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permitted events per command."""
    return A.command_counts(audit_events_of(spark, base_dir))


def windowed_command_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permitted events per command in 10-second event-time windows."""
    return A.windowed_command_counts(audit_events_of(spark, base_dir), "10 seconds")


def hourly_allowed_command_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permitted events per command and hour: the flagship report."""
    return A.windowed_command_counts(audit_events_of(spark, base_dir), "1 hour")


def windowed_action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All and permitted events per 10-second event-time window."""
    return A.windowed_action_counts(audit_events_of(spark, base_dir), "10 seconds")


def sliding_command_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permitted events per command in hourly windows advancing every ten minutes."""
    return A.sliding_command_counts(audit_events_of(spark, base_dir), "1 hour", "10 minutes")


def command_allowed_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events by command and outcome with subtotals and a grand total."""
    return A.command_allowed_rollup(audit_events_of(spark, base_dir))


def arrival_window_command_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permitted events per command per 10-second interval of arrival time."""
    events = audit_events_of(spark, base_dir, keep=["arrival_time"])
    return A.arrival_window_command_counts(events, "10 seconds")


def allowed_actions_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permitted actions per user identity and command."""
    return AA.allowed_actions_by_user(audit_events_of(spark, base_dir))


def denied_actions_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who was refused what and from where: denied actions per identity and client address."""
    return AA.denied_actions_by_user(audit_events_of(spark, base_dir))


def top_source_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty paths most often acted on by permitted actions."""
    return AA.top_source_paths(audit_events_of(spark, base_dir), 20)


def top_users_per_command(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per command, the three identities with the most permitted actions."""
    return AA.top_users_per_command(audit_events_of(spark, base_dir), 3)


def actions_by_client_ip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client address: all and permitted actions and how many identities used it."""
    return AA.actions_by_client_ip(audit_events_of(spark, base_dir))


def distinct_users_per_hour_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions and an estimate of distinct identities per hour."""
    return AA.distinct_users_per_hour_approx(audit_events_of(spark, base_dir))


def distinct_paths_per_user_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions and an estimate of distinct paths per identity, to spot crawlers and bulk jobs."""
    return AA.distinct_paths_per_user_approx(audit_events_of(spark, base_dir))


def user_first_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per identity: first and last action and how many."""
    return AA.user_first_last_seen(audit_events_of(spark, base_dir))


def denied_action_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identities refused at least three times within ten minutes."""
    return AA.denied_action_bursts(audit_events_of(spark, base_dir), "10 minutes", 3)


def audit_change_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Renames, deletes and permission or owner changes, permitted or not, each record once."""
    return AA.audit_change_trail(audit_events_of(spark, base_dir))


def user_activity_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each identity's activity split into sessions at 30 minutes of inactivity."""
    return AA.user_activity_sessions(audit_events_of(spark, base_dir), "30 minutes")


def late_audit_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that arrive after a 10-minute event-time watermark has passed them, and by how much."""
    events = audit_events_of(spark, base_dir, keep=["arrival_time"])
    return AA.late_audit_events(events, "10 minutes")


def yarn_audit_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed resource-manager audit events of the audit topics."""
    return Y.yarn_audit_events_from_records(records(spark, base_dir, AUDIT))


def yarn_operation_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resource-manager requests per operation and result."""
    return Y.yarn_operation_outcomes(Y.yarn_audit_events_from_records(records(spark, base_dir, AUDIT)))


def directory_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Permitted actions, users and time span below every directory."""
    return AA.directory_activity(audit_events_of(spark, base_dir))
