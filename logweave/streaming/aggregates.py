"""Stateful and per-batch stream jobs over audit records and raw records.

* ``command_counts_stream``: permitted commands per event-time window with a
  watermark, in update mode (every change, late records included while the
  watermark allows) or append mode (final counts once a window closes).
* ``dedup_stream``: drop repeated copies of records, with state bounded by
  a watermark on the arrival time.
* ``audit_count_batches``: the audit analysis application: per micro-batch a
  SQL view with a preview, the published action count, and the success and
  per-command counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.operators.audit import (
    audit_events_from_records,
    command_counts,
    success_count,
    windowed_command_counts,
)
from logweave.operators.records import IDENTITY
from logweave.sinks.writers import audit_view, batch_folder, publish_action_count


def command_counts_stream(records: DataFrame, sink_path: str, checkpoint: str,
                          width: str = "10 seconds", delay: str = "12 hours",
                          mode: str = "update", available_now: bool = True,
                          trigger: str = "10 seconds") -> StreamingQuery:
    """Maintain per-window permitted command counts over streaming records.

    Each micro-batch writes its emitted rows to its own ``batch_id=N``
    sub-folder of ``sink_path`` (a retried batch replaces them).  In update mode the latest emitted row per
    ``(window_start_ms, cmd)`` is the current count; in append mode each
    window is emitted once, after the watermark (``delay`` behind the
    greatest event time seen) has passed it, and later records for it are
    dropped.
    """
    events = audit_events_from_records(records).withWatermark("event_time", delay)
    counts = windowed_command_counts(events, width)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(sink_path, batch_id))

    writer = (counts.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def latest_counts(emitted: DataFrame) -> DataFrame:
    """Current value per window and command from update-mode output (latest batch wins)."""
    latest = F.max(F.struct("batch_id", "n"))
    return (emitted.groupBy("window_start_ms", "cmd").agg(latest.alias("__l"))
            .select("window_start_ms", "cmd", F.col("__l.n").alias("n")))


def dedup_stream(records: DataFrame, sink_path: str, checkpoint: str, delay: str = "10 minutes",
                 available_now: bool = True, trigger: str = "10 seconds") -> StreamingQuery:
    """Keep the first copy of each record identity; state expires ``delay`` after arrival."""
    unique = (records.withWatermark("timestamp", delay)
              .dropDuplicatesWithinWatermark(IDENTITY))
    writer = (unique.writeStream.format("parquet").option("path", sink_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def audit_count_batches(records: DataFrame, checkpoint: str, counts_path: str,
                        topic: str = "action_count", bootstrap_servers: str | None = None,
                        topic_path: str | None = None, view_name: str = "info",
                        available_now: bool = True, trigger: str = "10 seconds") -> StreamingQuery:
    """The audit analysis application over streaming audit records.

    Per micro-batch: register view ``view_name`` with a 20-row preview,
    publish the batch's action count to ``topic``, and write the batch's
    success count and per-command counts to its ``batch_id=N`` sub-folder of
    ``counts_path``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        events = audit_events_from_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            audit_view(events, view_name)
            publish_action_count(events, topic, bootstrap_servers, topic_path, batch_id)
            per_cmd = command_counts(events).select(
                F.lit("command").alias("kind"), "cmd", "n")
            allowed = success_count(events).select(
                F.lit("success").alias("kind"), F.lit(None).cast("string").alias("cmd"),
                F.col("allowed_actions").alias("n"))
            (per_cmd.unionByName(allowed)
             .write.mode("overwrite").parquet(batch_folder(counts_path, batch_id)))
        finally:
            events.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def latest_flush_stream(flush: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True,
                        trigger: str = "10 seconds") -> StreamingQuery:
    """Maintain the latest flush row per data node over a stream of flush rows.

    Spark's state store keeps one row per host name: the greatest
    ``(timestamp, partition, offset)`` seen, so a late sample with an older
    timestamp never replaces a newer one.  Each micro-batch writes the hosts
    whose row changed to its ``batch_id=N`` sub-folder of ``sink_path``;
    ``current_rows`` folds them into the current-state table.
    """
    latest = F.max(F.struct("timestamp", "partition", "offset", "flush_nanos_num_ops",
                            "flush_nanos_avg_time"))
    state = flush.groupBy("hostname").agg(latest.alias("__l"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("hostname", "__l.*")
         .write.mode("overwrite").parquet(batch_folder(sink_path, batch_id)))

    writer = (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def current_rows(updates: DataFrame) -> DataFrame:
    """Current-state table from emitted updates: per host name, the row of the latest batch."""
    latest = F.max(F.struct("batch_id", "timestamp", "partition", "offset", "flush_nanos_num_ops",
                            "flush_nanos_avg_time"))
    return (updates.groupBy("hostname").agg(latest.alias("__l"))
            .select("hostname", "__l.timestamp", "__l.flush_nanos_num_ops", "__l.flush_nanos_avg_time",
                    "__l.partition", "__l.offset"))
