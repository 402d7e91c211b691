"""Analyses of metric samples and the data-node flush table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timecols import duration_ms, window_start_ms
from logweave.operators.metrics import typed_metrics
from logweave.operators.records import IDENTITY
from logweave.operators.sequence import with_previous

HOUR_MS = 3_600_000


def _count():
    return F.count(F.lit(1))


def metric_name_catalog(samples: DataFrame) -> DataFrame:
    """Per record type and metric name: samples, numeric samples and distinct hosts.

    ``samples`` must carry the envelope ``host``.
    """
    return (samples.groupBy("record_name", "name")
            .agg(_count().alias("samples"),
                 F.count("number").alias("numeric_samples"),
                 F.count_distinct("host").alias("hosts")))


def flush_hourly_stats(flush: DataFrame) -> DataFrame:
    """Per data node and hour: samples, highest operation count, mean flush time (NaN skipped)."""
    avg_time = F.col("flush_nanos_avg_time")
    return (flush.groupBy("hostname", window_start_ms(F.col("timestamp"), HOUR_MS).alias("hour_start_ms"))
            .agg(_count().alias("samples"),
                 F.max("flush_nanos_num_ops").alias("max_num_ops"),
                 F.avg(F.when(~F.isnan(avg_time), avg_time)).alias("mean_avg_time")))


def flush_counter_deltas(flush: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Per-sample increments of the cumulative flush counter per data node.

    Needs ``has_flush_nanos_num_ops`` (from ``datanode_flush_checked``):
    only records carrying the counter take part.  Copies of a record count
    once.  A drop means the process restarted, so the increment is the new
    value itself.  The first sample of a node has no increment.
    """
    rows = (flush.where(F.col("has_flush_nanos_num_ops"))
            .select("topic", "partition", "offset", "hostname", "timestamp", "flush_nanos_num_ops")
            .distinct())
    slot = F.floor(F.col("timestamp") / F.lit(duration_ms(bucket)))
    prev = with_previous(rows, ["hostname"], ["timestamp", "partition", "offset", "topic"], slot,
                         ["flush_nanos_num_ops"])
    diff = F.col("flush_nanos_num_ops") - F.col("prev_flush_nanos_num_ops")
    return prev.select("hostname", "timestamp", "partition", "offset", "flush_nanos_num_ops",
                       F.when(diff < F.lit(0), F.col("flush_nanos_num_ops")).otherwise(diff)
                       .alias("delta"))


def flush_time_percentiles_approx(flush: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of mean flush time per data node.

    Needs ``has_flush_nanos_avg_time``; NaN values are skipped.  The
    percentile sketch keeps a bounded summary per node and task.
    """
    rows = flush.where(F.col("has_flush_nanos_avg_time") & ~F.isnan("flush_nanos_avg_time"))
    q = F.percentile_approx("flush_nanos_avg_time", [0.5, 0.95], accuracy)
    return (rows.groupBy("hostname").agg(_count().alias("samples"), q.alias("__q"))
            .select("hostname", "samples", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95")))


def metric_heartbeat_gaps(metrics: DataFrame, threshold_ms: int = 60_000) -> DataFrame:
    """Silent periods longer than ``threshold_ms`` per envelope host and record type.

    No silence fits between two samples in one slot of that width, so only the
    first and last sample of each slot are put in order.
    """
    slot = F.floor(F.col("timestamp") / F.lit(threshold_ms))
    slots = (metrics.groupBy("host", "record_name", slot.alias("slot"))
             .agg(F.min("timestamp").alias("gap_end_ms"), F.max("timestamp").alias("last")))
    before = F.lag("last").over(Window.partitionBy("host", "record_name").orderBy("slot"))
    gaps = slots.select("host", "record_name", before.alias("gap_start_ms"), "gap_end_ms")
    return (gaps.withColumn("gap_ms", F.col("gap_end_ms") - F.col("gap_start_ms"))
            .where(F.col("gap_ms") > F.lit(threshold_ms)))


def host_name_mismatch(flush: DataFrame) -> DataFrame:
    """Flush records whose payload host name differs from the shipping host (needs ``host``)."""
    return (flush.where(F.col("host") != F.col("hostname"))
            .groupBy("host", "hostname").agg(_count().alias("records")))


# RPC metrics of interest: (pair name, column, kind, default).
RPC_FIELDS = (
    ("RpcQueueTimeAvgTime", "queue_time", "double", None),
    ("RpcProcessingTimeAvgTime", "processing_time", "double", None),
    ("CallQueueLength", "call_queue_length", "long", None),
)


def rpc_latency_hourly(metrics: DataFrame) -> DataFrame:
    """Per shipping host and hour: RPC samples, mean queue and processing time, longest call queue.

    Reads ``rpc.rpc`` records of every metrics file.  Missing or malformed
    values are left out of the means (NaN too) and the maximum.
    """
    rpc = metrics.where(F.col("record_name") == F.lit("rpc.rpc"))
    typed = typed_metrics(rpc, RPC_FIELDS, ["host", "timestamp"], strict=False)

    def mean(col):
        return F.avg(F.when(~F.isnan(col), col))

    return (typed.groupBy("host", window_start_ms(F.col("timestamp"), HOUR_MS).alias("hour_start_ms"))
            .agg(F.count(F.lit(1)).alias("samples"),
                 mean(F.col("queue_time")).alias("mean_queue_time"),
                 mean(F.col("processing_time")).alias("mean_processing_time"),
                 F.max("call_queue_length").alias("max_call_queue_length")))


# The same metrics as plain numbers, for name nodes.
NAMENODE_FIELDS = tuple((pair, column, "double", default) for pair, column, _, default in RPC_FIELDS)
MINUTE_MS, DAY_MS = 60_000, 86_400_000


def _finite(name: str):
    """The number, or NULL for NaN and infinities."""
    return F.when(F.abs(name) < F.lit(float("inf")), F.col(name))


def namenode_rpc_saturation(metrics: DataFrame) -> DataFrame:
    """Per name node and minute: call-queue length, queue and processing time, and whether calls pile up.

    A name node is ``overloaded`` when calls wait longer than they run.  Copies
    of a record count once; missing and non-finite numbers are left out.
    """
    rpc = metrics.where(F.col("path").contains("hadoop-metrics-namenode")
                        & F.col("record_name").isin("rpc.rpc", "dfs.FSNamesystem"))
    typed = typed_metrics(rpc, NAMENODE_FIELDS, [*IDENTITY, "host", "timestamp"], strict=False)
    rows = typed.select(*IDENTITY, "host", "timestamp",
                        *[_finite(c).alias(c) for _, c, _, _ in NAMENODE_FIELDS]).distinct()
    return (rows.groupBy("host", window_start_ms(F.col("timestamp"), MINUTE_MS).alias("minute_start_ms"))
            .agg(_count().alias("samples"),
                 F.avg("call_queue_length").alias("mean_queue_length"),
                 F.max("call_queue_length").alias("max_queue_length"),
                 F.avg("queue_time").alias("mean_queue_time"),
                 F.avg("processing_time").alias("mean_processing_time"))
            .withColumn("overloaded", F.col("mean_queue_time") > F.col("mean_processing_time")))


def slow_datanodes(flush: DataFrame, factor: float = 3) -> DataFrame:
    """Hosts whose mean flush time of a day exceeds ``factor`` times the fleet's median, as failing disks do.

    Needs ``host`` and ``has_flush_nanos_avg_time``.  Copies of a record count
    once; non-finite values are left out.
    """
    rows = (flush.where(F.col("has_flush_nanos_avg_time"))
            .select(*IDENTITY, "host", "timestamp", _finite("flush_nanos_avg_time").alias("flush_time"))
            .where(F.col("flush_time").isNotNull()).distinct())
    nodes = (rows.groupBy("host", window_start_ms(F.col("timestamp"), DAY_MS).alias("day_start_ms"))
             .agg(_count().alias("samples"), F.avg("flush_time").alias("mean_flush_time")))
    fleet = nodes.groupBy("day_start_ms").agg(F.median("mean_flush_time").alias("fleet_median"))
    return (nodes.join(fleet, "day_start_ms")
            .where(F.col("mean_flush_time") > F.lit(factor) * F.col("fleet_median"))
            .select("host", "day_start_ms", "samples", "mean_flush_time", "fleet_median"))


# Node manager metrics: (pair name, column, kind, default).
NODEMANAGER_FIELDS = (
    ("AllocatedGB", "allocated_gb", "double", None),
    ("AvailableGB", "available_gb", "double", None),
    ("ContainersFailed", "containers_failed", "long", None),
)


def nodemanager_capacity_hourly(metrics: DataFrame) -> DataFrame:
    """Per shipping host and hour: node-manager samples, mean allocated and available memory,
    and the highest failed-container counter, to watch cluster capacity and failing nodes.

    Reads ``yarn.NodeManagerMetrics`` records of every metrics file; missing
    or malformed values are left out.
    """
    nm = metrics.where(F.col("record_name") == F.lit("yarn.NodeManagerMetrics"))
    typed = typed_metrics(nm, NODEMANAGER_FIELDS, ["host", "timestamp"], strict=False)

    def mean(col):
        return F.avg(F.when(~F.isnan(col), col))

    return (typed.groupBy("host", window_start_ms(F.col("timestamp"), HOUR_MS).alias("hour_start_ms"))
            .agg(F.count(F.lit(1)).alias("samples"),
                 mean(F.col("allocated_gb")).alias("mean_allocated_gb"),
                 mean(F.col("available_gb")).alias("mean_available_gb"),
                 F.max("containers_failed").alias("max_containers_failed")))


def arrival_lag_by_topic(events: DataFrame, late_after_ms: int = 60_000) -> DataFrame:
    """Per topic: records, late records, and the largest and smallest arrival lag.

    ``events`` has ``topic, partition, offset, event_ms, arrival_ms``; copies
    of a record count once.
    """
    rows = events.dropDuplicates(IDENTITY)
    lag = F.col("arrival_ms") - F.col("event_ms")
    return (rows.groupBy("topic")
            .agg(_count().alias("records"),
                 F.count_if(lag > F.lit(late_after_ms)).alias("late_records"),
                 F.max(lag).alias("max_lag_ms"), F.min(lag).alias("min_lag_ms")))
