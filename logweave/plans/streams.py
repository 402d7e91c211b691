"""Stream queries: run a flow over the archive as a stream until consumed.

Each takes ``(spark, base_dir)``, reads the record tables as streams from
their start (``availableNow``), keeps checkpoints and outputs in fresh
folders under the session's checkpoint root, and returns what was
delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.envelopes import decode_envelopes, only_metric_files, route_pairs
from logweave.operators.metrics import datanode_flush, jvm_gc_metrics, metric_records
from logweave.operators.service import service_logs_from_records
from logweave.plans.delivery import DERBY_DRIVER, derby_url, read_jdbc, read_topic_folder
from logweave.plans.tables import AUDIT, JMX, SERVICE, routes
from logweave.session import scratch_folder
from logweave.sinks.writers import publish_stream, read_search_files
from logweave.sources.records import BATCH_BYTES, read_records_stream, table_path
from logweave.streaming import aggregates as G
from logweave.streaming import flows as FL
from logweave.streaming import incidents as IN

FAMILY_TABLES = {"jmx": JMX, "audit": AUDIT, "running": SERVICE}


def family_topics(spark: SparkSession, base_dir: str, family: str) -> list[str]:
    """Topic names of a log family in the archive's topic configuration."""
    return sorted({t for t, f in route_pairs(routes(spark, base_dir)) if f == family})


def family_stream(spark: SparkSession, base_dir: str, family: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The records of a family's topics, read as a stream from the start, about ``batch_bytes`` at a time."""
    return read_records_stream(spark, table_path(base_dir, FAMILY_TABLES[family]),
                               family_topics(spark, base_dir, family), maxBytesPerTrigger=batch_bytes)


def audit_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """All records of the audit table as a stream from the start, whatever their topic."""
    return read_records_stream(spark, table_path(base_dir, AUDIT), maxBytesPerTrigger=BATCH_BYTES)


def metric_flush_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the jmx topics into flush rows appended to ``jmx.jmx_hdfs``; return the rows."""
    root = scratch_folder(spark, "flow-jmx")
    url = derby_url()
    flow = FL.jmx_flow(url, "jmx.jmx_hdfs", driver=DERBY_DRIVER)
    q = FL.start_flow(family_stream(spark, base_dir, "jmx"), flow, f"{root}/checkpoint",
                      available_now=True, reject_path=f"{root}/rejects")
    q.awaitTermination()
    return read_jdbc(spark, url, "jmx.jmx_hdfs")


def audit_feed_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the audit topics into the JSON feed on ``hdfs_audit_test``; return the messages."""
    root = scratch_folder(spark, "flow-audit")
    flow = FL.audit_flow("hdfs_audit_test", topic_path=f"{root}/topic")
    q = FL.start_flow(family_stream(spark, base_dir, "audit"), flow, f"{root}/checkpoint",
                      available_now=True, reject_path=f"{root}/rejects")
    q.awaitTermination()
    return read_topic_folder(spark, f"{root}/topic")


def service_log_search_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the running topics into search documents; return the indexed documents."""
    root = scratch_folder(spark, "flow-running")
    flow = FL.running_flow("log_test/running_log", index_path=f"{root}/index")
    q = FL.start_flow(family_stream(spark, base_dir, "running"), flow, f"{root}/checkpoint",
                      available_now=True, reject_path=f"{root}/rejects")
    q.awaitTermination()
    return read_search_files(spark, f"{root}/index")


def all_flows_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the three flows together until the archive is consumed; report what each counted on the way."""
    root = scratch_folder(spark, "app")
    url = derby_url()
    flows = {
        "jmx": FL.jmx_flow(url, "jmx.jmx_hdfs", driver=DERBY_DRIVER),
        "audit": FL.audit_flow("hdfs_audit_test", topic_path=f"{root}/topic"),
        "running": FL.running_flow("log_test/running_log", index_path=f"{root}/index"),
    }
    sources = {name: family_stream(spark, base_dir, name) for name in flows}
    counts = {name: {} for name in flows}
    FL.run_flows(spark, sources, flows, f"{root}/checkpoints", available_now=True,
                 reject_root=f"{root}/rejects", counts=counts)
    rows = [(name, *map(sum, zip((0, 0, 0), *batches.values()))) for name, batches in counts.items()]
    return spark.createDataFrame(rows, "flow STRING, records_in BIGINT, rows_out BIGINT, rows_rejected BIGINT")


def publish_action_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the audit records, publishing each batch's action count; return the messages."""
    root = scratch_folder(spark, "app-audit-count")
    q = G.audit_count_batches(audit_stream(spark, base_dir), f"{root}/checkpoint",
                              f"{root}/counts", topic_path=f"{root}/topic")
    q.awaitTermination()
    return read_topic_folder(spark, f"{root}/topic")


def audit_count_app(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit analysis application; returns permitted command counts over all batches."""
    root = scratch_folder(spark, "app-audit")
    q = G.audit_count_batches(audit_stream(spark, base_dir), f"{root}/checkpoint",
                              f"{root}/counts", topic_path=f"{root}/topic")
    q.awaitTermination()
    counts = spark.read.parquet(f"{root}/counts")
    return (counts.where(F.col("kind") == F.lit("command"))
            .groupBy("cmd").agg(F.sum("n").cast("bigint").alias("n")))


def command_counts_stream_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-window permitted command counts maintained in update mode; the final values.

    An archive that takes several micro-batches must have its files in order of
    arrival: events over 12 hours older than the newest one read before are late.
    """
    root = scratch_folder(spark, "counts-update")
    q = G.command_counts_stream(audit_stream(spark, base_dir), f"{root}/out",
                                f"{root}/checkpoint", "10 seconds", "12 hours", "update")
    q.awaitTermination()
    return G.latest_counts(spark.read.parquet(f"{root}/out"))


def command_counts_stream_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final per-window permitted command counts emitted once the watermark passes."""
    root = scratch_folder(spark, "counts-append")
    q = G.command_counts_stream(audit_stream(spark, base_dir), f"{root}/out",
                                f"{root}/checkpoint", "10 seconds", "10 minutes", "append")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out").select("window_start_ms", "cmd", "n")


def latest_flush_per_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the flush samples into a table that keeps the latest one per data node; return the table."""
    root = scratch_folder(spark, "latest-flush")
    samples = read_records_stream(spark, table_path(base_dir, JMX), maxBytesPerTrigger=BATCH_BYTES)
    flush = datanode_flush(metric_records(only_metric_files(decode_envelopes(samples))))
    G.latest_flush_stream(flush, f"{root}/updates", f"{root}/checkpoint").awaitTermination()
    return G.current_rows(spark.read.parquet(f"{root}/updates"))


def stream_dedup_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the three tables as one stream without repeated copies.

    An archive that takes several micro-batches must have its files in order of
    arrival: records over 10 minutes older than the newest one read before are late.
    """
    root = scratch_folder(spark, "dedup")
    for name in (SERVICE, AUDIT, JMX):
        source = read_records_stream(spark, table_path(base_dir, name), maxBytesPerTrigger=BATCH_BYTES)
        q = G.dedup_stream(source, f"{root}/out/{name}", f"{root}/checkpoint/{name}", "10 minutes")
        q.awaitTermination()
    return spark.read.parquet(*[f"{root}/out/{name}" for name in (SERVICE, AUDIT, JMX)]).select(
        "topic", "partition", "offset", "timestamp", "key", "value")


def error_alert_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the service logs into alerts on the topic ``error_alerts``; return the alerts."""
    root = scratch_folder(spark, "alerts")
    source = read_records_stream(spark, table_path(base_dir, SERVICE), maxBytesPerTrigger=BATCH_BYTES)
    alerts = IN.error_alerts(service_logs_from_records(source, keep=["arrival_time"]))
    with IN.keyed_state(spark):
        publish_stream(IN.as_messages(alerts), "error_alerts", f"{root}/checkpoint", path=f"{root}/topic",
                       available_now=True).awaitTermination()
    return IN.from_messages(read_topic_folder(spark, f"{root}/topic"), IN.ALERT_SCHEMA)


def error_context_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream error lines beside their host's JVM samples to the topic ``error_context``; return the pairs."""
    root = scratch_folder(spark, "error-context")
    lines, samples = (read_records_stream(spark, table_path(base_dir, name), maxBytesPerTrigger=BATCH_BYTES)
                      for name in (SERVICE, JMX))
    pairs = IN.error_context(service_logs_from_records(lines, "UTC"),
                             jvm_gc_metrics(metric_records(decode_envelopes(samples))))
    publish_stream(IN.as_messages(pairs), "error_context", f"{root}/checkpoint", path=f"{root}/topic",
                   available_now=True).awaitTermination()
    return IN.from_messages(read_topic_folder(spark, f"{root}/topic"), IN.CONTEXT_SCHEMA)
