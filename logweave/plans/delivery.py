"""Delivery queries: write results to their sinks and read back what arrived.

Each takes ``(spark, base_dir)``, writes into a fresh folder (or in-memory
database) under the session's checkpoint root, and returns what the sink
holds afterwards.  Kafka and Elasticsearch connectors are not assumed: topics
are Parquet folders and the index is a folder of JSON documents keyed by id.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import audit as A
from logweave.operators import service as S
from logweave.operators.validation import check_audit, check_jmx, check_running, _lineage
from logweave.plans.tables import AUDIT, JMX, SERVICE, audit_events_of, flush_rows_of, records, service_logs_of
from logweave.session import scratch_folder
from logweave.sinks import writers as W
from logweave.sinks.day_tables import DAY_MS, arrival_days, load_arrival_day
from logweave.sources.records import BATCH_BYTES, read_records_stream, table_path
from logweave.operators.metrics import FLUSH_COLUMNS
from logweave.operators.service import SERVICE_COLUMNS
from logweave.operators.audit import AUDIT_COLUMNS

DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def derby_url(name: str | None = None) -> str:
    """URL of a fresh in-memory Derby database, visible to this JVM only."""
    return f"jdbc:derby:memory:{name or 'logweave_' + uuid.uuid4().hex[:12]};create=true"


def read_jdbc(spark: SparkSession, url: str, table: str, driver: str | None = DERBY_DRIVER) -> DataFrame:
    """A table of a JDBC database as a DataFrame."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if driver:
        reader = reader.option("driver", driver)
    return reader.load()


def write_flush_jdbc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the flush rows to ``jmx.jmx_hdfs`` in an in-memory database; return the table."""
    url = derby_url()
    rows = W.flush_table_rows(flush_rows_of(spark, base_dir).select(*FLUSH_COLUMNS))
    W.write_jdbc(rows, url, "jmx.jmx_hdfs", column_types=W.FLUSH_TABLE_TYPES, driver=DERBY_DRIVER)
    return read_jdbc(spark, url, "jmx.jmx_hdfs")


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """Messages of a topic folder (batch sub-folders included)."""
    return spark.read.parquet(path).select("topic", "key", "value")


def write_audit_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the audit feed to ``hdfs_audit_test``; return the topic's messages."""
    path = scratch_folder(spark, "topic-hdfs_audit_test")
    W.write_topic(A.audit_feed(audit_events_of(spark, base_dir)), "hdfs_audit_test", path=path)
    return read_topic_folder(spark, path)


def write_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index the search documents; return the index content, one per id."""
    path = scratch_folder(spark, "index-running_log")
    docs = S.search_documents(service_logs_of(spark, base_dir))
    W.write_search_files(docs, path)
    return W.read_search_files(spark, path)


def search_bulk_ndjson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write bulk-load NDJSON for the search documents; return its lines."""
    path = scratch_folder(spark, "bulk-log_test")
    W.write_search_bulk(S.search_documents(service_logs_of(spark, base_dir)), path, "log_test")
    return spark.read.text(path).select(F.col("value").alias("line"))


def audit_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the audit events as view ``info`` with a preview; return the view."""
    return W.audit_view(audit_events_of(spark, base_dir), "info")


def archive_backfill(spark: SparkSession, base_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Replay the archive into four folders; return their row counts.

    Each record table is read as a stream until consumed, in micro-batches of
    about ``batch_bytes``.  A batch is parsed once: it is persisted while its
    accepted rows and its rejects are written, each to a sub-folder of its own
    that a retry replaces.
    """
    root = scratch_folder(spark, "backfill")
    tables = {
        "service_logs": (SERVICE, check_running, lambda ok: ok.select(*SERVICE_COLUMNS)),
        "audit_events": (AUDIT, check_audit, lambda ok: ok.select(*AUDIT_COLUMNS)),
        "datanode_flush": (JMX, check_jmx, lambda ok: ok.where(F.col("is_datanode")).select(*FLUSH_COLUMNS)),
    }
    for name, (table, check, shape) in tables.items():
        def write(batch: DataFrame, batch_id: int, name=name, check=check, shape=shape) -> None:
            checked = check(batch).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                accepted = shape(checked.where(F.col("error").isNull()))
                accepted.write.mode("overwrite").parquet(W.batch_folder(f"{root}/{name}", batch_id))
                rejects = _lineage(checked).where(F.col("error").isNotNull()).select(
                    "topic", "partition", "offset", "value", "error")
                rejects.write.mode("overwrite").parquet(W.batch_folder(f"{root}/rejects/source={name}", batch_id))
            finally:
                checked.unpersist()

        source = read_records_stream(spark, table_path(base_dir, table), maxBytesPerTrigger=batch_bytes)
        (source.writeStream.option("checkpointLocation", f"{root}/checkpoints/{name}")
         .foreachBatch(write).trigger(availableNow=True).start().awaitTermination())
    counts = [spark.read.parquet(f"{root}/{name}").select(F.lit(name).alias("dataset"))
              for name in (*tables, "rejects")]
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return union.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows"))


def daily_archive_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the archive into tables kept by event day, one arrival day after another; return their rows per day."""
    root = scratch_folder(spark, "day-tables")
    tables = [records(spark, base_dir, name) for name in (SERVICE, AUDIT, JMX)]
    for day in arrival_days(*tables):
        load_arrival_day(*tables, root, day)
    stored = [spark.read.parquet(f"{root}/{name}").select(F.lit(name).alias("dataset"), "event_day")
              for name in ("service_logs", "audit_events", "datanode_flush")]
    return (stored[0].union(stored[1]).union(stored[2]).groupBy("dataset", "event_day")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("dataset", (F.unix_date("event_day").cast("bigint") * DAY_MS).alias("day_start_ms"), "rows"))
