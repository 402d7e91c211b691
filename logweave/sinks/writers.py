"""Sinks for batch DataFrames and for each micro-batch of a stream.

Every writer takes a DataFrame and writes it with a built-in Spark data
source, so a stream uses the same code through ``foreachBatch``:

* ``write_jdbc``: append rows to a relational table (no key, no upsert).
* ``write_topic``: publish a ``value`` column to a Kafka topic with a NULL
  key, or, given ``path``, append the messages to a Parquet folder that
  stands for the topic (for replays and offline runs).
* ``write_search``: index documents into Elasticsearch with ids derived from
  the record identity, so retries overwrite; ``write_search_bulk`` writes
  the same documents as bulk-load NDJSON text instead.
* ``audit_view``: register a temporary SQL view and print a preview.

The Kafka and Elasticsearch connectors are separate jars; these writers only
set their documented options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.audit import action_count
from logweave.operators.service import DOCUMENT_FIELDS, document_id

# Column names and declared SQL types of the relational flush table.
FLUSH_TABLE_TYPES = {
    "timestamp": "BIGINT",
    "hostname": "STRING",
    "flushNanosNumOps": "BIGINT",
    "flushNanosAvgTime": "DOUBLE",
}


def sql_double(col):
    """A double a relational DOUBLE column can hold: NaN and infinities become NULL.

    Databases such as MySQL and Derby reject NaN and infinite values, which
    would fail the whole batch.
    """
    finite = ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
    return F.when(finite, col)


def flush_table_rows(flush: DataFrame) -> DataFrame:
    """Flush rows under the relational table's column names (NaN mean time as NULL)."""
    return flush.select(
        F.col("timestamp"),
        F.col("hostname"),
        F.col("flush_nanos_num_ops").alias("flushNanosNumOps"),
        sql_double(F.col("flush_nanos_avg_time")).alias("flushNanosAvgTime"),
    )


def write_jdbc(df: DataFrame, url: str, table: str = "jmx.jmx_hdfs", user: str | None = None,
               password: str | None = None, column_types: dict[str, str] | None = None,
               **options) -> None:
    """Append ``df`` to ``table`` over JDBC, creating it with declared column types if absent.

    Rows are only ever added.  In a stream each batch is appended once; a
    batch retried after a failure may be appended again (at-least-once).
    """
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    if user is not None:
        writer = writer.option("user", user)
    if password is not None:
        writer = writer.option("password", password)
    if column_types:
        declared = ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items()
                             if name in df.columns and not sql_type.startswith(("BIGINT", "DOUBLE")))
        if declared:
            writer = writer.option("createTableColumnTypes", declared)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()


def batch_folder(path: str, batch_id: int) -> str:
    """Sub-folder of a folder sink holding one micro-batch's output."""
    return f"{path.rstrip('/')}/batch_id={int(batch_id)}"


def write_topic(feed: DataFrame, topic: str = "hdfs_audit_test", bootstrap_servers: str | None = None,
                path: str | None = None, batch_id: int | None = None, **options) -> None:
    """Publish ``feed.value`` to ``topic`` with a NULL key.

    With ``bootstrap_servers`` the Kafka sink delivers the messages; a failed
    delivery fails the write (and, in a stream, the batch).  With ``path``
    the messages are written as ``topic, key, value`` rows to a Parquet
    folder standing for the topic: appended, or, given the micro-batch's
    ``batch_id``, written to that batch's own sub-folder so that a retried
    batch replaces its output instead of repeating it.  ``options`` pass
    through (security settings, producer options).
    """
    messages = feed.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"),
                           F.col("value").cast("string").alias("value"))
    if bootstrap_servers:
        writer = (messages.write.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("topic", topic))
        for key, value in options.items():
            writer = writer.option(key, value)
        writer.save()
        return
    if path is None:
        raise ValueError("write_topic needs bootstrap_servers or a path")
    if batch_id is None:
        messages.write.mode("append").parquet(path)
    else:
        messages.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def publish_stream(feed: DataFrame, topic: str, checkpoint: str, bootstrap_servers: str | None = None,
                   path: str | None = None, trigger: str = "10 seconds", available_now: bool = False,
                   **options):
    """Publish a streaming ``value`` column to ``topic`` with a NULL key; returns the query.

    With ``bootstrap_servers`` Spark's Kafka sink writes the messages and a
    delivery failure fails the micro-batch; otherwise each micro-batch is
    appended to the topic folder ``path``.  The checkpoint makes a restart
    resume after the last committed batch.
    """
    messages = feed.select(F.lit(None).cast("string").alias("key"),
                           F.col("value").cast("string").alias("value"))
    if bootstrap_servers:
        writer = (messages.writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
        for key, value in options.items():
            writer = writer.option(key, value)
    else:
        if path is None:
            raise ValueError("publish_stream needs bootstrap_servers or a path")
        writer = messages.writeStream.foreachBatch(
            lambda batch, batch_id: write_topic(batch, topic, path=path, batch_id=batch_id))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def search_index_documents(documents: DataFrame) -> DataFrame:
    """Documents keyed by ``doc_id``, one per record identity.

    Repeated records collapse into one document, as an index keyed by id
    would hold them.  ``doc_id`` is ``topic/partition/offset``.
    """
    return (documents.select(document_id().alias("doc_id"), *DOCUMENT_FIELDS)
            .dropDuplicates(["doc_id"]))


def write_search(documents: DataFrame, index: str = "log_test/running_log", nodes: str = "localhost",
                 port: str | int = 9200, **options) -> None:
    """Index documents into Elasticsearch, id from the record identity.

    ``es.mapping.id`` makes a retried batch overwrite its documents.  The
    index is created on first write (``es.index.auto.create``).  Needs the
    Elasticsearch Spark connector on the class path.
    """
    docs = documents.select(document_id().alias("doc_id"), *DOCUMENT_FIELDS)
    writer = (docs.write.format("org.elasticsearch.spark.sql").mode("append")
              .option("es.nodes", nodes).option("es.port", str(port))
              .option("es.mapping.id", "doc_id")
              .option("es.mapping.exclude", "doc_id")
              .option("es.index.auto.create", "true"))
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(index)


SEARCH_DOCUMENT_DDL = (
    "doc_id STRING, host STRING, path STRING, time STRING, start_time BIGINT, level STRING, "
    "thread_name STRING, class_name STRING, line_number STRING, information STRING, "
    "extra_information STRING"
)


def write_search_files(documents: DataFrame, path: str) -> None:
    """Append documents with their ``doc_id`` as JSON lines to ``path``.

    The offline stand-in for an index: a document rewritten after a retry
    carries the same id and the same fields, so reading the folder keyed by
    id (``read_search_files``) gives each document once.
    """
    (documents.select(document_id().alias("doc_id"), *DOCUMENT_FIELDS)
     .write.mode("append").json(path))


def read_search_files(spark, path: str) -> DataFrame:
    """Documents of a folder written by ``write_search_files``, one per ``doc_id``."""
    return spark.read.schema(SEARCH_DOCUMENT_DDL).json(path).dropDuplicates(["doc_id"])


def bulk_ndjson_lines(documents: DataFrame, index: str = "log_test") -> DataFrame:
    """Bulk-load text: per record identity an action line, then its source line.

    The two lines of a document are kept together as one text value joined
    by a newline, so they stay adjacent in any split of the output.  JSON
    escaping of values keeps every control character inside its line.
    """
    docs = search_index_documents(documents)
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col("doc_id").alias("_id")).alias("index")))
    source = F.to_json(F.struct(*[F.col(c) for c in DOCUMENT_FIELDS]), {"ignoreNullFields": "false"})
    return docs.select(F.concat(action, F.lit("\n"), source).alias("value"))


def write_search_bulk(documents: DataFrame, path: str, index: str = "log_test") -> None:
    """Write bulk-load NDJSON text files (action and source line per document) to ``path``."""
    bulk_ndjson_lines(documents, index).write.mode("overwrite").text(path)


def audit_view(audit: DataFrame, name: str = "info", preview_rows: int = 20) -> DataFrame:
    """Register the events as temporary view ``name`` under the eight feed field names.

    The view is replaced on every call (one per batch), and an unordered
    preview of ``preview_rows`` rows is printed.  Returns the view's rows.
    """
    view = audit.select("time", "allowed", "ugi", "ip", "cmd", "dst", "perm", "proto")
    view.createOrReplaceTempView(name)
    view.show(preview_rows, truncate=False)
    return view.sparkSession.table(name)


def publish_action_count(audit: DataFrame, topic: str = "action_count",
                         bootstrap_servers: str | None = None, path: str | None = None,
                         batch_id: int | None = None, **options) -> None:
    """Publish the number of audit events of this batch as a decimal string message."""
    count = action_count(audit).select(F.col("actions").cast("string").alias("value"))
    write_topic(count, topic, bootstrap_servers, path, batch_id, **options)
