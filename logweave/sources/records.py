"""Bus records as DataFrames.

Every record table has the layout a bus consumer receives: ``topic,
partition, offset, timestamp, key, value``.  ``topic, partition, offset``
identify a record.  The schema is fixed; nothing is inferred from the data.

Archived records are Parquet; live ones come from Kafka through Spark's
Kafka source, which yields the same columns once key and value are cast to
strings.  Filters on ``topic`` given to ``read_topics`` reach the Parquet
scan as pushed filters, and prune partitions when an archive is laid out by
topic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORD_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
])

ROUTE_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("family", StringType()),
])

# The three record tables of a deployment and the topic configuration table.
RECORD_TABLES = ("service_log_records", "audit_log_records", "jmx_records")
ROUTES_TABLE = "topic_routes"

# How much of an archive a stream takes at a time, so that a micro-batch fits on the executors.
BATCH_BYTES = 100 << 30

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in an archive folder: ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A path usable as a file stream source: a folder as is, a single file as a pattern."""
    stripped = path.rstrip("/")
    head, _, last = stripped.rpartition("/")
    if last.endswith(".parquet") and not any(ch in last for ch in "{}[]*?"):
        return f"{head}/{{{last}}}"
    return stripped


def read_records(spark: SparkSession, path: str, topics: Iterable[str] | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Read an archived record table (batch), optionally keeping only ``topics``.

    ``partitions`` deals the records out anew, for an archive in few large row groups.
    """
    df = spark.read.schema(RECORD_SCHEMA).parquet(path)
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df.repartition(partitions) if partitions else df


def read_records_stream(spark: SparkSession, path: str, topics: Iterable[str] | None = None,
                        **options) -> DataFrame:
    """Read archived records as a stream from the start, optionally keeping only ``topics``.

    ``options`` go to the file source: ``maxFilesPerTrigger`` or ``maxBytesPerTrigger`` bound a micro-batch.
    """
    df = spark.readStream.schema(RECORD_SCHEMA).options(**options).parquet(stream_path(path))
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def read_routes(spark: SparkSession, path: str) -> DataFrame:
    """Read the topic configuration table (``topic, family``)."""
    return spark.read.schema(ROUTE_SCHEMA).parquet(path)


def subscribe(spark: SparkSession, topics: Iterable[str], bootstrap_servers: str,
              starting_offsets: str = "latest", group_id_prefix: str | None = None,
              stream: bool = True, **options) -> DataFrame:
    """Subscribe to ``topics`` on a Kafka cluster with string key and value.

    ``options`` pass through to the Kafka source (for example
    ``kafka.security.protocol="SASL_PLAINTEXT"``, ``kafka.sasl.kerberos.service.name``,
    ``maxOffsetsPerTrigger`` or ``minPartitions``).  Requires the Spark Kafka
    connector on the class path.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_topics(spark: SparkSession, topics: Iterable[str], path: str | None = None,
                stream: bool | None = None, bootstrap_servers: str | None = None,
                starting_offsets: str | None = None, **options) -> DataFrame:
    """Records of ``topics`` as a subscription delivers them.

    With ``bootstrap_servers`` this reads Kafka: a live stream from ``latest``
    by default, or with ``stream=False`` a batch from ``earliest``.  Otherwise
    it reads the archive at ``path``: a batch, or with ``stream=True`` a
    stream from the start.  Topic names match exactly.  Columns are the record
    layout, key and value as strings.
    """
    topics = list(topics)
    if bootstrap_servers:
        live = stream is not False
        return subscribe(spark, topics, bootstrap_servers, starting_offsets or ("latest" if live else "earliest"),
                         stream=live, **options)
    if path is None:
        raise ValueError("read_topics needs an archive path or bootstrap_servers")
    if stream:
        return read_records_stream(spark, path, topics, **options)
    return read_records(spark, path, topics)
