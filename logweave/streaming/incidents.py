"""Live views of trouble in the service logs.

* ``error_alerts``: an alert when a class starts failing on a host, and silence
  while it goes on.  The latest alert of every class and host is kept in the
  stream's own state, so a restart on the same checkpoint goes on where it was.
* ``error_context``: every error line beside its host's memory and
  garbage-collection samples from shortly before and after it, as a join of two
  streams.

Both give rows that ``as_messages`` turns into JSON for a topic.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from logweave.functions.timecols import duration_ms
from logweave.operators.records import IDENTITY
from logweave.operators.service_analysis import ERROR_LEVELS

ALERT_SCHEMA = ("topic string, partition int, offset long, host string, class_name string, level string, "
                "information string, arrival_time timestamp")
CONTEXT_SCHEMA = ("topic string, partition int, offset long, host string, event_time timestamp, class_name string, "
                  "information string, sample_topic string, sample_partition int, sample_offset long, "
                  "sample_age_ms long, gc_count long, gc_time_millis long, mem_heap_used_m double")

# Messages keep times to the microsecond.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which ``error_alerts`` needs."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def as_messages(rows: DataFrame) -> DataFrame:
    """``value``: one JSON object per row."""
    return rows.select(F.to_json(F.struct(*rows.columns), JSON_TIMES).alias("value"))


def from_messages(messages: DataFrame, schema: str) -> DataFrame:
    """The rows that ``as_messages`` wrote."""
    return messages.select(F.from_json("value", schema, JSON_TIMES).alias("row")).select("row.*")


class FirstOfTrouble(StatefulProcessor):
    """Lets through the first line of a class and host, then one per silence of ``quiet`` microseconds."""

    def __init__(self, quiet: int):
        self.quiet = quiet

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", "arrived long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        state = self.latest.get()
        latest = None if state is None else state[0]
        for row in sorted(rows, key=lambda r: (r.arrived, r.topic, r.partition, r.offset)):
            if latest is None or row.arrived >= latest + self.quiet:
                latest = row.arrived
                yield row
        if latest is not None:
            self.latest.update((latest,))

    def close(self) -> None:
        pass


def error_alerts(logs: DataFrame, quiet: str = "30 minutes") -> DataFrame:
    """Alerts from a stream of ``service_logs`` rows that carry their ``arrival_time``.

    Per host and class the first ERROR or FATAL line raises an alert, and a
    later one only if it arrived at least ``quiet`` (more than nothing) after
    the line of the latest alert.  Lines in between do not prolong the silence.
    A copy of a line arrives at the same time as the line, so it raises nothing.

    Records must come roughly in order of arrival, as a bus delivers them: each
    micro-batch is put in order, and a line older than the latest alert is
    silent.  One task orders a micro-batch's errors of one class and host, so
    the size of a micro-batch bounds its memory.
    """
    pause = duration_ms(quiet) * 1000
    if pause <= 0:
        raise ValueError("quiet must be longer than nothing")
    errors = logs.where(F.col("level").isin(list(ERROR_LEVELS))).select(
        *IDENTITY, "host", "class_name", "level", "information", F.unix_micros("arrival_time").alias("arrived"))
    raised = errors.groupBy("host", "class_name").transformWithState(
        FirstOfTrouble(pause), errors.schema, outputMode="Append", timeMode="None")
    return raised.select(*IDENTITY, "host", "class_name", "level", "information",
                         F.timestamp_micros("arrived").alias("arrival_time"))


def error_context(logs: DataFrame, jvm: DataFrame, within: str = "10 minutes", delay: str = "7 hours") -> DataFrame:
    """Error lines with every JVM sample of their host at most ``within`` earlier or later.

    ``logs`` (read with the clock of the samples, UTC) and ``jvm`` may both be
    streams.  Copies of a record count once.  A pair comes out as soon as both
    records have been read; state is kept for ``delay``, so a record that is
    older than the newest one by more than that may be left out.

    Lines and samples meet by host and slot of time, so that the samples of a
    busy host are not searched one by one for each of its errors.
    """
    span = duration_ms(within)
    lines = (logs.where(F.col("level").isin(list(ERROR_LEVELS)))
             .select(*IDENTITY, "host", "event_time", "class_name", "information")
             .withWatermark("event_time", delay))
    samples = jvm.select(*[F.col(c).alias(f"sample_{c}") for c in (*IDENTITY, "host", "timestamp")],
                         "gc_count", "gc_time_millis", "mem_heap_used_m",
                         F.timestamp_millis("timestamp").alias("sample_time")).withWatermark("sample_time", delay)
    if logs.isStreaming:
        lines = lines.dropDuplicatesWithinWatermark(IDENTITY)
        samples = samples.dropDuplicatesWithinWatermark([f"sample_{c}" for c in IDENTITY])
    else:
        lines = lines.dropDuplicates(IDENTITY)
        samples = samples.dropDuplicates([f"sample_{c}" for c in IDENTITY])
    slot = lambda ms: F.floor(ms / F.lit(span))
    lines = lines.select("*", slot(F.unix_millis("event_time")).alias("slot"))
    samples = samples.select("*", F.explode(F.sequence(
        slot(F.col("sample_timestamp") - span), slot(F.col("sample_timestamp") + span))).alias("sample_slot"))
    reach = F.expr(f"INTERVAL {span} MILLISECONDS")
    near = (F.col("sample_time") >= F.col("event_time") - reach) & (F.col("sample_time") <= F.col("event_time") + reach)
    return lines.join(samples, (F.col("host") == F.col("sample_host")) & (F.col("slot") == F.col("sample_slot")) & near
                      ).select(*IDENTITY, "host", "event_time", "class_name", "information", "sample_topic",
                               "sample_partition", "sample_offset",
                               (F.unix_millis("event_time") - F.col("sample_timestamp")).alias("sample_age_ms"),
                               "gc_count", "gc_time_millis", "mem_heap_used_m")
