"""Metrics-sink records: record table, long sample table and wide typed tables.

A metric line is ``<epoch ms> <record name>: k=v, k=v, ...``.  The record
table keeps the pair text; ``metric_samples`` expands it to one row per pair;
``datanode_flush`` and friends pick named metrics into typed columns without
a pivot, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.metricpairs import (
    BAD_METRIC_VALUE,
    double_text,
    last_pair_text,
    long_text,
    metric_head_fields,
    pair_array,
    pair_name,
    pair_text,
)
from logweave.operators.barrier import carried, materialize
from logweave.operators.envelopes import check_envelopes

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "record_name", "data", "host", "path"]
SAMPLE_COLUMNS = ["topic", "partition", "offset", "timestamp", "record_name", "pos", "name",
                  "text", "number"]
FLUSH_COLUMNS = ["topic", "partition", "offset", "timestamp", "hostname",
                 "flush_nanos_num_ops", "flush_nanos_avg_time"]

# Typed metrics of the data-node flush table: (pair name, column, kind, default).
FLUSH_FIELDS = (
    ("FlushNanosNumOps", "flush_nanos_num_ops", "long", 0),
    ("FlushNanosAvgTime", "flush_nanos_avg_time", "double", 0.0),
)
# Further data-node metrics of the wide table, read the same way.
WIDE_FIELDS = FLUSH_FIELDS + (
    ("BytesWritten", "bytes_written", "long", 0),
    ("BytesRead", "bytes_read", "long", 0),
    ("BlocksWritten", "blocks_written", "long", 0),
    ("BlocksRead", "blocks_read", "long", 0),
    ("HeartbeatsNumOps", "heartbeats_num_ops", "long", 0),
    ("HeartbeatsAvgTime", "heartbeats_avg_time", "double", 0.0),
)
# JVM garbage-collection and heap metrics.
GC_FIELDS = (
    ("GcCount", "gc_count", "long", None),
    ("GcTimeMillis", "gc_time_millis", "long", None),
    ("MemHeapUsedM", "mem_heap_used_m", "double", None),
)


def check_metric_lines(envelopes: DataFrame, carry: Iterable[str] | None = None,
                       last_check: bool = True) -> DataFrame:
    """Envelopes with ``timestamp``, ``record_name``, ``data`` and a first-error-wins ``error``.

    With ``last_check`` a carried ``value`` is kept on rejected rows only;
    pass False when a later check may still reject the row.
    """
    has_error = "error" in envelopes.columns
    base = envelopes.withColumnRenamed("error", "__prior") if has_error else envelopes
    head = metric_head_fields(F.col("message"))
    prior = F.col("__prior") if has_error else F.lit(None).cast("string")
    error = F.coalesce(prior, head["error"])
    cols = [c for c in (envelopes.columns if carry is None else carry) if c != "error"]
    kept = carried(cols, F.col("error")) if last_check else [F.col(c) for c in cols]
    parsed = materialize(base.select(
        *dict.fromkeys([*cols, "message"]), head["timestamp"].alias("timestamp"), head["record_name"].alias("record_name"),
        error.alias("error")), ["timestamp", "record_name", "error"])
    return parsed.select(*kept, "timestamp", "record_name", head["data"].alias("data"), "error")


def metric_records(envelopes: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Metric record table: sample time, record name and the pair text.

    The message is cut at its first colon; the head must be epoch digits and
    a record name.  Other messages have no row (``bad_metric_header``).
    """
    keep = [c for c in keep if c not in RECORD_COLUMNS]
    checked = check_metric_lines(envelopes, carry=["topic", "partition", "offset", "host", "path", *keep])
    return checked.where(F.col("error").isNull()).select(*RECORD_COLUMNS, *keep)


def metric_records_from_records(records: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """``metric_records`` straight from bus records."""
    envelopes = check_envelopes(records).where(F.col("error").isNull()).drop("error")
    return metric_records(envelopes, keep)


def only_datanode_records(metrics: DataFrame, name: str = "dfs.datanode") -> DataFrame:
    """Metric records whose record name equals ``name`` exactly."""
    return metrics.where(F.col("record_name") == F.lit(name))


def metric_samples(metrics: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per non-empty ``name=value`` pair of each metric record.

    ``pos`` is the pair's 0-based index among all comma-separated elements
    (after spaces are removed); ``text`` is the value text (NULL without
    ``=``); ``number`` is the text read as a double when it is a number.
    """
    keep = list(keep)
    exploded = metrics.select(
        "topic", "partition", "offset", "timestamp", "record_name", *keep,
        F.posexplode(pair_array(F.col("data"))).alias("pos", "__pair"),
    ).where(F.col("__pair") != F.lit(""))
    text = pair_text(F.col("__pair"))
    return exploded.select(
        "topic", "partition", "offset", "timestamp", "record_name",
        F.col("pos").cast("int").alias("pos"),
        pair_name(F.col("__pair")).alias("name"),
        text.alias("text"),
        double_text(text).alias("number"),
        *keep,
    )


def _typed(text: Column, kind: str) -> Column:
    return long_text(text) if kind == "long" else double_text(text)


def typed_metrics(metrics: DataFrame, fields: Sequence[tuple], carry: Iterable[str],
                  strict: bool = True, applies: Column | None = None) -> DataFrame:
    """Pick named metrics of each record into typed columns.

    For every ``(pair name, column, kind, default)`` the last pair of that
    exact name is read as ``long`` or ``double``; a missing pair gives the
    default.  With ``strict`` a present pair whose text is not a number of
    that kind sets ``error`` to ``bad_metric_value``; otherwise it gives
    NULL.  ``hostname`` is the last ``Hostname`` pair's text ('' if none).
    ``has_<column>`` tells whether the pair was present.  An ``error``
    column in ``carry`` is kept and wins; ``applies`` limits the value check
    to the rows where it is true.
    """
    carry = list(carry)
    pairs = F.col("__pairs")
    flag = [] if applies is None else [applies.alias("__applies")]
    staged = metrics.select(*carry, *flag, pair_array(F.col("data")).alias("__pairs"))
    out = []
    bad = []
    host = last_pair_text(pairs, "Hostname")
    out.append(F.coalesce(host["text"], F.lit("")).alias("hostname"))
    for pair, column, kind, default in fields:
        found = last_pair_text(pairs, pair)
        value = _typed(found["text"], kind)
        if default is not None:
            value = F.when(found["present"], value).otherwise(F.lit(default))
        out.append(value.alias(column))
        out.append(found["present"].alias(f"has_{column}"))
        bad.append(found["present"] & _typed(found["text"], kind).isNull())
    any_bad = bad[0]
    for b in bad[1:]:
        any_bad = any_bad | b
    if applies is not None:
        any_bad = F.col("__applies") & any_bad
    error = F.when(any_bad, F.lit(BAD_METRIC_VALUE)) if strict else F.lit(None).cast("string")
    if "error" in carry:
        error = F.coalesce(F.col("error"), error)
    kept = [c for c in carry if c != "error"]
    typed = staged.select(*kept, *out, error.alias("error"))
    return materialize(typed, [c for c in typed.columns if c not in kept]).select(
        *carried(kept, F.col("error")), *typed.columns[len(kept):])


def datanode_flush_checked(metrics: DataFrame, fields: Sequence[tuple] = FLUSH_FIELDS,
                           carry: Iterable[str] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """``dfs.datanode`` records with typed metrics, presence flags and ``error``."""
    return typed_metrics(only_datanode_records(metrics), fields, list(carry))


def datanode_flush(metrics: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Data-node flush table from the metric records of data-node metrics files.

    Per ``dfs.datanode`` record: ``hostname`` from the payload,
    ``flush_nanos_num_ops`` (BIGINT, default 0) and ``flush_nanos_avg_time``
    (DOUBLE, default 0.0), each from the last pair of that name.  A present
    but malformed value rejects the record (no row).  Filter the envelopes
    with ``only_metric_files`` first.
    """
    keep = [c for c in keep if c not in FLUSH_COLUMNS]
    checked = datanode_flush_checked(metrics, FLUSH_FIELDS,
                                     ["topic", "partition", "offset", "timestamp", *keep])
    return checked.where(F.col("error").isNull()).select(*FLUSH_COLUMNS, *keep)


def datanode_metrics_wide(metrics: DataFrame) -> DataFrame:
    """Wide data-node table: the flush fields plus bytes, blocks and heartbeat metrics."""
    checked = datanode_flush_checked(metrics, WIDE_FIELDS)
    return checked.where(F.col("error").isNull()).select(
        "topic", "partition", "offset", "timestamp", "hostname",
        *[column for _, column, _, _ in WIDE_FIELDS])


def jvm_gc_metrics(metrics: DataFrame) -> DataFrame:
    """Typed garbage-collection and heap metrics from ``jvm.JvmMetrics`` records.

    Missing or malformed values give NULL; every record keeps its row.
    """
    jvm = metrics.where(F.col("record_name") == F.lit("jvm.JvmMetrics"))
    typed = typed_metrics(jvm, GC_FIELDS,
                          ["topic", "partition", "offset", "host", "path", "timestamp"], strict=False)
    return typed.select("topic", "partition", "offset", "host", "path", "timestamp",
                        *[column for _, column, _, _ in GC_FIELDS])
