"""Envelope decoding, topic and path filters, and routing by log family."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.envelope import envelope_fields, parse_document

ENVELOPE_COLUMNS = ["topic", "partition", "offset", "arrival_time", "message", "host", "path"]


def check_envelopes(records: DataFrame) -> DataFrame:
    """Records with their decoded envelope and an ``error`` column.

    Keeps every input row and column and adds ``arrival_time`` (the record
    timestamp), ``message``, ``host``, ``path`` and ``error`` (``bad_json``,
    ``bad_envelope`` or NULL).  The value is parsed once per row: the parsed
    document goes through a generator so that filters pushed down later do
    not copy the parse into every predicate.
    """
    parsed = records.select(
        "*", F.inline(F.array(F.struct(parse_document(F.col("value")).alias("__doc"))))
    )
    fields = envelope_fields(F.col("__doc"), F.col("value"))
    return parsed.select(
        *[F.col(c) for c in records.columns],
        F.col("timestamp").alias("arrival_time"),
        *[fields[name].alias(name) for name in ("message", "host", "path", "error")],
    )


def decode_envelopes(records: DataFrame) -> DataFrame:
    """Envelope table: one row per record that is an envelope, repeats included.

    Columns ``topic, partition, offset, arrival_time, message, host, path``;
    the three strings are exactly as decoded (escapes resolved, no trimming).
    Records that are not envelopes are dropped; ``validate_records`` reports
    them.
    """
    return check_envelopes(records).where(F.col("error").isNull()).select(*ENVELOPE_COLUMNS)


def only_log_topics(envelopes: DataFrame, marker: str = "_log") -> DataFrame:
    """Envelopes whose topic contains ``marker`` (case-sensitive substring)."""
    return envelopes.where(F.col("topic").contains(marker))


def audit_file_test(path_col, name: str = "hdfs-audit.log"):
    """True when the last path segment, after trailing slashes, equals ``name``."""
    trimmed = F.regexp_replace(path_col, "/+$", "")
    return F.substring_index(trimmed, "/", -1) == F.lit(name)


def only_audit_file(envelopes: DataFrame, name: str = "hdfs-audit.log") -> DataFrame:
    """Envelopes from the live audit file ``name``; rotated and other files are dropped."""
    return envelopes.where(audit_file_test(F.col("path"), name))


def only_metric_files(envelopes: DataFrame, marker: str = "hadoop-metrics-datanode") -> DataFrame:
    """Envelopes whose path contains ``marker`` anywhere (case-sensitive)."""
    return envelopes.where(F.col("path").contains(marker))


def route_families(envelopes: DataFrame, routes: DataFrame | Mapping[str, Iterable[str]],
                   family: str | None = None) -> DataFrame:
    """Label envelopes with their log family; unlisted topics have no row.

    ``routes`` is the topic configuration, either a ``topic, family`` table
    or a mapping from family to topic names.  With ``family`` only that
    family's rows are returned.
    """
    if not isinstance(routes, DataFrame):
        routes = envelopes.sparkSession.createDataFrame(route_pairs(routes), "topic string, family string")
    if family is not None:
        routes = routes.where(F.col("family") == F.lit(family))
    known = routes.where(F.col("family").isNotNull()).select("topic", "family")
    return envelopes.join(known, "topic").select(*envelopes.columns, "family")


def route_pairs(routes: DataFrame | Mapping[str, Iterable[str]]) -> list[tuple[str, str]]:
    """``(topic, family)`` pairs from a routes table or a family-to-topics mapping."""
    if isinstance(routes, DataFrame):
        return [(r["topic"], r["family"]) for r in routes.select("topic", "family").collect()]
    return [(topic, fam) for fam, topics in routes.items() for topic in topics]


def topics_of(routes: DataFrame | Mapping[str, Iterable[str]], family: str) -> list[str]:
    """Topic names of ``family`` in the configuration."""
    return sorted({t for t, f in route_pairs(routes) if f == family})
