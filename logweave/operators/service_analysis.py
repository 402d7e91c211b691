"""Analyses of service logs: volumes, error rates, exceptions and bursts.

Inputs are ``service_logs`` rows (``host_log_volume`` takes envelopes).  All
counts aggregate partially before the shuffle; top-k reports keep k rows
per group on the map side as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.timecols import duration_ms
from logweave.operators.audit_analysis import top_k
from logweave.operators.sequence import with_latest

ERROR_LEVELS = ("ERROR", "FATAL")


def _count():
    return F.count(F.lit(1))


def _is_error():
    return F.col("level").isin(list(ERROR_LEVELS))


def service_log_level_counts(logs: DataFrame) -> DataFrame:
    """Lines per topic, host, level and logged hour (``yyyy-MM-dd HH`` as logged)."""
    return (logs.groupBy("topic", "host", "level", F.substring("date", 1, 13).alias("log_hour"))
            .agg(_count().alias("lines")))


def error_rate_by_host(logs: DataFrame) -> DataFrame:
    """Per host and logged day: lines, ERROR/FATAL lines and their share."""
    return (logs.groupBy("host", F.substring("date", 1, 10).alias("log_day"))
            .agg(_count().alias("lines"), F.count_if(_is_error()).alias("error_lines"))
            .select("host", "log_day", "lines", "error_lines",
                    (F.col("error_lines") / F.col("lines")).alias("error_share")))


def exception_signature(extra):
    """The exception heading a trace: first non-blank line, cut at its first ':', trimmed."""
    # Skip blank lines and leading blanks (one character class), keep the line.
    line = F.regexp_extract(extra, r"^[ \t\r\n]*([^\n]*)", 1)
    head = F.substring_index(line, ":", 1)
    return F.regexp_replace(head, r"^[ \t\r]+|[ \t\r]+$", "")


def exception_signature_counts(logs: DataFrame) -> DataFrame:
    """Stack traces grouped by their heading exception, per topic."""
    traces = logs.where(F.col("extra_information").rlike(r"[^ \t\r\n]"))
    return (traces.select("topic", "host", "event_time",
                          exception_signature(F.col("extra_information")).alias("signature"))
            .groupBy("topic", "signature")
            .agg(_count().alias("traces"), F.count_distinct("host").alias("hosts"),
                 F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")))


def top_error_classes(logs: DataFrame, k: int = 10) -> DataFrame:
    """Per topic, the ``k`` classes logging the most ERROR/FATAL lines."""
    counts = logs.where(_is_error()).groupBy("topic", "class_name").agg(_count().alias("errors"))
    return top_k(counts, ["topic"], "errors", "class_name", k).select("topic", "rank", "class_name",
                                                                       "errors")


def stack_frames(logs: DataFrame) -> DataFrame:
    """One row per frame line (``at ...``) of every trace, repeats kept."""
    lines = logs.where(F.col("extra_information").contains("at ")).select(
        F.explode(F.split(F.col("extra_information"), "\n")).alias("__line"))
    frames = lines.where(F.col("__line").rlike(r"^[ \t]*at "))
    return frames.select(F.regexp_replace(F.regexp_replace(F.col("__line"), r"^[ \t]*at ", ""),
                                          r"[ \t\r]+$", "").alias("frame"))


def frequent_stack_frames(logs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent stack frames across all traces."""
    counts = stack_frames(logs).groupBy("frame").agg(_count().alias("occurrences"))
    return top_k(counts, [], "occurrences", "frame", k).select("rank", "frame", "occurrences")


def host_log_volume(envelopes: DataFrame) -> DataFrame:
    """Envelopes and message bytes per host, topic and arrival hour (UTC)."""
    micros = F.unix_micros(F.col("arrival_time"))
    # Epoch arithmetic, so the hours are UTC hours whatever the session zone.
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    return (envelopes.groupBy("host", "topic", hour.alias("arrival_hour"))
            .agg(_count().alias("records"),
                 F.sum(F.octet_length("message")).cast("bigint").alias("message_bytes")))


def error_bursts(logs: DataFrame, width: str = "1 minute", threshold: int = 10) -> DataFrame:
    """Host and window pairs with at least ``threshold`` ERROR/FATAL lines."""
    return (logs.where(_is_error())
            .groupBy("host", F.window("event_time", width).alias("w"))
            .agg(_count().alias("errors"))
            .where(F.col("errors") >= F.lit(threshold))
            .select("host", F.col("w.start").alias("window_start"), "errors"))


# A run of ASCII letters, digits and underscores with a digit in it; tried only where a run starts.
VARIABLE_PART = r"(?<![A-Za-z0-9_])[A-Za-z_]*+[0-9][A-Za-z0-9_]*+"


def log_message_patterns(logs: DataFrame) -> DataFrame:
    """Lines per topic and message pattern, with hosts, errors and when the pattern was first and last seen.

    A pattern is the message with every word that holds a digit replaced by
    ``*``, so new kinds of trouble stand out.  Repeats count each time.
    """
    return (logs.groupBy("topic", F.regexp_replace("information", VARIABLE_PART, "*").alias("pattern"))
            .agg(_count().alias("lines"), F.count_if(_is_error()).alias("error_lines"),
                 F.count_distinct("host").alias("hosts"),
                 F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")))


def error_jvm_context(logs: DataFrame, jvm: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Every error line with the latest JVM sample of its host at or before it.

    ``logs`` must be read with the clock of the samples (UTC).  Copies of a
    record count once.  Both inputs are put in one order per host and scanned
    in ``bucket`` slices; a line without an earlier sample keeps NULLs.
    """
    measured = ["gc_count", "gc_time_millis", "mem_heap_used_m"]
    line = ["topic", "partition", "offset", "event_time", "class_name", "information"]
    errors = (logs.where(_is_error()).select("host", *line).distinct()
              .select("host", F.unix_millis("event_time").alias("at"), F.lit(1).alias("kind"),
                      F.struct(*line).alias("line")))
    samples = (jvm.select("host", "timestamp", "topic", "partition", "offset", "path", *measured).distinct()
               .select("host", F.col("timestamp").alias("at"), F.lit(0).alias("kind"),
                       F.struct("timestamp", "topic", "partition", "offset", "path", *measured).alias("sample")))
    both = errors.unionByName(samples, allowMissingColumns=True)
    known = with_latest(both, ["host"], ["at", "kind"], F.floor(F.col("at") / F.lit(duration_ms(bucket))), "sample")
    return known.where(F.col("kind") == F.lit(1)).select(
        "line.topic", "line.partition", "line.offset", "host", "line.event_time", "line.class_name",
        "line.information", F.col("latest.path").alias("sample_path"),
        (F.col("at") - F.col("latest.timestamp")).alias("sample_age_ms"), *[f"latest.{c}" for c in measured])
