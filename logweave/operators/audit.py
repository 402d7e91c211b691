"""File-system audit log: typed events, the outbound feed and counts.

Audit lines carry the common log header followed by tab-separated
``allowed= ugi= ip=/ cmd= src= dst= perm= proto=`` fields.  ``audit_events``
builds the typed table; the count jobs aggregate it with partial (map-side)
aggregation, so a hot command or user costs one partial row per task rather
than a skewed shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.loglines import (
    AUDIT_FIELDS,
    HEADER_STAGE,
    audit_body_fields,
    audit_body_joined,
    audit_body_values,
    header_columns,
    parse_header,
    split_first_line,
)
from logweave.functions.timecols import duration_ms, window_start_ms
from logweave.operators.barrier import carried, materialize
from logweave.operators.envelopes import check_envelopes, audit_file_test

AUDIT_COLUMNS = ["topic", "partition", "offset", "time", "event_time", "allowed",
                 "ugi", "ip", "cmd", "src", "dst", "perm", "proto"]
FEED_FIELDS = ["time", "allowed", "ugi", "ip", "cmd", "dst", "perm", "proto"]


def check_audit_lines(envelopes: DataFrame, tz: str = "UTC",
                      carry: Iterable[str] | None = None) -> DataFrame:
    """Envelopes with the typed audit fields and a first-error-wins ``error``.

    Input rows keep the columns named in ``carry`` (default: all).  An
    ``error`` already present (from envelope decoding) wins over the errors
    found here.  Adds ``time``, ``event_time``, the eight body fields and
    ``src``.  The parse sits behind a barrier, so filtering on ``error``
    does not repeat it; fields that nothing reads are not made.
    """
    has_error = "error" in envelopes.columns
    base = envelopes.withColumnRenamed("error", "__prior") if has_error else envelopes
    staged = parse_header(base, "message", tz)
    head = header_columns("message")
    lines = split_first_line(head["body"])
    staged = staged.select("*", lines["information"].alias("__info"))
    staged = staged.select("*", audit_body_joined(F.col("__info")).alias("__joined"))
    staged = staged.select("*", audit_body_values(F.col("__info"), F.col("__joined")).alias("__values"))
    body = audit_body_fields(F.col("__values"))
    prior = F.col("__prior") if has_error else F.lit(None).cast("string")
    error = F.coalesce(prior, head["error"], body["error"])
    parsed = materialize(staged.select("*", error.alias("error")), [*HEADER_STAGE, "__values", "error"])
    cols = [c for c in (envelopes.columns if carry is None else carry) if c != "error"]
    return parsed.select(
        *carried(cols, F.col("error")),
        F.unix_millis(head["event_time"]).alias("time"),
        head["event_time"].alias("event_time"),
        *[body[name].alias(name) for name in AUDIT_FIELDS],
        "error",
    )


def audit_events(envelopes: DataFrame, tz: str = "UTC", audit_file: str | None = "hdfs-audit.log",
                 keep: Iterable[str] = ()) -> DataFrame:
    """Typed file-system audit table.

    Input is the envelope table (``decode_envelopes``) of audit topics.  With
    ``audit_file`` set (the default), envelopes from other files are
    filtered out first (``only_audit_file``).  Lines without a header, with
    an impossible date or without a valid body have no row here; see
    ``validate_records`` for them.  ``time`` is epoch milliseconds of the
    logged wall time read in ``tz`` plus the logged milliseconds; denied
    events and repeats are kept.  ``keep`` names extra input columns to carry
    (for example ``arrival_time``).
    """
    if audit_file is not None:
        envelopes = envelopes.where(audit_file_test(F.col("path"), audit_file))
    keep = [c for c in keep if c not in AUDIT_COLUMNS]
    checked = check_audit_lines(envelopes, tz, carry=["topic", "partition", "offset", *keep])
    return checked.where(F.col("error").isNull()).select(*AUDIT_COLUMNS, *keep)


def audit_events_from_records(records: DataFrame, tz: str = "UTC",
                              audit_file: str | None = "hdfs-audit.log",
                              keep: Iterable[str] = ()) -> DataFrame:
    """``audit_events`` straight from bus records (envelopes decoded on the way)."""
    envelopes = check_envelopes(records).where(F.col("error").isNull()).drop("error")
    return audit_events(envelopes, tz, audit_file, keep)


def audit_feed(audit: DataFrame) -> DataFrame:
    """Outbound feed: ``key`` NULL and ``value`` one JSON object per event.

    The object has the eight fields ``time`` (number), ``allowed`` (boolean)
    and ``ugi, ip, cmd, dst, perm, proto`` (strings; the text ``null`` stays a
    string).  ``src`` is not part of the feed.
    """
    return audit.select(
        F.lit(None).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in FEED_FIELDS])).alias("value"),
    )


def only_allowed(audit: DataFrame) -> DataFrame:
    """Audit events whose action was permitted."""
    return audit.where(F.col("allowed"))


def tumbling(df: DataFrame, width: str = "10 seconds", watermark: str | None = None,
             time_col: str = "event_time") -> DataFrame:
    """``df`` with ``window_start_ms``: the start of its fixed ``width`` window of ``time_col``.

    With ``watermark`` (for streams) late rows are bounded by that delay and
    window state can be dropped once the watermark passes it.
    """
    if watermark is not None:
        df = df.withWatermark(time_col, watermark)
    start = window_start_ms(F.unix_millis(F.col(time_col)), duration_ms(width))
    return df.withColumn("window_start_ms", start)


def _per_window(df: DataFrame, keys, aggs: dict, window: str) -> DataFrame:
    grouped, start = _grouped_by_window(df, "event_time", window, [F.col(k) for k in keys])
    return (grouped.agg(*[col.alias(name) for name, col in aggs.items()])
            .select(start.alias("window_start_ms"), *keys, *aggs))


def action_count(audit: DataFrame, window: str | None = None) -> DataFrame:
    """``actions``: all audit events; one row (0 for empty input), or one per ``window``."""
    aggs = {"actions": F.count(F.lit(1))}
    if window is not None:
        return _per_window(audit, [], aggs, window)
    return audit.agg(aggs["actions"].alias("actions"))


def success_count(audit: DataFrame, window: str | None = None) -> DataFrame:
    """``allowed_actions``: events with ``allowed`` true; one row, or one per ``window``."""
    aggs = {"allowed_actions": F.count_if(F.col("allowed"))}
    if window is not None:
        return _per_window(audit, [], aggs, window)
    return audit.agg(aggs["allowed_actions"].alias("allowed_actions"))


def command_counts(audit: DataFrame, window: str | None = None) -> DataFrame:
    """Allowed events per ``cmd`` (and per ``window`` when given).

    A command only ever denied has no row.
    """
    allowed = only_allowed(audit)
    if window is not None:
        return _per_window(allowed, ["cmd"], {"n": F.count(F.lit(1))}, window)
    return allowed.groupBy("cmd").agg(F.count(F.lit(1)).alias("n"))


def _grouped_by_window(df: DataFrame, time_col: str, width: str, keys=()):
    """``df`` grouped by the start of its fixed window of ``time_col`` (and ``keys``).

    Streams group by Spark's ``window`` so a watermark on the time column
    bounds the state; batches group by the window start computed with epoch
    arithmetic, which is the same window and cheaper.  Returns the grouped
    data and the column giving ``window_start_ms`` after aggregation.
    """
    if df.isStreaming:
        return (df.groupBy(F.window(F.col(time_col), width).alias("__w"), *keys),
                F.unix_millis(F.col("__w.start")))
    start = window_start_ms(F.unix_millis(F.col(time_col)), duration_ms(width))
    return df.groupBy(start.alias("__w"), *keys), F.col("__w")


def windowed_command_counts(audit: DataFrame, width: str = "10 seconds",
                            time_col: str = "event_time") -> DataFrame:
    """Allowed events per command in fixed windows ``[s, s+width)`` of ``time_col``.

    Windows start at multiples of ``width`` from the epoch, so an event at
    9.999 s and one at 10.000 s fall in different 10-second windows.  The same
    function runs on a stream with a watermark on ``event_time``.
    """
    grouped, start = _grouped_by_window(only_allowed(audit), time_col, width, [F.col("cmd")])
    return grouped.agg(F.count(F.lit(1)).alias("n")).select(start.alias("window_start_ms"), "cmd", "n")


def windowed_action_counts(audit: DataFrame, width: str = "10 seconds") -> DataFrame:
    """All and allowed events per fixed event-time window."""
    grouped, start = _grouped_by_window(audit, "event_time", width)
    return (grouped.agg(F.count(F.lit(1)).alias("actions"),
                        F.count_if(F.col("allowed")).alias("allowed_actions"))
            .select(start.alias("window_start_ms"), "actions", "allowed_actions"))


def sliding_command_counts(audit: DataFrame, length: str = "1 hour",
                           slide: str = "10 minutes") -> DataFrame:
    """Allowed events per command in windows of ``length`` starting every ``slide``.

    An event belongs to every window holding its time (six by default).
    Each event is expanded to its windows before the partial aggregate, so
    the shuffle carries at most one row per window and command per task.
    """
    length_ms, slide_ms = duration_ms(length), duration_ms(slide)
    if length_ms % slide_ms:
        raise ValueError("length must be a multiple of slide")
    copies = length_ms // slide_ms
    last_start = window_start_ms(F.col("time"), slide_ms)
    starts = F.sequence(last_start - F.lit((copies - 1) * slide_ms), last_start, F.lit(slide_ms))
    return (only_allowed(audit)
            .select(F.explode(starts).alias("window_start_ms"), "cmd")
            .groupBy("window_start_ms", "cmd")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("window_start_ms",
                    (F.col("window_start_ms") + F.lit(length_ms)).alias("window_end_ms"),
                    "cmd", "n"))


def command_allowed_rollup(audit: DataFrame) -> DataFrame:
    """Events by (cmd, allowed), with a subtotal per cmd and a grand total (NULLs)."""
    return audit.rollup("cmd", "allowed").agg(F.count(F.lit(1)).alias("n"))


def arrival_window_command_counts(audit: DataFrame, width: str = "10 seconds") -> DataFrame:
    """Allowed events per command in fixed windows of the arrival timestamp.

    This reproduces counting per arrival micro-batch: the window holding a
    record's arrival time stands for the batch it would have landed in.
    Needs ``arrival_time`` in the input.
    """
    return windowed_command_counts(audit, width, time_col="arrival_time")
