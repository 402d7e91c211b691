"""Service ("running") logs: the typed log table and search documents.

Service logs are log4j lines with an optional continuation (stack trace,
``Caused by:`` lines) in the same record.  ``service_logs`` splits each into
header fields, the first line and the rest; ``search_documents`` shapes the
ten-field document a search index receives.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.loglines import HEADER_STAGE, header_columns, parse_header, split_first_line
from logweave.operators.barrier import carried, materialize
from logweave.operators.envelopes import check_envelopes

SERVICE_COLUMNS = ["topic", "partition", "offset", "host", "path", "date", "start_time", "level",
                   "thread_name", "class_name", "line_number", "information",
                   "extra_information", "event_time"]
DOCUMENT_FIELDS = ["host", "path", "time", "start_time", "level", "thread_name", "class_name",
                   "line_number", "information", "extra_information"]
SEARCH_COLUMNS = ["topic", "partition", "offset", *DOCUMENT_FIELDS]


def check_service_lines(envelopes: DataFrame, tz: str = "+08:00",
                        carry: Iterable[str] | None = None) -> DataFrame:
    """Envelopes with the typed service-log fields and a first-error-wins ``error``.

    Keeps the columns in ``carry`` (default: all) and adds the fields of
    ``service_logs``.  An ``error`` already present wins; otherwise
    ``bad_header`` or ``bad_timestamp``.  The parse sits behind a barrier;
    fields that nothing reads are not made.
    """
    has_error = "error" in envelopes.columns
    base = envelopes.withColumnRenamed("error", "__prior") if has_error else envelopes
    staged = parse_header(base, "message", tz)
    head = header_columns("message")
    prior = F.col("__prior") if has_error else F.lit(None).cast("string")
    error = F.coalesce(prior, head["error"])
    cols = [c for c in (envelopes.columns if carry is None else carry) if c != "error"]
    parsed = materialize(staged.select("*", error.alias("error")), [*HEADER_STAGE, "error"])
    lines = split_first_line(F.col("__body"))
    return parsed.select("*", head["body"].alias("__body")).select(
        *carried(cols, F.col("error")),
        *[head[name].alias(name) for name in ("date", "start_time", "level", "thread_name",
                                              "class_name", "line_number")],
        lines["information"].alias("information"),
        lines["extra_information"].alias("extra_information"),
        head["event_time"].alias("event_time"),
        "error",
    )


def service_logs(envelopes: DataFrame, tz: str = "+08:00", marker: str | None = "_log",
                 keep: Iterable[str] = ()) -> DataFrame:
    """Typed service-log table, one row per envelope with a valid header.

    Input is the envelope table of service-log topics; with ``marker`` set
    (default ``_log``) topics not containing it are dropped first
    (``only_log_topics``).  ``date`` keeps the milliseconds as logged;
    ``event_time`` reads the wall time in ``tz``.  ``information`` is the
    first line after the header, ``extra_information`` the rest starting
    with its line break ('' when there is none).  Lines without a header or
    with an impossible date have no row.  ``keep`` carries extra columns.
    """
    if marker is not None:
        envelopes = envelopes.where(F.col("topic").contains(marker))
    keep = [c for c in keep if c not in SERVICE_COLUMNS]
    checked = check_service_lines(envelopes, tz,
                                  carry=["topic", "partition", "offset", "host", "path", *keep])
    return checked.where(F.col("error").isNull()).select(*SERVICE_COLUMNS, *keep)


def service_logs_from_records(records: DataFrame, tz: str = "+08:00", marker: str | None = "_log",
                              keep: Iterable[str] = ()) -> DataFrame:
    """``service_logs`` straight from bus records; the topic filter runs before decoding."""
    if marker is not None:
        records = records.where(F.col("topic").contains(marker))
    envelopes = check_envelopes(records).where(F.col("error").isNull()).drop("error")
    return service_logs(envelopes, tz, None, keep)


def search_documents(logs: DataFrame, offset: str = "+0800") -> DataFrame:
    """Ten-field search documents; ``time`` is the date text with ``offset`` appended.

    The time is labelled, not shifted.  ``topic, partition, offset`` are kept
    for lineage and for the document id; they are not document fields.
    """
    return logs.select(
        "topic", "partition", "offset", "host", "path",
        F.concat(F.col("date"), F.lit(offset)).alias("time"),
        "start_time", "level", "thread_name", "class_name", "line_number",
        "information", "extra_information",
    )


def document_id(topic="topic", partition="partition", offset="offset"):
    """Search document id derived only from the record identity.

    ``topic/partition/offset`` is unique per record, so a retried batch or a
    repeated record overwrites its document instead of adding another.
    """
    return F.concat_ws("/", F.col(topic), F.col(partition).cast("string"),
                       F.col(offset).cast("string"))
