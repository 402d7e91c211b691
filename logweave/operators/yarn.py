"""Resource-manager audit lines: who asked YARN to do what, and the outcome.

These lines share the audit topics with file-system audit lines but come
from the resource manager's own file and carry tab-separated
``USER= IP= OPERATION= TARGET= RESULT=`` fields, usually followed by
``APPID=``.  The file-system audit flow rejects them; this job types them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.loglines import header_columns, parse_header, split_first_line
from logweave.operators.barrier import materialize
from logweave.operators.envelopes import audit_file_test, check_envelopes

YARN_AUDIT_COLUMNS = ["topic", "partition", "offset", "time", "event_time", "user", "ip", "operation",
                      "target", "result", "app_id"]
# Fields in order, separated by runs of blanks; values keep inner spaces.
YARN_BODY_PATTERN = (r"(?s)USER=(.*?)(?:[ \t]+IP=(.*?))?[ \t]+OPERATION=(.*?)[ \t]+TARGET=(.*?)"
                     r"[ \t]+RESULT=([^ \t]*)")
APP_ID_PATTERN = r"[ \t]APPID=([^ \t]*)"


def yarn_audit_events(envelopes: DataFrame, tz: str = "UTC", name: str = "rm-audit.log") -> DataFrame:
    """Typed resource-manager audit events from the envelopes of file ``name``.

    ``time`` is epoch milliseconds of the logged wall time in ``tz`` plus the
    logged milliseconds.  ``app_id`` is NULL when the line names no
    application, ``ip`` when no remote call is involved.  Lines without a header, an impossible date or the other four
    fields have no row.
    """
    env = envelopes.where(audit_file_test(F.col("path"), name))
    staged = parse_header(env, "message", tz)
    head = header_columns("message")
    staged = staged.select("topic", "partition", "offset", head["event_time"].alias("event_time"),
                           head["error"].alias("__head_error"),
                           split_first_line(head["body"])["information"].alias("__info"))
    fields = {name: F.regexp_extract(F.col("__info"), YARN_BODY_PATTERN, i + 1)
              for i, name in enumerate(("user", "ip", "operation", "target", "result"))}
    fields["ip"] = F.nullif(fields["ip"], F.lit(""))  # left out when no remote call is involved
    app = F.regexp_extract(F.col("__info"), APP_ID_PATTERN, 1)
    typed = staged.select(
        "topic", "partition", "offset",
        F.unix_millis("event_time").alias("time"), "event_time",
        *[col.alias(name) for name, col in fields.items()],
        F.when(F.col("__info").rlike(APP_ID_PATTERN), app).alias("app_id"),
        (F.col("__head_error").isNull() & (fields["result"] != F.lit(""))).alias("__ok"),
    )
    return materialize(typed, typed.columns[3:]).where(F.col("__ok")).select(*YARN_AUDIT_COLUMNS)


def yarn_audit_events_from_records(records: DataFrame, tz: str = "UTC") -> DataFrame:
    envelopes = check_envelopes(records).where(F.col("error").isNull()).drop("error")
    return yarn_audit_events(envelopes, tz)


def yarn_operation_outcomes(events: DataFrame) -> DataFrame:
    """Per operation and result: requests, distinct users and applications, first and last time."""
    return (events.groupBy("operation", "result")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("user").alias("users"),
                 F.count_distinct("app_id").alias("applications"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time")))
