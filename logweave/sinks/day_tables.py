"""Typed tables kept by event day, to which an archive is added one arrival day at a time.

Rows are filed under the day of their event and, below it, the day their record
arrived, so a late record joins its own day and a run reads back only what
arrived on the day it loads.  A run adds the records that a table lacks and
changes no file.  It can be repeated, also after a failure halfway, and the
records of a day may come in any number of parts.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.audit import audit_events_from_records
from logweave.operators.envelopes import decode_envelopes, only_metric_files
from logweave.operators.metrics import FLUSH_COLUMNS, datanode_flush, metric_records
from logweave.operators.records import IDENTITY
from logweave.operators.service import service_logs_from_records

DAY_MS = 86_400_000


def utc_day(ms: Column) -> Column:
    """The UTC date of epoch milliseconds, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def add_missing(rows: DataFrame, path: str, event_ms: Column, arrived: dt.date) -> None:
    """Add the ``rows`` of records that arrived on one day to the table at ``path``, each record once."""
    spark = rows.sparkSession
    fresh = rows.dropDuplicates(IDENTITY)
    try:
        stored = spark.read.parquet(path).where(F.col("arrival_day") == F.lit(arrived)).select(*IDENTITY)
        fresh = fresh.join(stored, IDENTITY, "left_anti")
    except AnalysisException:
        pass  # the first run makes the table
    (fresh.withColumns({"event_day": utc_day(event_ms), "arrival_day": F.lit(arrived)})
     .write.mode("append").partitionBy("event_day", "arrival_day").parquet(path))


def arrived_on(records: DataFrame, day: dt.date) -> DataFrame:
    """The records that arrived on a UTC ``day``, dealt out by identity.

    An archive in order of arrival has a day in a few stretches of its files,
    which few tasks would read and parse.  Copies of a record come together
    here, so dropping them later needs no other shuffle.
    """
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    arrived = F.col("timestamp")
    return (records.where((arrived >= F.lit(start)) & (arrived < F.lit(start + dt.timedelta(days=1))))
            .repartition(*IDENTITY))


def load_arrival_day(service: DataFrame, audit: DataFrame, metrics: DataFrame, root: str, day: dt.date) -> None:
    """Add what arrived on a UTC ``day`` to the tables ``service_logs``, ``audit_events`` and ``datanode_flush``.

    The inputs are record tables; only the records of the day are read.  The
    tables lie in folders of their names under ``root``, times read as UTC, and
    are loaded at the same time.
    """
    service, audit, metrics = (arrived_on(r, day) for r in (service, audit, metrics))
    flush = datanode_flush(metric_records(only_metric_files(decode_envelopes(metrics)))).select(*FLUSH_COLUMNS)
    loads = [
        (service_logs_from_records(service, "UTC"), f"{root}/service_logs", F.unix_millis("event_time"), day),
        (audit_events_from_records(audit), f"{root}/audit_events", F.col("time"), day),
        (flush, f"{root}/datanode_flush", F.col("timestamp"), day),
    ]
    with ThreadPoolExecutor(len(loads)) as pool:
        for added in [pool.submit(inheritable_thread_target(add_missing), *load) for load in loads]:
            added.result()


def arrival_days(*records: DataFrame) -> list[dt.date]:
    """The UTC days on which records arrived, oldest first."""
    days = [r.select(utc_day(F.unix_millis("timestamp")).alias("day")) for r in records]
    union = days[0]
    for other in days[1:]:
        union = union.union(other)
    return [row["day"] for row in union.distinct().orderBy("day").collect()]
