"""Small record tables built inside tests."""

from __future__ import annotations

import datetime as dt
import json

from logweave.sources.records import RECORD_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def envelope(message, host="h1", path="/var/log/x.log", **extra) -> str:
    doc = {"message": message, "host": host, "path": path}
    doc.update(extra)
    return json.dumps(doc)


def record_rows(values, topic="hdfs_log", partition=0, start_offset=0, seconds=1):
    return [(topic, partition, start_offset + i, T0 + dt.timedelta(seconds=i * seconds), None, v)
            for i, v in enumerate(values)]


def records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)
