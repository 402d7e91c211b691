"""Put log lines together again that a shipper sent as several records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.loglines import parse_header
from logweave.functions.timecols import duration_ms
from logweave.operators.envelopes import only_log_topics
from logweave.operators.records import IDENTITY
from logweave.operators.sequence import with_latest
from logweave.operators.service import service_logs


def stitched_service_logs(envelopes: DataFrame, tz: str = "+08:00", slice_width: str = "10 minutes") -> DataFrame:
    """``service_logs`` in which every line has all its text, and ``records``, the number of records it came in.

    A record with a header starts a line of its topic, host and file.  Any
    other continues the latest line started before it, in order of arrival;
    fragments before the first line are left out.  Copies of a record count
    once.  Files are scanned in slices of time, so a busy host spreads over
    many tasks; only the records of one line meet.
    """
    source = ["topic", "host", "path"]
    order = ["arrival_time", "partition", "offset"]
    marked = parse_header(only_log_topics(envelopes), "message", tz).select(
        *IDENTITY, F.struct("arrival_time", "host", "path", "message", (F.col("__header") != "").alias("starts")).alias("record"))
    # With all fields in one column, both uses below read the same shuffle; only fragments take their text further.
    records = marked.dropDuplicates(IDENTITY).select(*IDENTITY, "record.*")
    placed = records.select(*source, *order, F.when(~F.col("starts"), F.col("message")).alias("text"),
                            F.when(F.col("starts"), F.struct(*order)).alias("start"))
    slot = F.floor(F.unix_millis("arrival_time") / F.lit(duration_ms(slice_width)))
    rest = (with_latest(placed, source, order, slot, "start").where(F.col("start").isNull() & F.col("latest").isNotNull())
            .groupBy("topic", "latest.partition", "latest.offset")
            .agg(F.sort_array(F.collect_list(F.struct(*order, "text"))).alias("parts")))
    whole = records.where("starts").join(rest, IDENTITY, "left").select(
        *source, "partition", "offset", F.concat_ws("\n", "message", "parts.text").alias("message"),
        (F.coalesce(F.array_size("parts"), F.lit(0)) + F.lit(1)).cast("bigint").alias("records"))
    return service_logs(whole, tz, None, ["records"])
