"""Record-level hygiene: duplicates, producer retries and offset coverage.

A record is identified by ``topic, partition, offset``; rows equal in these
are copies (overlapping exports).  These jobs group on the identity or on
``topic, partition``.  Partial aggregation runs before every shuffle, so a
hot topic costs one partial row per task and partition key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IDENTITY = ["topic", "partition", "offset"]


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per distinct ``topic, partition, offset``, columns unchanged.

    Copies are identical, so any copy may stand for the record.  Resent
    records (same value under another offset) are distinct and all stay.
    """
    return records.dropDuplicates(IDENTITY)


def resent_records(records: DataFrame) -> DataFrame:
    """Values delivered more than once under different offsets in a topic.

    NULL and empty values are ignored; copies of one record count once.
    One row per ``topic, value`` seen under two or more distinct
    ``partition, offset`` pairs, with ``copies`` and first/last arrival.

    Values can be large, so the first pass shuffles only identities and a
    64-bit hash of each value to find candidate hashes; only records whose
    hash is a candidate carry their value into the final grouping, which
    compares the values themselves (a hash collision cannot merge two
    different values).
    """
    present = records.where(F.col("value").isNotNull() & (F.col("value") != F.lit("")))
    hashed = present.select("topic", "partition", "offset", F.xxhash64("value").alias("__h"))
    candidates = (hashed.dropDuplicates(IDENTITY)
                  .groupBy("topic", "__h")
                  .agg(F.count(F.lit(1)).alias("__n"))
                  .where(F.col("__n") > F.lit(1))
                  .select("topic", "__h"))
    hits = (present.select("topic", "partition", "offset", "timestamp", "value",
                           F.xxhash64("value").alias("__h"))
            .join(candidates, ["topic", "__h"], "left_semi")
            .dropDuplicates(IDENTITY))
    return (hits.groupBy("topic", "value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("timestamp").alias("first_arrival"),
                 F.max("timestamp").alias("last_arrival"))
            .where(F.col("copies") > F.lit(1)))


def offset_coverage(records: DataFrame) -> DataFrame:
    """Per ``topic, partition``: distinct offsets, range, missing offsets and arrival span."""
    distinct = records.select("topic", "partition", "offset", "timestamp").dropDuplicates(IDENTITY)
    return (distinct.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"),
                 F.min("timestamp").alias("first_arrival"),
                 F.max("timestamp").alias("last_arrival"))
            .select("topic", "partition", "records", "first_offset", "last_offset",
                    (F.col("last_offset") - F.col("first_offset") + F.lit(1) - F.col("records"))
                    .alias("missing"),
                    "first_arrival", "last_arrival"))
