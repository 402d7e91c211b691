"""Ordered scans per key that stay balanced when one key is hot.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one
task.  When a single user or host holds a large share of the data that task
does all the work.  These helpers split each key's sequence into buckets of
its ordering time, scan every ``(key, bucket)`` on its own, and connect the
buckets through a small table with one row per ``(key, bucket)``.  The rows
of a hot key are thereby spread over as many tasks as it has buckets.

The bucket table's own window is partitioned by key only, but it holds one
row per bucket, which is bounded by the time span, not by the data volume.
Repeated copies of a record should be removed before these scans with
``dropDuplicates``, whose partial aggregation collapses copies inside each
task before any shuffle, even when one record has very many copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucketed(df: DataFrame, bucket: Column) -> DataFrame:
    return df.select("*", bucket.alias("__bucket"))


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each column ``c`` of ``carry``: its value in the previous row.

    Rows are ordered by ``order`` within each ``keys`` group; the first row
    of a group has NULLs.  ``bucket`` must grow with the order (for example
    the minute of the ordering time).  Keys must not be NULL.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    b = _bucketed(df, bucket)
    w = Window.partitionBy(*keys, "__bucket").orderBy(*order)
    scanned = b.select(
        "*",
        *[F.lag(c).over(w).alias(f"__lag_{c}") for c in carry],
        F.row_number().over(w).alias("__rn"),
        F.lead(F.lit(1)).over(w).isNull().alias("__last_in_bucket"),
    )
    last_rows = (scanned.where(F.col("__last_in_bucket"))
                 .select(*keys, "__bucket", F.struct(*[F.col(c) for c in carry]).alias("__last")))
    wb = Window.partitionBy(*keys).orderBy("__bucket")
    prev_bucket = last_rows.select(*keys, "__bucket", F.lag("__last").over(wb).alias("__prev_last"))
    joined = scanned.join(prev_bucket, [*keys, "__bucket"], "left")
    first = F.col("__rn") == F.lit(1)
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(first, F.col(f"__prev_last.{c}")).otherwise(F.col(f"__lag_{c}")).alias(f"{prefix}{c}")
          for c in carry],
    )


def with_running_max_before(df: DataFrame, order: Sequence[str], bucket: Column, value: str,
                            alias: str = "max_before") -> DataFrame:
    """Add the greatest ``value`` among all rows strictly earlier in ``order`` (NULL for the first).

    A global running maximum: each bucket scans its own rows, and the
    maximum of all earlier buckets comes from the small per-bucket table.
    Rows equal in ``order`` are not earlier than each other.
    """
    order = list(order)
    b = _bucketed(df, bucket)
    w = Window.partitionBy("__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = b.select("*", F.max(value).over(w).alias("__before"))
    # Of rows equal in the order, the first one scanned has seen only earlier rows: its value is NULL or the least.
    ties = Window.partitionBy("__bucket", *order)
    least = F.min(F.struct(F.col("__before").isNotNull(), "__before")).over(ties)
    scanned = before.select("*", least["__before"].alias("__in_bucket")).drop("__before")
    # Derived from the scanned rows, which are already partitioned by bucket,
    # so the input is shuffled once and read by both branches.
    per_bucket = scanned.groupBy("__bucket").agg(F.max(value).alias("__bucket_max"))
    wb = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_bucket.select("__bucket", F.max("__bucket_max").over(wb).alias("__earlier"))
    joined = scanned.join(earlier, ["__bucket"], "left")
    return joined.select(*[F.col(c) for c in df.columns],
                         F.greatest(F.col("__in_bucket"), F.col("__earlier")).alias(alias))


def with_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str,
                alias: str = "latest") -> DataFrame:
    """Add the greatest ``value`` of each row and those before it in its ``keys`` group.

    When ``value`` is a struct that begins with the ordering time and is NULL on
    some rows, that is the latest one known at the row.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    scanned = _bucketed(df, bucket).select("*", F.max(value).over(w).alias("__in_bucket"))
    wb = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (scanned.groupBy(*keys, "__bucket").agg(F.max(value).alias("__greatest"))
               .select(*keys, "__bucket", F.max("__greatest").over(wb).alias("__earlier")))
    return scanned.join(earlier, [*keys, "__bucket"], "left").select(
        *[F.col(c) for c in df.columns], F.greatest("__in_bucket", "__earlier").alias(alias))


def with_totals_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                       values: Sequence[str], suffix: str = "_before") -> DataFrame:
    """Add ``<v>_before`` for each column ``v`` of ``values``: its sum over all earlier rows of the ``keys`` group.

    ``order`` must tell the rows of a group apart; the first row has zeros.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = _bucketed(df, bucket).select("*", *[F.sum(v).over(w).alias(f"__in_{v}") for v in values])
    wb = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (scanned.groupBy(*keys, "__bucket").agg(*[F.sum(v).alias(f"__all_{v}") for v in values])
               .select(*keys, "__bucket", *[F.sum(f"__all_{v}").over(wb).alias(f"__earlier_{v}") for v in values]))
    known = lambda name: F.coalesce(F.col(name), F.lit(0))
    return scanned.join(earlier, [*keys, "__bucket"], "left").select(
        *[F.col(c) for c in df.columns],
        *[(known(f"__in_{v}") + known(f"__earlier_{v}")).alias(f"{v}{suffix}") for v in values])
