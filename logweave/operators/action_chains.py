"""Identities that run certain commands one after another within a short time.

Creating, renaming and then deleting files in quick succession can be a trace of
data that was hidden or encrypted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timecols import duration_ms
from logweave.operators.records import IDENTITY


def latest_of(columns: list[Column]) -> Column:
    """The greatest of any number of columns; NULL when all are."""
    return F.greatest(*columns, F.lit(None).cast("bigint"), F.lit(None).cast("bigint"))


def suspicious_action_sequences(audit: DataFrame, commands: Sequence[str] = ("create", "rename", "delete"),
                                within: str = "1 hour", slice_width: str = "1 minute") -> DataFrame:
    """Permitted events that end a chain of ``commands``, in their order, by one identity ``within`` a time.

    Other events may lie between those of a chain, and an event may end or
    belong to several.  ``start_time`` is the latest time at which a chain
    that ends with the event starts.  Copies of a record count once.

    An identity's events are scanned in slices of time, so a busy one spreads
    over many tasks.  A small table with one row per identity and slice says
    which beginnings of a chain each slice completes, and from which earlier
    ones it leads on; it hands the latest starts from slice to slice.
    """
    k = len(commands)
    if not k:
        raise ValueError("a chain needs at least one command")
    events = (audit.where(F.col("allowed") & F.col("cmd").isin(list(commands)))
              .select(*IDENTITY, "ugi", "ip", "src", "time", "cmd").dropDuplicates(IDENTITY)
              .withColumn("slice", F.floor(F.col("time") / F.lit(duration_ms(slice_width)))))
    earlier = (Window.partitionBy("ugi", "slice").orderBy("time", *IDENTITY)
               .rowsBetween(Window.unboundedPreceding, -1))
    is_step = [None, *[F.col("cmd") == F.lit(c) for c in commands]]
    # start<j>: the latest start of the first j commands that this event completes within the slice.
    # lead<i>_<j>: does the event complete the first j commands if the first i came before the slice?
    scanned = events.withColumn("start1", F.when(is_step[1], F.col("time")))
    for j in range(2, k + 1):
        scanned = scanned.withColumns({f"start{j}": F.when(is_step[j], F.max(f"start{j - 1}").over(earlier)),
                                       f"lead{j - 1}_{j}": is_step[j],
                                       **{f"lead{i}_{j}": is_step[j] & F.max(f"lead{i}_{j - 1}").over(earlier)
                                          for i in range(1, j - 1)}})
    if k > 1:
        slices = scanned.groupBy("ugi", "slice").agg(*[F.max(c).alias(c) for j in range(1, k) for c in
                                                       [f"start{j}", *[f"lead{i}_{j}" for i in range(1, j)]]])
        before = (Window.partitionBy("ugi").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
        for j in range(1, k):
            reached = latest_of([F.col(f"start{j}"), *[F.when(F.col(f"lead{i}_{j}"), F.col(f"before{i}"))
                                                       for i in range(1, j)]])
            slices = slices.withColumn(f"reached{j}", reached).withColumn(f"before{j}", F.max(f"reached{j}").over(before))
        known = slices.select("ugi", "slice", *[f"before{j}" for j in range(1, k)])
        scanned = scanned.where(is_step[k]).join(known, ["ugi", "slice"])
    start = latest_of([F.col(f"start{k}"), *[F.when(F.col(f"lead{i}_{k}"), F.col(f"before{i}")) for i in range(1, k)]])
    return (scanned.where(is_step[k]).select(*IDENTITY, "ugi", "ip", "src", "time", start.alias("start_time"))
            .where(F.col("time") - F.col("start_time") <= F.lit(duration_ms(within))))
