"""Who used a name node while it was overloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.records import IDENTITY

MINUTE_MS, HOUR_MS = 60_000, 3_600_000


def overload_periods(saturation: DataFrame) -> DataFrame:
    """``host, overload_start_ms, overload_end_ms`` from the minutes of ``namenode_rpc_saturation``.

    A period starts at an overloaded minute that is the first or follows a
    calm one.  It ends with the next calm minute or, without one, after the
    last overloaded minute.  Minutes that are neither are ignored.
    """
    known = saturation.where(F.col("overloaded").isNotNull()).select("host", "minute_start_ms", "overloaded")
    order = Window.partitionBy("host").orderBy("minute_start_ms")
    calm = F.when(~F.col("overloaded"), F.col("minute_start_ms"))
    starts = F.col("overloaded") & ~F.coalesce(F.lag("overloaded").over(order), F.lit(False))
    marked = known.select(
        "*", F.when(starts, F.col("minute_start_ms")).alias("start"),
        F.min(calm).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("next_calm"))
    periods = marked.select("*", F.max("start").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("overload_start_ms"))
    return (periods.where("overloaded").groupBy("host", "overload_start_ms")
            .agg(F.coalesce(F.min("next_calm"), F.max("minute_start_ms") + MINUTE_MS).alias("overload_end_ms")))


def users_during_overload(audit: DataFrame, periods: DataFrame) -> DataFrame:
    """Per overload and identity, its actions on the name node then, and their share of all actions in the overload.

    ``audit`` has the ``host`` whose log holds the event.  Periods and events
    meet by host and hour, so a long period is no single task's work.  Copies of
    a record count once.
    """
    hour = lambda ms: F.floor(ms / F.lit(HOUR_MS))
    spread = periods.select("*", F.explode(F.sequence(
        hour(F.col("overload_start_ms")), hour(F.col("overload_end_ms") - 1))).alias("hour"))
    events = audit.select(*IDENTITY, "host", "time", "ugi", hour(F.col("time")).alias("hour"))
    inside = events.join(spread, ["host", "hour"]).where(
        (F.col("time") >= F.col("overload_start_ms")) & (F.col("time") < F.col("overload_end_ms")))
    period = ["host", "overload_start_ms", "overload_end_ms"]
    counts = inside.dropDuplicates(IDENTITY).groupBy(*period, "ugi").agg(F.count(F.lit(1)).alias("actions"))
    return counts.select(*period, "ugi", "actions",
                         (F.col("actions") / F.sum("actions").over(Window.partitionBy(*period))).alias("share"))
