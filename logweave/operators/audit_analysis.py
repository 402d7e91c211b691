"""Analyses of file-system audit events: who did what, when and from where.

All inputs are ``audit_events`` rows.  Counts use partial aggregation before
the shuffle.  Top-k reports rank inside each group with a window filtered to
the first k ranks, which Spark plans as a group limit applied on the map side
too, so a command with millions of users ships only k rows per task.
Distinct counts marked approximate use HyperLogLog sketches, whose partial
aggregates are mergeable and small.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timecols import duration_ms, window_start_ms
from logweave.operators.audit import only_allowed
from logweave.operators.records import IDENTITY
from logweave.operators.sequence import with_running_max_before

HOUR_MS = 3_600_000
# Sketch precision for approximate distinct counts: 2^12 registers, about
# 1.6% relative standard error; small sets are counted exactly.
HLL_LG_K = 12


def _count():
    return F.count(F.lit(1))


def allowed_actions_by_user(audit: DataFrame) -> DataFrame:
    """Allowed actions per (ugi, cmd)."""
    return only_allowed(audit).groupBy("ugi", "cmd").agg(_count().alias("n"))


def denied_actions_by_user(audit: DataFrame) -> DataFrame:
    """Denied actions per (ugi, ip): count, distinct commands and time span."""
    return (audit.where(~F.col("allowed"))
            .groupBy("ugi", "ip")
            .agg(_count().alias("denied"),
                 F.count_distinct("cmd").alias("commands"),
                 F.min("time").alias("first_time"),
                 F.max("time").alias("last_time")))


def top_k(counts: DataFrame, group: Sequence[str], count_col: str, tie_col: str, k: int) -> DataFrame:
    """Rows ranked 1..k per ``group`` by ``count_col`` descending then ``tie_col`` ascending."""
    order = [F.col(count_col).desc(), F.col(tie_col).asc()]
    if not group:
        # A global top-k: each task keeps its best k, then k x tasks rows are merged.
        best = counts.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return best.select(F.row_number().over(w).cast("int").alias("rank"), *counts.columns)
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = counts.select("*", F.row_number().over(w).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= F.lit(k))


def top_source_paths(audit: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` paths most often acted on by allowed actions."""
    counts = only_allowed(audit).groupBy("src").agg(_count().alias("n"))
    return top_k(counts, [], "n", "src", k).select("rank", "src", "n")


def top_users_per_command(audit: DataFrame, k: int = 3) -> DataFrame:
    """Per command, the ``k`` users with the most allowed actions."""
    counts = only_allowed(audit).groupBy("cmd", "ugi").agg(_count().alias("n"))
    return top_k(counts, ["cmd"], "n", "ugi", k).select("cmd", "rank", "ugi", "n")


def actions_by_client_ip(audit: DataFrame) -> DataFrame:
    """Per client address: all actions, allowed actions and distinct identities."""
    return (audit.groupBy("ip")
            .agg(_count().alias("actions"),
                 F.count_if(F.col("allowed")).alias("allowed_actions"),
                 F.count_distinct("ugi").alias("users")))


def _approx_distinct(col: str):
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))
    return F.greatest(F.round(estimate), F.lit(1)).cast("bigint")


def distinct_users_per_hour_approx(audit: DataFrame) -> DataFrame:
    """Per hour of ``time``: exact action count and an estimate of distinct identities."""
    return (audit.groupBy(window_start_ms(F.col("time"), HOUR_MS).alias("hour_start_ms"))
            .agg(_count().alias("actions"), _approx_distinct("ugi").alias("users")))


def distinct_paths_per_user_approx(audit: DataFrame) -> DataFrame:
    """Per identity: exact action count and an estimate of distinct source paths."""
    return (audit.groupBy("ugi")
            .agg(_count().alias("actions"), _approx_distinct("src").alias("paths")))


def user_first_last_seen(audit: DataFrame) -> DataFrame:
    """Per identity: first and last action time, actions and allowed actions."""
    return (audit.groupBy("ugi")
            .agg(F.min("time").alias("first_time"),
                 F.max("time").alias("last_time"),
                 _count().alias("actions"),
                 F.count_if(F.col("allowed")).alias("allowed_actions")))


def denied_action_bursts(audit: DataFrame, width: str = "10 minutes", threshold: int = 3) -> DataFrame:
    """Identity and window pairs with at least ``threshold`` refused actions.

    A burst of refusals points at a misconfigured job or at probing.  Windows
    are ``[s, s+width)`` of the logged time; repeats count each time.
    """
    width_ms = duration_ms(width)
    return (audit.where(~F.col("allowed"))
            .groupBy("ugi", window_start_ms(F.col("time"), width_ms).alias("window_start_ms"))
            .agg(_count().alias("denied"), F.count_distinct("cmd").alias("commands"),
                 F.count_distinct("ip").alias("addresses"))
            .where(F.col("denied") >= F.lit(threshold)))


CHANGE_COMMANDS = ("rename", "delete", "setPermission", "setOwner")


def audit_change_trail(audit: DataFrame, commands: Iterable[str] = CHANGE_COMMANDS) -> DataFrame:
    """Changing actions (allowed or not), one row per record identity."""
    return (audit.where(F.col("cmd").isin(list(commands)))
            .dropDuplicates(IDENTITY)
            .select("topic", "partition", "offset", "time", "allowed", "ugi", "ip", "cmd",
                    "src", "dst", "perm"))


def user_activity_sessions(audit: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions per identity separated by at least ``gap`` of inactivity.

    Copies of a record count once.  Events of one identity in the same slot of
    ``gap`` width always share a session, so they are counted per slot first;
    only slots are then put in order, and their number depends on the time
    span, not on how busy an identity is.
    """
    gap_ms = duration_ms(gap)
    events = audit.select("topic", "partition", "offset", "ugi", "time").distinct()
    slots = (events.groupBy("ugi", F.floor(F.col("time") / F.lit(gap_ms)).alias("slot"))
             .agg(F.min("time").alias("first"), F.max("time").alias("last"), _count().alias("n")))
    order = Window.partitionBy("ugi").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(order) >= F.lit(gap_ms), F.lit(True))
    numbered = slots.withColumn("opens", opens).withColumn("session", F.count_if("opens").over(order))
    return (numbered.groupBy("ugi", "session")
            .agg(F.min("first").alias("session_start_ms"), F.max("last").alias("session_last_ms"),
                 F.sum("n").alias("actions"))
            .drop("session"))


def directories(path: Column) -> Column:
    """The directories a path lies in, from ``/`` down; none unless it starts with ``/``."""
    parts = F.filter(F.split(path, "/"), lambda part: part != F.lit(""))
    depths = F.sequence(F.lit(0), F.greatest(F.size(parts) - F.lit(1), F.lit(0)))
    above = F.transform(depths, lambda n: F.concat(F.lit("/"), F.array_join(F.slice(parts, 1, n), "/")))
    return F.when(path.startswith("/"), above).otherwise(F.array().cast("array<string>"))


def directory_activity(audit: DataFrame) -> DataFrame:
    """Per directory: permitted actions at any depth below it, their users and time span.

    Shows busy subtrees and data that nobody has touched for long.  An event
    counts once in each directory that its source or destination lies in;
    copies of a record count once.
    """
    events = only_allowed(audit).select("topic", "partition", "offset", "ugi", "time", "src", "dst").distinct()
    touched = F.array_union(directories(F.coalesce("src", F.lit(""))), directories(F.coalesce("dst", F.lit(""))))
    return (events.select("ugi", "time", F.explode(touched).alias("directory"))
            .groupBy("directory")
            .agg(_count().alias("actions"), F.count_distinct("ugi").alias("users"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time")))


def late_audit_events(audit: DataFrame, delay: str = "10 minutes", bucket: str = "1 second") -> DataFrame:
    """Events whose event time is behind the watermark when they arrive.

    Events are taken in arrival order (arrival time, partition, offset);
    the watermark of an event is the greatest event time among strictly
    earlier events minus ``delay``.  Needs ``arrival_time``.  The running
    maximum is computed per arrival ``bucket`` plus a prefix over buckets.
    """
    delay_ms, bucket_ms = duration_ms(delay), duration_ms(bucket)
    events = (audit.select("topic", "partition", "offset", "event_time", "arrival_time")
              .dropDuplicates(IDENTITY)
              .select("*", F.unix_micros("event_time").alias("__event_us"),
                      F.unix_micros("arrival_time").alias("__arrival_us")))
    slot = F.floor(F.col("__arrival_us") / F.lit(bucket_ms * 1000))
    marked = with_running_max_before(events, ["__arrival_us", "partition", "offset"], slot,
                                     "__event_us", alias="__max_before")
    watermark = F.col("__max_before") - F.lit(delay_ms * 1000)
    return (marked.where(F.col("__event_us") < watermark)
            .select("topic", "partition", "offset", "event_time", "arrival_time",
                    F.floor((watermark - F.col("__event_us")) / F.lit(1000)).cast("bigint")
                    .alias("lateness_ms")))
