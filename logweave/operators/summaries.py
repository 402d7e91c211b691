"""Hourly summaries of file-system use that answer questions about any span of hours.

A summary is one row per hour: a count and four sketches of bounded size, whatever
the number of events.  Sketches of several hours merge into one, so distinct
users and paths, the busiest users and the delay of events are known for any
range of hours without the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.timecols import window_start_ms

HOUR_MS = 3_600_000
DISTINCT_BITS = 14  # 16,384 registers: distinct counts are off by 0.8 % (one standard error)
RANKED_USERS = 16_384  # tracked per summary: counts are off by at most a few ten-thousandths of all actions
LAG_DETAIL = 800  # ranks of quantiles are off by under half a percent


def hourly_summaries(audit: DataFrame) -> DataFrame:
    """One summary per UTC hour of event time; ``audit`` has the ``arrival_time`` of its records."""
    return audit.groupBy(window_start_ms(F.col("time"), HOUR_MS).alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("actions"),
        F.hll_sketch_agg("ugi", DISTINCT_BITS).alias("users"), F.hll_sketch_agg("src", DISTINCT_BITS).alias("paths"),
        F.kll_sketch_agg_bigint(F.unix_millis("arrival_time") - F.col("time"), LAG_DETAIL).alias("lags"),
        F.expr(f"approx_top_k_accumulate(ugi, {RANKED_USERS})").alias("busiest"))


def merge_summaries(summaries: DataFrame, span: Column, alias: str) -> DataFrame:
    """One summary for each value of ``span``.

    With ``hour_start_ms`` as the span it joins the summaries of late events to
    those of their hours; with a day or a constant it answers for that time.
    """
    return summaries.groupBy(span.alias(alias)).agg(
        F.sum("actions").alias("actions"), F.hll_union_agg("users").alias("users"),
        F.hll_union_agg("paths").alias("paths"), F.kll_merge_agg_bigint("lags", LAG_DETAIL).alias("lags"),
        F.expr(f"approx_top_k_combine(busiest, {RANKED_USERS})").alias("busiest"))


def summary_answers(summaries: DataFrame, k: int = 10) -> DataFrame:
    """What summaries say: actions, distinct users and paths, the 95th percentile of lag and the ``k`` busiest users."""
    kept = [c for c in summaries.columns if c not in ("actions", "users", "paths", "lags", "busiest")]
    return summaries.select(
        *kept, "actions", F.hll_sketch_estimate("users").alias("users"), F.hll_sketch_estimate("paths").alias("paths"),
        F.kll_sketch_get_quantile_bigint("lags", F.lit(0.95)).alias("lag_p95_ms"),
        F.transform(F.expr(f"approx_top_k_estimate(busiest, {k})"), lambda x: x["item"]).alias("top_users"))
