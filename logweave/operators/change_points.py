"""When did a data node's flush times change for good?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.timecols import duration_ms
from logweave.operators.records import IDENTITY
from logweave.operators.sequence import with_totals_before


def lasting_flush_slowdowns(flush: DataFrame, span: str = "1 day", factor: float = 1.5,
                            slice_width: str = "1 hour") -> DataFrame:
    """Per host, the time that best splits its mean flush times in two, and whether it is slower since.

    ``flush`` has flush rows with their shipping ``host``.  The best split
    leaves the least squared differences from the means of its two sides, each
    of which must reach over ``span``; of equal ones the earliest counts.
    ``slowed`` says whether the later mean is at least ``factor`` times the
    earlier.  Samples without a finite flush time are left out and copies of a
    record count once.  A single spike moves a mean little over a day, so it is
    no slowdown.
    """
    value = F.col("flush_nanos_avg_time")
    samples = (flush.where(F.col("has_flush_nanos_avg_time") & (F.abs(value) < F.lit(float("inf"))))
               .select(*IDENTITY, "host", "timestamp", value.alias("value")).dropDuplicates(IDENTITY))
    hosts = samples.groupBy("host").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.min("value").alias("least"))
    # Times are measured from the host's least one, so sums are exactly zero when all are equal.
    moments = (samples.join(hosts, "host").groupBy("host", "timestamp", "first", "last", "least")
               .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("value") - F.col("least")).alias("total")))
    before = with_totals_before(moments, ["host"], ["timestamp"], F.floor(F.col("timestamp") / F.lit(duration_ms(slice_width))),
                                ["n", "total"])
    whole = moments.groupBy("host").agg(F.sum("n").alias("all"), F.sum("total").alias("sum"))
    reach = F.lit(duration_ms(span))
    split = before.join(whole, "host").where((F.col("timestamp") - F.col("first") >= reach) & (F.col("last") - F.col("timestamp") >= reach))
    left, right = F.col("n_before"), F.col("all") - F.col("n_before")
    rest = F.col("sum") - F.col("total_before")
    # The greater this is, the less remains of the squared differences.
    explained = F.col("total_before") ** 2 / left + rest ** 2 / right
    best = split.select("host", F.struct(
        explained.alias("explained"), (-F.col("timestamp")).alias("before"),
        (F.col("least") + F.col("total_before") / left).alias("mean_before"),
        (F.col("least") + rest / right).alias("mean_after")).alias("split")).groupBy("host").agg(F.max("split").alias("split"))
    return best.select("host", (-F.col("split.before")).alias("change_ms"), "split.mean_before", "split.mean_after",
                       (F.col("split.mean_after") >= factor * F.col("split.mean_before")).alias("slowed"))
