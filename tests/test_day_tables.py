"""Loading an archive by arrival day gives the same tables however often and in whatever parts it is done."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from records import T0, envelope, records as made_records
from logweave.plans.tables import AUDIT, JMX, SERVICE, records
from logweave.sinks.day_tables import arrival_days, arrived_on, load_arrival_day

NAMES = ("service_logs", "audit_events", "datanode_flush")


def content(spark, root):
    return {name: sorted(map(str, spark.read.parquet(f"{root}/{name}").collect())) for name in NAMES}


def test_days_in_parts_and_repeated(spark, data_dir):
    tables = [records(spark, f"{data_dir}/sf0.001", name) for name in (SERVICE, AUDIT, JMX)]
    late = envelope(f"{T0:%Y-%m-%d %H:%M:%S},000 [1] - INFO [main:a.B@7] - logged a day before it arrived")
    tables[0] = tables[0].union(made_records(spark, [("hdfs_log", 99, 0, T0 + dt.timedelta(days=1), None, late)]))
    days = arrival_days(*tables)[:3]
    once, parts = (tempfile.mkdtemp(prefix="days-") for _ in range(2))
    for day in days:
        load_arrival_day(*tables, once, day)
    half = F.pmod(F.xxhash64("offset"), F.lit(2)) == 0
    for day in (days[2], days[0]):  # newest first, and only some of the records
        load_arrival_day(*[t.where(half) for t in tables], parts, day)
    for day in days:
        load_arrival_day(*tables, parts, day)
    want = content(spark, once)
    assert content(spark, parts) == want
    load_arrival_day(*tables, once, days[1])
    assert content(spark, once) == want
    logs = spark.read.parquet(f"{once}/service_logs")
    assert logs.where("event_day < arrival_day").count() > 0  # late records are in their own day
    assert logs.where(F.col("event_day") != F.to_date("event_time")).count() == 0


def test_records_of_a_day_are_shared_out_before_parsing(spark):
    rows = [("hdfs_log", 0, i, T0 + dt.timedelta(days=i % 2), None, "") for i in range(200)]
    table = made_records(spark, rows + rows[:50]).coalesce(1)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # so few rows would be put together again
    try:
        found = arrived_on(table, T0.date()).select("offset", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r.offset for r in found) == sorted([*range(0, 200, 2), *range(0, 50, 2)])
    assert len({r.task for r in found}) > 1
    assert len({(r.offset, r.task) for r in found}) == 100  # copies stay together
