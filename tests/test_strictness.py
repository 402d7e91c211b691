"""Malformed input that is easily taken for well-formed."""

import time

import pytest
from pyspark.sql import functions as F

from records import envelope, record_rows, records
from logweave.functions.metricpairs import double_text, long_text
from logweave.operators import envelopes as E
from logweave.operators.audit import audit_events_from_records
from logweave.operators.service import service_logs_from_records
from logweave.operators.yarn import yarn_audit_events_from_records
from logweave.plans.delivery import DERBY_DRIVER, derby_url, read_jdbc
from logweave.sinks.writers import FLUSH_TABLE_TYPES, flush_table_rows, write_jdbc

HEADER = "2026-03-02 10:00:00,5 [1] - INFO [main:a.B@7] - "


def test_nothing_may_follow_the_json_object(spark):
    # Made-up damaged envelopes.
    good = envelope("text")
    bad = [good + " junk", good + good, good + "}", good + ',"end"', good + ',"end",null', "", "[", good + ",",
           good + ',"end"] junk', good + ",1] junk", good + "] junk"]
    checked = E.check_envelopes(records(spark, record_rows([good, *bad])))
    errors = [r.error for r in checked.orderBy("offset").collect()]
    assert errors == [None] + ["bad_json"] * len(bad)


def test_a_header_with_an_impossible_time_does_not_hide_a_valid_one(spark):
    for stamp in ("2026-13-01 10:00:00,1", "2026-03-32 10:00:00,1", "2026-03-02 24:00:00,1", "2026-03-02 10:60:00,1"):
        message = HEADER.replace("2026-03-02 10:00:00,5", stamp) + HEADER + "hello"
        row = service_logs_from_records(records(spark, record_rows([envelope(message)], topic="hdfs_log"))).first()
        assert row is not None and row.information == "hello"
        alone = HEADER.replace("2026-03-02 10:00:00,5", stamp) + "hello"
        assert service_logs_from_records(records(spark, record_rows([envelope(alone)], topic="hdfs_log"))).count() == 0


def test_a_header_inside_an_impossible_one_is_found(spark):
    message = "2026-99-02 10:00:00,1 [1] - INFO [main: " + HEADER + "hello"
    row = service_logs_from_records(records(spark, record_rows([envelope(message)], topic="hdfs_log"))).first()
    assert row is not None and row.information == "hello" and row.class_name == "a.B"


def test_long_runs_of_blanks_are_read_quickly(spark):
    path = "/var/log/hadoop/hdfs/hdfs-audit.log"
    fields = "allowed=true ugi=u  v ip=/1 cmd=open src=/a{} dst=null perm=null proto=rpc"
    lines = [HEADER + fields.format(" " * 100_000), HEADER + fields.format(" " * 100_000 + "b"),
             HEADER + "allowed=true ugi=u" + " " * 100_000]
    table = records(spark, record_rows([envelope(m, path=path) for m in lines], topic="hdfs_audit"))
    audit_events_from_records(table).count()
    start = time.monotonic()
    found = audit_events_from_records(table).orderBy("offset").collect()
    assert time.monotonic() - start < 3
    assert [(r.ugi, len(r.src)) for r in found] == [("u  v", 2), ("u  v", 100_003)]


def test_a_long_open_bracket_is_read_quickly(spark):
    line = HEADER.split("main")[0] + "a:" * 50_000
    table = records(spark, record_rows([envelope(line)], topic="hdfs_log"))
    service_logs_from_records(table).count()
    start = time.monotonic()
    assert service_logs_from_records(table).count() == 0
    assert time.monotonic() - start < 5


def test_a_line_break_is_no_part_of_a_number(spark):
    row = spark.createDataFrame([("5\n", "5")], "a string, b string").select(
        long_text(F.col("a")), double_text(F.col("a")), long_text(F.col("b")), double_text(F.col("b"))).first()
    assert tuple(row) == (None, None, 5, 5.0)


def test_routing_takes_any_number_of_topics(spark):
    table = E.decode_envelopes(records(spark, record_rows([envelope("x")], topic="t19999")))
    routes = spark.range(20_000).select(F.concat(F.lit("t"), "id").alias("topic"), F.lit("audit").alias("family"))
    assert [r.family for r in E.route_families(table, routes).collect()] == ["audit"]


def test_requests_without_an_address_are_audit_events(spark):
    # A made-up container allocation.
    line = HEADER + "USER=u1\tOPERATION=AM Allocated Container\tTARGET=SchedulerApp\tRESULT=SUCCESS\tAPPID=application_1"
    table = records(spark, record_rows([envelope(line, path="/var/log/rm-audit.log")], topic="yarn_audit"))
    row = yarn_audit_events_from_records(table).first()
    assert (row.user, row.ip, row.operation, row.app_id) == ("u1", None, "AM Allocated Container", "application_1")


def test_long_host_names_reach_a_relational_table(spark):
    url = derby_url()
    flush = spark.createDataFrame([(1, "h" * 5000, 2, 0.5)],
                                  "timestamp long, hostname string, flush_nanos_num_ops long, flush_nanos_avg_time double")
    write_jdbc(flush_table_rows(flush), url, "hosts", column_types=FLUSH_TABLE_TYPES,
               driver=DERBY_DRIVER)
    assert read_jdbc(spark, url, "hosts").first().hostname == "h" * 5000
