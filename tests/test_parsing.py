"""Format rules of envelopes, log headers, audit bodies and metric lines, on hand-built rows."""

import pytest
from pyspark.sql import functions as F

from records import envelope, record_rows, records
from logweave.operators import audit as A
from logweave.operators import envelopes as E
from logweave.operators import metrics as M
from logweave.operators import service as S

H = "2024-01-31 10:00:00,123 [42] - WARN"
AUDIT_PATH = "/var/log/hadoop/hdfs/hdfs-audit.log"
BODY = "allowed=true\tugi=u1 (auth:SIMPLE)\tip=/10.0.0.1\tcmd=open\tsrc=/a\tdst=null\tperm=null\tproto=rpc"


def service_row(spark, message):
    rows = S.service_logs_from_records(records(spark, record_rows([envelope(message)]))).collect()
    return rows[0] if rows else None


def test_envelope_errors(spark):
    # Made-up envelopes, most of them deliberately broken.
    values = [
        envelope("m", **{"@timestamp": "x", "beat": {"a": 1}}),
        '{"message": "m", "path": "p"}',
        '{"message": "m", "host": null, "path": "p"}',
        '{"message": "m", "host": 5, "path": "p"}',
        '{"message": "m", "host": {"a": 1}, "path": "p"}',
        None,
        '{"message": "m", "ho',
        "",
        "plain text",
        '"just a string"',
    ]
    got = [r["error"] for r in E.check_envelopes(records(spark, record_rows(values))).orderBy("offset").collect()]
    assert got == [None, "bad_envelope", "bad_envelope", "bad_envelope", "bad_envelope",
                   "bad_json", "bad_json", "bad_json", "bad_json", "bad_envelope"]


def test_envelope_values_are_decoded_exactly(spark):
    value = envelope(" Tab\there é ", host="", path="p")
    row = E.decode_envelopes(records(spark, record_rows([value]))).collect()[0]
    assert (row["message"], row["host"], row["path"]) == (" Tab\there é ", "", "p")


def test_topic_and_path_filters(spark):
    rows = []
    for i, topic in enumerate(["hdfs_log", "x_logs", "system_status", "catalog"]):
        rows += record_rows([envelope("m")], topic=topic, start_offset=i)
    kept = E.only_log_topics(E.decode_envelopes(records(spark, rows)))
    assert sorted(r["topic"] for r in kept.collect()) == ["hdfs_log", "x_logs"]
    paths = ["/a/hdfs-audit.log", "hdfs-audit.log", "/a/hdfs-audit.log/", "/a/hdfs-audit.log.1", "/a/rm-audit.log"]
    env = E.decode_envelopes(records(spark, record_rows([envelope("m", path=p) for p in paths])))
    assert sorted(r["path"] for r in E.only_audit_file(env).collect()) == sorted(paths[:3])


@pytest.mark.parametrize("message, expected", [
    (f"{H} [main:Store@77] - disk slow", ("main", "Store", "77", "disk slow", "")),
    (f"{H} [peer[id=1]/0:0:2181:Cnx$L@?] - up", ("peer[id=1]/0:0:2181", "Cnx$L", "?", "up", "")),
    (f"{H} [main:Store@] - boom\n\tat a.B", ("main", "Store", "", "boom", "\n\tat a.B")),
    (f"{H} [main:A@1] - saw [t:B@2] - inner", ("main", "A", "1", "saw [t:B@2] - inner", "")),
    (f"{H} [main:A@1] - one\r\ntwo", ("main", "A", "1", "one", "\r\ntwo")),
    (f"{H} [main:A@1] - \ntwo", ("main", "A", "1", "", "\ntwo")),
])
def test_service_header_fields(spark, message, expected):
    row = service_row(spark, message)
    assert (row["thread_name"], row["class_name"], row["line_number"], row["information"],
            row["extra_information"]) == expected
    assert row["date"] == "2024-01-31 10:00:00,123"
    assert row["start_time"] == 42 and row["level"] == "WARN"


def test_dirty_header_and_offset_label(spark):
    message = "junk 202401-31T10:00:00,5 [1] - INFO [m:A@1] - x"
    row = service_row(spark, message)
    assert row["date"] == "2024-01-31 10:00:00,5"
    doc = S.search_documents(S.service_logs_from_records(
        records(spark, record_rows([envelope(message)])))).collect()[0]
    assert doc["time"] == "2024-01-31 10:00:00,5+0800"


def test_service_event_time_reads_the_zone(spark):
    row = service_row(spark, f"{H} [main:A@1] - x")
    # 10:00:00.123 at +08:00 is 02:00:00.123 UTC.
    assert row["event_time"].isoformat() == "2024-01-31T02:00:00.123000"


def test_audit_feed_keeps_null_text(spark):
    import json
    rec = records(spark, record_rows([envelope(f"{H} [IPC:X@1] - {BODY}", path=AUDIT_PATH)], topic="hdfs_audit"))
    value = json.loads(A.audit_feed(A.audit_events_from_records(rec)).collect()[0]["value"])
    assert value == {"time": 1706695200123, "allowed": True, "ugi": "u1 (auth:SIMPLE)", "ip": "10.0.0.1",
                     "cmd": "open", "dst": "null", "perm": "null", "proto": "rpc"}


def metric_frame(spark, messages, path="/var/log/hadoop-metrics-datanode.out"):
    return records(spark, record_rows([envelope(m, path=path) for m in messages], topic="hdfs_jmx"))


def test_metric_samples(spark):
    rec = M.metric_records_from_records(metric_frame(spark, [
        "7 jvm.JvmMetrics: GcCountPS Scavenge=2, Max=-9.5E-7, SessionId=null, Addr=0.0.0.0:9866, bare,, x=a=b"]))
    rows = M.metric_samples(rec).orderBy("pos").collect()
    assert [(r["pos"], r["name"], r["text"], r["number"]) for r in rows] == [
        (0, "GcCountPSScavenge", "2", 2.0),
        (1, "Max", "-9.5E-7", -9.5e-7),
        (2, "SessionId", "null", None),
        (3, "Addr", "0.0.0.0:9866", None),
        (4, "bare", None, None),
        (6, "x", "a=b", None),
    ]


def test_counts_of_empty_input(spark):
    empty = A.audit_events_from_records(records(spark, []))
    assert A.action_count(empty).collect()[0]["actions"] == 0
    assert A.success_count(empty).collect()[0]["allowed_actions"] == 0
    assert A.command_counts(empty).collect() == []


def test_routes_label_only_listed_topics(spark):
    rows = (record_rows([envelope("m")], topic="hdfs_log")
            + record_rows([envelope("m")], topic="hdfs_audit", start_offset=1)
            + record_rows([envelope("m")], topic="unknown", start_offset=2))
    env = E.decode_envelopes(records(spark, rows))
    routes = {"running": ["hdfs_log"], "audit": ["hdfs_audit"]}
    got = sorted((r["topic"], r["family"]) for r in E.route_families(env, routes).collect())
    assert got == [("hdfs_audit", "audit"), ("hdfs_log", "running")]
    assert [r["topic"] for r in E.route_families(env, routes, "audit").collect()] == ["hdfs_audit"]


def test_counts_per_window_sum_to_totals(spark, data_dir):
    from logweave.plans.tables import audit_events_of
    events = audit_events_of(spark, f"{data_dir}/sf0.001")
    per_window = A.action_count(events, "1 hour").agg(F.sum("actions")).collect()[0][0]
    assert per_window == A.action_count(events).collect()[0][0]
    allowed = A.success_count(events, "1 hour").agg(F.sum("allowed_actions")).collect()[0][0]
    by_cmd = A.command_counts(events, "1 hour")
    assert by_cmd.columns == ["window_start_ms", "cmd", "n"]
    assert by_cmd.agg(F.sum("n")).collect()[0][0] == allowed == A.success_count(events).collect()[0][0]
    assert sorted(tuple(r) for r in by_cmd.collect()) == \
        sorted(tuple(r) for r in A.windowed_command_counts(events, "1 hour").collect())


def test_flush_rows_with_nan_reach_a_relational_table(spark):
    from logweave.plans.delivery import DERBY_DRIVER, derby_url, read_jdbc
    from logweave.sinks import writers as W
    rec = M.metric_records_from_records(metric_frame(spark, [
        "1 dfs.datanode: Hostname=dn1, FlushNanosNumOps=5, FlushNanosAvgTime=NaN",
        "2 dfs.datanode: Hostname=dn2, FlushNanosNumOps=6, FlushNanosAvgTime=2.5"]))
    url = derby_url()
    W.write_jdbc(W.flush_table_rows(M.datanode_flush(rec)), url, "jmx.jmx_hdfs",
                 column_types=W.FLUSH_TABLE_TYPES, driver=DERBY_DRIVER)
    W.write_jdbc(W.flush_table_rows(M.datanode_flush(rec)), url, "jmx.jmx_hdfs", driver=DERBY_DRIVER)
    rows = sorted(tuple(r) for r in read_jdbc(spark, url, "jmx.jmx_hdfs").collect())
    assert rows == [(1, "dn1", 5, None), (1, "dn1", 5, None), (2, "dn2", 6, 2.5), (2, "dn2", 6, 2.5)]
