"""Stream runs over several files agree with batch runs; restarts neither repeat nor skip."""

import datetime as dt
import json
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from records import envelope, record_rows, records
from logweave.operators import audit as A
from logweave.operators.audit import audit_events_from_records
from logweave.sources.records import read_records_stream, read_topics
from logweave.streaming import aggregates as G

AUDIT_PATH = "/var/log/hadoop/hdfs/hdfs-audit.log"


def audit_message(ts: dt.datetime, cmd="open", allowed="true"):
    stamp = ts.strftime("%Y-%m-%d %H:%M:%S,") + f"{ts.microsecond // 1000:03d}"
    return (f"{stamp} [1] - INFO [IPC:FSNamesystem.audit@1] - allowed={allowed}\tugi=u1 (auth:SIMPLE)"
            f"\tip=/10.0.0.1\tcmd={cmd}\tsrc=/a\tdst=null\tperm=null\tproto=rpc")


def audit_batches(n_files=3, per_file=20):
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    batches = []
    for f in range(n_files):
        values = []
        for i in range(per_file):
            ts = base + dt.timedelta(seconds=f * 100 + i * 3)
            values.append(envelope(audit_message(ts, cmd=["open", "create"][i % 2]), path=AUDIT_PATH))
        values.append("{broken")  # a malformed record in every file
        batches.append(record_rows(values, topic="hdfs_audit", start_offset=f * 1000))
    return batches


def write_file(spark, rows, folder, index):
    records(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{index}")


def folder_of_files(spark, batches, folder):
    for i, rows in enumerate(batches):
        write_file(spark, rows, folder, i)
    return folder


def stream_of(spark, folder):
    return read_records_stream(spark, f"{folder}/part*", maxFilesPerTrigger=1)


def feed_multiset(df):
    return sorted(json.dumps(json.loads(r["value"]), sort_keys=True) for r in df.collect())


def test_window_edges(spark):
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    values = [envelope(audit_message(base + dt.timedelta(milliseconds=ms)), path=AUDIT_PATH) for ms in (9999, 10000)]
    events = audit_events_from_records(records(spark, record_rows(values, topic="hdfs_audit")))
    starts = sorted(r["window_start_ms"] for r in A.windowed_command_counts(events).collect())
    assert starts[1] - starts[0] == 10_000


def test_update_mode_counts_late_rows_and_append_mode_drops_them(spark):
    work = tempfile.mkdtemp(prefix="counts-")
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    on_time = [envelope(audit_message(base + dt.timedelta(minutes=m)), path=AUDIT_PATH) for m in (0, 30, 60)]
    later = [envelope(audit_message(base + dt.timedelta(minutes=70)), path=AUDIT_PATH)]
    late = [envelope(audit_message(base), path=AUDIT_PATH)]  # belongs to the first window, arrives last
    src = f"{work}/in"
    write_file(spark, record_rows(on_time, topic="hdfs_audit"), src, 0)
    write_file(spark, record_rows(later, topic="hdfs_audit", start_offset=10), src, 1)
    # Spark drops a row as late against the watermark of the batch before,
    # so the late row comes two batches after the watermark passed it.
    write_file(spark, record_rows(late, topic="hdfs_audit", start_offset=20), src, 2)
    q = G.command_counts_stream(stream_of(spark, src), f"{work}/upd", f"{work}/ck1", "10 seconds", "2 hours", "update")
    q.awaitTermination()
    upd = {r["window_start_ms"]: r["n"] for r in G.latest_counts(spark.read.parquet(f"{work}/upd")).collect()}
    first_window = int(base.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert upd[first_window] == 2
    q = G.command_counts_stream(stream_of(spark, src), f"{work}/app", f"{work}/ck2", "10 seconds", "10 minutes", "append")
    q.awaitTermination()
    app = [(r["window_start_ms"], r["n"]) for r in spark.read.parquet(f"{work}/app").collect()]
    assert (first_window, 1) in app and (first_window, 2) not in app


def test_stream_dedup_keeps_one_copy(spark):
    work = tempfile.mkdtemp(prefix="dedup-")
    rows = record_rows([envelope("a"), envelope("b")])
    src = f"{work}/in"
    write_file(spark, rows, src, 0)
    write_file(spark, rows[:1], src, 1)  # an overlapping export repeats the first record
    q = G.dedup_stream(stream_of(spark, src), f"{work}/out", f"{work}/ck", "10 minutes")
    q.awaitTermination()
    assert spark.read.parquet(f"{work}/out").count() == 2


def test_publish_stream_writes_each_value_once(spark):
    from logweave.sinks import publish_stream
    work = tempfile.mkdtemp(prefix="publish-")
    src = f"{work}/in"
    rows = record_rows([envelope("a"), envelope("b")])
    write_file(spark, rows, src, 0)
    feed = stream_of(spark, src).select(F.col("value"))
    publish_stream(feed, "t", f"{work}/ck", path=f"{work}/topic", available_now=True).awaitTermination()
    write_file(spark, record_rows([envelope("c")], start_offset=5), src, 1)
    publish_stream(feed, "t", f"{work}/ck", path=f"{work}/topic", available_now=True).awaitTermination()
    got = sorted(r["value"] for r in spark.read.parquet(f"{work}/topic").collect())
    assert got == sorted([envelope("a"), envelope("b"), envelope("c")])


def test_latest_flush_state_keeps_the_newest_sample(spark):
    from logweave.operators.metrics import metric_records_from_records, datanode_flush
    work = tempfile.mkdtemp(prefix="latest-")
    path = "/var/log/hadoop-metrics-datanode.out"

    def rows(stamps, start):
        return record_rows([envelope(f"{ts} dfs.datanode: Hostname=dn1, FlushNanosNumOps={ts % 97}", path=path)
                            for ts in stamps], topic="hdfs_jmx", start_offset=start)

    src = f"{work}/in"
    write_file(spark, rows([1000, 3000], 0), src, 0)
    write_file(spark, rows([2000], 10), src, 1)  # a late, older sample
    flush = datanode_flush(metric_records_from_records(stream_of(spark, src)))
    G.latest_flush_stream(flush, f"{work}/out", f"{work}/ck").awaitTermination()
    current = G.current_rows(spark.read.parquet(f"{work}/out")).collect()
    assert [(r["hostname"], r["timestamp"], r["offset"]) for r in current] == [("dn1", 3000, 1)]


def test_topics_stream_from_a_table_file(spark, data_dir):
    path = f"{data_dir}/sf0.001/audit_log_records.parquet"
    work = tempfile.mkdtemp(prefix="topics-")
    (read_topics(spark, ["hdfs_audit"], path, stream=True).writeStream.format("parquet")
     .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start(f"{work}/out").awaitTermination())
    batch = read_topics(spark, ["hdfs_audit"], path)
    assert spark.read.parquet(f"{work}/out").exceptAll(batch).count() == 0
    assert spark.read.parquet(f"{work}/out").count() == batch.count()
