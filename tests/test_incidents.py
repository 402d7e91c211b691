"""Alerts and error context from streams of several files, with restarts, copies and late records."""

import datetime as dt
import random
import tempfile

from records import T0, envelope, records
from logweave.operators.envelopes import decode_envelopes
from logweave.operators.metrics import jvm_gc_metrics, metric_records
from logweave.operators.service import service_logs_from_records
from logweave.sinks.writers import publish_stream
from logweave.sources.records import read_records_stream
from logweave.streaming import incidents as IN


def line(offset, minutes, host="h1", name="a.B", level="ERROR", topic="hdfs_log"):
    """A log record that arrives when it is logged."""
    at = T0 + dt.timedelta(minutes=minutes)
    message = f"{at:%Y-%m-%d %H:%M:%S},000 [1] - {level} [main:{name}@7] - text {offset}"
    return (topic, 0, offset, at, None, envelope(message, host))


def sample(offset, minutes, host="h1"):
    at = T0 + dt.timedelta(minutes=minutes)
    ms = int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return ("hdfs_jmx", 0, offset, at, None, envelope(f"{ms} jvm.JvmMetrics: GcCount={offset}, MemHeapUsedM=1.5", host))


def write(spark, rows, folder, part):
    records(spark, rows).coalesce(1).write.parquet(f"{folder}/part{part}")


def run_alerts(spark, folder):
    stream = read_records_stream(spark, f"{folder}/part*", maxFilesPerTrigger=1)
    alerts = IN.error_alerts(service_logs_from_records(stream, keep=["arrival_time"]), "30 minutes")
    with IN.keyed_state(spark):
        publish_stream(IN.as_messages(alerts), "t", f"{folder}/checkpoint", path=f"{folder}/topic",
                       available_now=True).awaitTermination()
    return sorted(r["offset"] for r in IN.from_messages(spark.read.parquet(f"{folder}/topic"), IN.ALERT_SCHEMA).collect())


def test_alerts_over_files_and_a_restart(spark):
    pick = random.Random(1)
    minutes = sorted(pick.uniform(0, 400) for _ in range(90))
    rows = [line(i, m, pick.choice(["h1", "h2"]), pick.choice(["a.B", "a.C"]), pick.choice(["ERROR", "FATAL", "WARN"]))
            for i, m in enumerate(minutes)]
    want, latest = [], {}
    for i, row in enumerate(rows):
        key = (row[5].split('"host": ')[1], "a.B" in row[5])
        if "WARN" not in row[5] and (key not in latest or row[3] >= latest[key] + dt.timedelta(minutes=30)):
            latest[key] = row[3]
            want.append(i)
    folder = tempfile.mkdtemp(prefix="alerts-")
    shuffled = rows[:40]
    pick.shuffle(shuffled)
    write(spark, shuffled, folder, 0)
    write(spark, rows[30:60], folder, 1)  # an overlapping export repeats ten records
    first = run_alerts(spark, folder)
    assert first == [i for i in want if i < 60]
    write(spark, rows[60:], folder, 2)
    assert run_alerts(spark, folder) == want
    assert run_alerts(spark, folder) == want  # nothing new: no alert is repeated


def context_pairs(spark, lines, samples):
    return IN.error_context(service_logs_from_records(lines, "UTC"), jvm_gc_metrics(metric_records(decode_envelopes(samples))))


def test_context_over_files_equals_a_batch_join(spark):
    pick = random.Random(2)
    lines = [line(i, pick.uniform(0, 120), pick.choice(["h1", "h2"])) for i in range(40)] + [line(90, 60), line(91, 50)]
    samples = [sample(i, pick.uniform(0, 120), pick.choice(["h1", "h2"])) for i in range(60)]
    samples += [sample(90, 70), sample(91, 50), sample(92, 70.001)]  # ten minutes away, at once, and just too far
    folder = tempfile.mkdtemp(prefix="context-")
    for part in range(3):  # in no order of time: late records join what came before
        write(spark, lines[part::3] + lines[:2], f"{folder}/lines", part)
        write(spark, samples[part::3] + samples[:2], f"{folder}/samples", part)
    streams = [read_records_stream(spark, f"{folder}/{name}/part*", maxFilesPerTrigger=1) for name in ("lines", "samples")]
    publish_stream(IN.as_messages(context_pairs(spark, *streams)), "t", f"{folder}/checkpoint", path=f"{folder}/topic",
                   available_now=True).awaitTermination()
    got = IN.from_messages(spark.read.parquet(f"{folder}/topic"), IN.CONTEXT_SCHEMA).collect()
    batch = context_pairs(spark, records(spark, lines + lines[:2]), records(spark, samples + samples[:2])).collect()
    assert sorted(map(str, got)) == sorted(map(str, batch))
    plain = {(a[2], b[2]) for a in lines for b in samples if a[5].split('"host": ')[1] == b[5].split('"host": ')[1]
             and abs(a[3].replace(microsecond=0) - b[3].replace(microsecond=b[3].microsecond // 1000 * 1000))
             <= dt.timedelta(minutes=10)}
    assert {(r["offset"], r["sample_offset"]) for r in got} == plain and len(got) == len(plain)
    assert (90, 90) in plain and (91, 91) in plain and (90, 92) not in plain
