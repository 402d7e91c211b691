"""Render random events into log lines, parse them back, get the same values."""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from records import envelope, record_rows, records
from logweave.operators import metrics as M

AUDIT_PATH = "/var/log/hadoop/hdfs/hdfs-audit.log"
# Value text: no blanks at the ends, no '=' or line breaks or tabs inside.
SAFE = st.characters(blacklist_characters="=\t\r\n\u0085  ", blacklist_categories=("Cs",))
VALUE = st.text(SAFE, min_size=1, max_size=12).map(str.strip).filter(bool)
WORD = st.text(st.sampled_from("abcdefghijklmnopqrstuvwxyzABCDEFGHIJ0123456789_"), min_size=1, max_size=10)

event = st.fixed_dictionaries({
    "stamp": st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2100, 1, 1)),
    "millis_digits": st.integers(1, 3),
    "allowed": st.booleans(),
    "allowed_case": st.sampled_from([str.lower, str.upper, str.title]),
    "ugi": VALUE, "ip": WORD, "cmd": WORD, "src": VALUE, "dst": VALUE, "perm": VALUE, "proto": WORD,
    "sep": st.sampled_from(["\t", "  ", " \t"]),
})


def render(e):
    ms = str(e["stamp"].microsecond // 1000).zfill(3)[: e["millis_digits"]]
    header = e["stamp"].strftime("%Y-%m-%d %H:%M:%S") + f",{ms} [7] - INFO [IPC Server handler 1 on 8020:FSNamesystem.audit@?] - "
    fields = [f"allowed={e['allowed_case'](str(e['allowed']).lower())}", f"ugi={e['ugi']}", f"ip=/{e['ip']}",
              f"cmd={e['cmd']}", f"src={e['src']}", f"dst={e['dst']}", f"perm={e['perm']}", f"proto={e['proto']}"]
    return header + e["sep"].join(fields), int(ms)


pairs = st.lists(st.tuples(WORD, st.one_of(st.integers(-10**12, 10**12).map(str), WORD)), min_size=1, max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(pairs, min_size=1, max_size=10))
def test_metric_lines_round_trip(spark, lines):
    messages = [f"1772409600000 rec.Name: " + ", ".join(f"{k}={v}" for k, v in p) for p in lines]
    rec = records(spark, record_rows([envelope(m, path="/x/hadoop-metrics-datanode.out") for m in messages],
                                     topic="hdfs_jmx"))
    samples = M.metric_samples(M.metric_records_from_records(rec)).orderBy("offset", "pos").collect()
    want = [(k, v) for p in lines for k, v in p]
    assert [(r["name"], r["text"]) for r in samples] == want
    for r in samples:
        is_number = re.fullmatch(r"[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)", r["text"])
        assert r["number"] == (float(r["text"]) if is_number else None)


def test_bulk_lines_pair_action_and_source(spark, data_dir):
    from logweave.operators.service import DOCUMENT_FIELDS
    from logweave.plans import delivery, service
    base = f"{data_dir}/sf0.001"
    lines = [r["line"] for r in delivery.search_bulk_ndjson(spark, base).collect()]
    docs = {(r["topic"], r["partition"], r["offset"]): r.asDict()
            for r in service.search_documents(spark, base).collect()}
    assert len(lines) == 2 * len(docs)
    for action, source in zip(lines[0::2], lines[1::2]):
        meta = json.loads(action)["index"]
        topic, partition, offset = meta["_id"].rsplit("/", 2)
        doc = docs[(topic, int(partition), int(offset))]
        assert meta["_index"] == "log_test"
        assert json.loads(source) == {k: doc[k] for k in DOCUMENT_FIELDS}


def test_backfill_folders_hold_the_typed_tables(spark, data_dir):
    from logweave.plans import audit, delivery, metrics, records as record_q, service
    base = f"{data_dir}/sf0.001"
    counts = {r["dataset"]: r["rows"] for r in delivery.archive_backfill(spark, base).collect()}
    assert counts == {
        "service_logs": service.service_logs(spark, base).count(),
        "audit_events": audit.audit_events(spark, base).count(),
        "datanode_flush": metrics.datanode_flush(spark, base).count(),
        "rejects": record_q.validate_records(spark, base).count(),
    }


def test_backfill_in_small_batches_gives_the_same_tables(spark, data_dir, tmp_path):
    from logweave.plans import delivery
    from logweave.sources.records import RECORD_TABLES
    base = f"{data_dir}/sf0.001"
    for table in RECORD_TABLES:
        spark.read.parquet(f"{base}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    counts = delivery.archive_backfill(spark, str(tmp_path), batch_bytes=1)
    assert len({f.split("batch_id=")[1].split("/")[0] for f in counts.inputFiles()}) == 3
    assert sorted(counts.collect()) == sorted(delivery.archive_backfill(spark, base).collect())


def test_indexing_again_leaves_the_same_documents(spark, data_dir, tmp_path):
    from logweave.plans import service
    from logweave.sinks import writers
    docs = service.search_documents(spark, f"{data_dir}/sf0.001")
    writers.write_search_files(docs, str(tmp_path / "index"))
    once = sorted(map(repr, writers.read_search_files(spark, str(tmp_path / "index")).collect()))
    writers.write_search_files(docs, str(tmp_path / "index"))
    assert once and sorted(map(repr, writers.read_search_files(spark, str(tmp_path / "index")).collect())) == once


THREAD = st.text(st.characters(blacklist_characters="\r\n\u0085  ", blacklist_categories=("Cs",)),
                 min_size=1, max_size=20).filter(lambda t: "@" not in t and not t.endswith(" "))
CLASS = st.text(st.sampled_from("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789.$_"),
                min_size=1, max_size=20)

service_line = st.fixed_dictionaries({
    "stamp": st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2100, 1, 1)),
    "millis_digits": st.integers(1, 3),
    "start": st.integers(0, 10**15),
    "level": st.sampled_from(["INFO", "WARN", "ERROR", "DEBUG", "FATAL", "TRACE"]),
    "thread": THREAD,
    "cls": CLASS,
    "line": st.one_of(st.integers(0, 99999).map(str), st.just("?"), st.just("")),
    "first": st.text(st.characters(blacklist_characters="\r\n", blacklist_categories=("Cs",)), max_size=30),
    "rest": st.lists(st.text(st.characters(blacklist_characters="\r\n", blacklist_categories=("Cs",)), max_size=20),
                     max_size=3),
    "newline": st.sampled_from(["\n", "\r\n"]),
    "junk": st.sampled_from(["", "﻿", "[stdout] "]),
})


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(service_line, min_size=1, max_size=25))
def test_service_lines_round_trip(spark, lines):
    from logweave.operators.service import service_logs_from_records

    def render(e):
        ms = str(e["stamp"].microsecond // 1000).zfill(3)[: e["millis_digits"]]
        date = e["stamp"].strftime("%Y-%m-%d %H:%M:%S") + "," + ms
        extra = "".join(e["newline"] + r for r in e["rest"])
        head = f"{e['junk']}{date} [{e['start']}] - {e['level']} [{e['thread']}:{e['cls']}@{e['line']}] - "
        return head + e["first"] + extra, date, extra

    rendered = [render(e) for e in lines]
    rec = records(spark, record_rows([envelope(m) for m, _, _ in rendered]))
    rows = service_logs_from_records(rec).orderBy("offset").collect()
    assert len(rows) == len(lines)
    for e, (_, date, extra), row in zip(lines, rendered, rows):
        assert row["date"] == date and row["start_time"] == e["start"] and row["level"] == e["level"]
        # The class is the text after the last colon of the bracket.
        thread = f"{e['thread']}:{e['cls']}".rsplit(":", 1)[0]
        assert (row["thread_name"], row["class_name"], row["line_number"]) == (thread, e["cls"], e["line"])
        assert row["information"] == e["first"] and row["extra_information"] == extra
