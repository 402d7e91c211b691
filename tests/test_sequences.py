"""Bucketed ordered scans equal a plain per-key scan, also across bucket edges."""

import random

from pyspark.sql import functions as F

from logweave.operators import audit_analysis as AA
from logweave.operators import metric_analysis as MA
from logweave.operators.sequence import with_latest, with_previous, with_running_max_before


def make_events(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    offset = 0
    # A hot identity with steady activity spanning many hour buckets, and a few others.
    for user, count, spread in (("hive", 400, 200_000), ("u1", 30, 3_000_000), ("u2", 5, 60_000_000)):
        t = 1_772_409_600_000
        for _ in range(count):
            t += rnd.randint(0, spread)
            rows.append(("hdfs_audit", 0, offset, user, t))
            offset += 1
    rows.append(("hdfs_audit", 0, 0, "hive", rows[0][4]))  # a repeated copy of record 0
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, ugi string, time bigint")


def brute_sessions(rows, gap_ms):
    out = []
    by_user = {}
    for r in {(r["topic"], r["partition"], r["offset"]): r for r in rows}.values():
        by_user.setdefault(r["ugi"], []).append(r["time"])
    for user, times in by_user.items():
        times.sort()
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if t - last >= gap_ms:
                out.append((user, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((user, start, last, n))
    return sorted(out)


def test_sessions_equal_brute_force(spark):
    events = make_events(spark)
    for minutes in (1, 30, 600):
        got = sorted(tuple(r) for r in AA.user_activity_sessions(events, f"{minutes} minutes").collect())
        assert got == brute_sessions(events.collect(), minutes * 60_000)


def test_heartbeat_gaps_equal_brute_force(spark):
    events = make_events(spark).selectExpr("ugi AS host", "'r' AS record_name", "time AS timestamp")
    times = {}
    for r in events.collect():
        times.setdefault(r.host, set()).add(r.timestamp)
    want = sorted((host, "r", a, b, b - a) for host, found in times.items()
                  for a, b in zip(sorted(found), sorted(found)[1:]) if b - a > 60_000)
    assert want and sorted(tuple(r) for r in MA.metric_heartbeat_gaps(events).collect()) == want


def test_latest_value_across_buckets(spark):
    rnd = random.Random(3)
    rows = [("a" if i % 3 else "b", t, t if rnd.random() < 0.1 else None)
            for i, t in enumerate(sorted(rnd.sample(range(10_000), 300)))]
    df = spark.createDataFrame(rows, "k string, t bigint, v bigint").repartition(5)
    got = {r.t: r.latest for r in with_latest(df, ["k"], ["t"], F.floor(F.col("t") / 500), "v").collect()}
    for k, t, _ in rows:
        assert got[t] == max((v for key, at, v in rows if key == k and at <= t and v is not None), default=None)


def test_previous_value_across_buckets(spark):
    events = make_events(spark).dropDuplicates(["topic", "partition", "offset"])
    got = {r["offset"]: r["prev_time"] for r in with_previous(
        events, ["ugi"], ["time", "offset"], F.floor(F.col("time") / 600_000), ["time"]).collect()}
    rows = sorted(events.collect(), key=lambda r: (r["ugi"], r["time"], r["offset"]))
    want = {}
    for i, r in enumerate(rows):
        want[r["offset"]] = rows[i - 1]["time"] if i and rows[i - 1]["ugi"] == r["ugi"] else None
    assert got == want


def test_running_max_before(spark):
    rows = [(i, (i * 7919) % 1000) for i in range(300)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    got = {r["k"]: r["max_before"] for r in with_running_max_before(
        df, ["k"], F.floor(F.col("k") / 17), "v").collect()}
    best = None
    for k, v in rows:
        assert got[k] == best
        best = v if best is None else max(best, v)


def test_running_max_leaves_out_ties(spark):
    df = spark.createDataFrame([(1, 5), (1, 9), (2, 3), (2, 20), (3, 1)], "k bigint, v bigint")
    got = sorted((r.k, r.v, r.max_before) for r in with_running_max_before(df, ["k"], F.lit(0), "v").collect())
    assert got == [(1, 5, None), (1, 9, None), (2, 3, 9), (2, 20, 9), (3, 1, 20)]


def test_counter_deltas_treat_drops_as_restarts(spark):
    rows = [("hdfs_jmx", 0, i, "dn1", 1000 * i, v, True) for i, v in enumerate([5, 9, 9, 2, 4])]
    flush = spark.createDataFrame(rows, "topic string, partition int, offset bigint, hostname string, "
                                        "timestamp bigint, flush_nanos_num_ops bigint, has_flush_nanos_num_ops boolean")
    got = [r["delta"] for r in MA.flush_counter_deltas(flush, bucket="2 seconds").orderBy("offset").collect()]
    assert got == [None, 4, 0, 2, 2]
