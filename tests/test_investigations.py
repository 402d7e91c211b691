"""Follow-up reports equal plain scans over made-up events, also where these cross slices of time."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from records import T0, envelope, record_rows, records
from logweave.operators.action_chains import suspicious_action_sequences
from logweave.operators.change_points import lasting_flush_slowdowns
from logweave.operators.envelopes import decode_envelopes
from logweave.operators.overload import overload_periods, users_during_overload
from logweave.operators.stitching import stitched_service_logs
from logweave.operators.summaries import hourly_summaries, merge_summaries, summary_answers

HOUR = 3_600_000


def chains(rows, commands, within):
    """Latest start of a chain that ends with each row, by trying the commands backwards."""
    out = {}
    for user in {r[3] for r in rows}:
        mine = sorted((r for r in rows if r[3] == user), key=lambda r: (r[6], r[0], r[1], r[2]))

        def start(end, step):
            if mine[end][7] != commands[step]:
                return None
            if step == 0:
                return mine[end][6]
            return max((s for i in range(end) if (s := start(i, step - 1)) is not None), default=None)

        for i, r in enumerate(mine):
            if (s := start(i, len(commands) - 1)) is not None and r[6] - s <= within:
                out[r[2]] = s
    return out


@pytest.mark.parametrize("commands", [("a",), ("a", "b"), ("a", "b", "c"), ("b", "a", "b", "c")])
def test_action_chains(spark, commands):
    pick = random.Random(len(commands))
    rows = [("t", 0, i, pick.choice("uv"), "ip", "/x", pick.randrange(0, 40) * 15_000, pick.choice("abcd"), True)
            for i in range(45)]
    table = spark.createDataFrame(rows + rows[:9] + [("t", 0, 99, "u", "ip", "/x", 1, "a", False)],
                                  "topic string, partition int, offset long, ugi string, ip string, src string, time long, "
                                  "cmd string, allowed boolean")
    for within in ("2 minutes", "1 hour"):
        got = suspicious_action_sequences(table, commands, within).collect()
        want = chains(rows, commands, 120_000 if within == "2 minutes" else HOUR)
        assert {r["offset"]: r["start_time"] for r in got} == want and len(got) == len(want)


def test_a_trace_cut_into_records_equals_the_whole(spark):
    head = "2026-03-02 10:00:0{},5 [1] - ERROR [main:a.B@7] - failed"
    whole = [head.format(i) + "".join(f"\n\tat x.Y{j}" for j in range(i * 3)) for i in range(8)]
    parts = [part for text in whole for part in text.replace("\n\tat x.Y4", "\0\tat x.Y4").replace("\n\tat x.Y1", "\0\tat x.Y1")
             .split("\0")]
    # One line a minute, so the parts of a line fall into different slices of time.
    table = lambda texts: decode_envelopes(records(spark, record_rows([envelope(t) for t in texts], seconds=60)))
    columns = ["date", "information", "extra_information"]
    result = lambda texts: stitched_service_logs(table(texts), slice_width="1 minute").orderBy("date").select(*columns, "records")
    assert len(parts) > len(whole)
    got = result(["\tat lost.Fragment", *parts]).collect()
    assert [r[:3] for r in got] == [r[:3] for r in result(whole).collect()]
    assert sum(r["records"] for r in got) == len(parts)
    impossible = head.format(1).replace("03-02", "02-30")
    assert [r["records"] for r in result([whole[0], "more", impossible, "its text", "", whole[2]]).collect()] == [2, 1]


def test_users_during_overload(spark):
    pick = random.Random(4)
    minutes = [("n1", m * 60_000, pick.choice([True, True, False, None])) for m in range(0, 90) if m % 7]
    minutes += [("n2", 60_000, True), ("n2", 50 * HOUR, True), ("n3", 0, False)]  # one overload of two days
    events = [("t", 0, i, pick.choice(["n1", "n2", "n3", "n4"]), pick.randrange(0, 52 * HOUR if i % 2 else 2 * HOUR), pick.choice("uvw"))
              for i in range(500)]
    saturation = spark.createDataFrame(minutes, "host string, minute_start_ms long, overloaded boolean")
    table = spark.createDataFrame(events + events[:20], "topic string, partition int, offset long, host string, time long, ugi string")
    periods, begun = [], {}
    for host, at, over in sorted((m for m in minutes if m[2] is not None)):
        if over:
            begun.setdefault(host, at)
            last = at
        if host in begun and not over:
            periods.append((host, begun.pop(host), at))
        ends = {h: max(m[1] for m in minutes if m[0] == h and m[2]) + 60_000 for h in begun}
    periods += [(h, at, ends[h]) for h, at in begun.items()]
    want = Counter((*p, e[5]) for p in periods for e in events if e[3] == p[0] and p[1] <= e[4] < p[2])
    got = users_during_overload(table, overload_periods(saturation)).collect()
    assert {tuple(r)[:4]: r["actions"] for r in got} == want
    shares = defaultdict(float)
    for r in got:
        shares[r[:3]] += r["share"]
    assert all(abs(s - 1) < 1e-9 for s in shares.values())


def test_lasting_slowdowns(spark):
    pick = random.Random(3)
    rows, moments = [], range(0, 72 * HOUR, HOUR // 4)
    for at in moments:
        noise = pick.uniform(0.8, 1.2)
        rows += [("slow", at, noise * (3 if at >= 40 * HOUR else 1)), ("noisy", at, noise), ("same", at, 0.1),
                 ("spike", at, 50.0 if at == 30 * HOUR else noise), ("faster", at, noise * (1 if at >= 30 * HOUR else 3)),
                 ("short", at % (40 * HOUR), noise), ("slow", at, float("nan"))]
    table = spark.createDataFrame([("t", 0, i, *r, True) for i, r in enumerate(rows)] + [("t", 0, 0, *rows[0], True)],
                                  "topic string, partition int, offset long, host string, timestamp long, "
                                  "flush_nanos_avg_time double, has_flush_nanos_avg_time boolean")
    got = {r["host"]: r for r in lasting_flush_slowdowns(table).collect()}
    assert set(got) == {"slow", "noisy", "same", "spike", "faster"}
    assert [h for h, r in got.items() if r["slowed"]] == ["slow"] and got["slow"]["change_ms"] == 40 * HOUR
    assert got["faster"]["change_ms"] == 30 * HOUR and got["same"]["change_ms"] == 24 * HOUR
    scaled = lasting_flush_slowdowns(table.withColumn("flush_nanos_avg_time", F.col("flush_nanos_avg_time") * 1e6))
    assert {r["host"]: r["change_ms"] for r in scaled.collect()} == {h: r["change_ms"] for h, r in got.items()}


def test_summaries_answer_within_their_errors(spark):
    pick = random.Random(9)
    events = [(h * HOUR + pick.randrange(HOUR), f"u{int(pick.paretovariate(0.6)) % 3000}", f"/p{pick.randrange(20_000)}",
               int(pick.expovariate(1 / 5000))) for h in range(30) for _ in range(1500)]
    table = spark.createDataFrame(events, "time long, ugi string, src string, lag long").withColumn(
        "arrival_time", F.timestamp_millis(F.col("time") + F.col("lag")))
    late = F.col("lag") > 10_000  # summed up later, and joined to the summaries of their hours
    stored = merge_summaries(hourly_summaries(table.where(~late)).union(hourly_summaries(table.where(late))),
                             F.col("hour_start_ms"), "hour_start_ms")
    assert stored.count() == 30
    span = stored.where(F.col("hour_start_ms").between(5 * HOUR, 20 * HOUR))
    answer = summary_answers(merge_summaries(span, F.lit(1), "all")).first()
    inside = [e for e in events if 5 * HOUR <= e[0] < 21 * HOUR]
    assert answer["actions"] == len(inside)
    for name, i in (("users", 1), ("paths", 2)):
        exact = len({e[i] for e in inside})
        assert abs(answer[name] - exact) <= 0.05 * exact
    assert 0.94 <= sum(e[3] <= answer["lag_p95_ms"] for e in inside) / len(inside) <= 0.96
    counts = Counter(e[1] for e in inside)
    tenth = counts.most_common(10)[-1][1]
    assert len(set(answer["top_users"])) == 10 and all(counts[u] >= 0.95 * tenth for u in answer["top_users"])


def test_slices_hold_no_record_twice(spark):
    table = decode_envelopes(records(spark, record_rows([envelope(f"{T0:%Y-%m-%d %H:%M:%S},1 [1] - INFO [m:a@1] - x")]) * 2))
    assert [r["records"] for r in stitched_service_logs(table).collect()] == [1]


def test_copies_of_fragments_count_once(spark):
    line = f"{T0:%Y-%m-%d %H:%M:%S},1 [1] - INFO [m:a@1] - "
    rows = record_rows([envelope(line + "x"), envelope("more"), None, envelope(""), envelope(line + "y")])
    got = stitched_service_logs(decode_envelopes(records(spark, rows * 2))).orderBy("offset").collect()
    assert [(r["information"], r["extra_information"], r["records"]) for r in got] == [("x", "\nmore\n", 3), ("y", "", 1)]


def shuffled_bytes(df) -> int:
    """Bytes that the exchanges of an executed plan wrote, before compression."""
    def walk(node) -> int:
        name = node.nodeName()
        if name == "ReusedExchange":
            return 0
        if name == "AdaptiveSparkPlan":
            return walk(node.executedPlan())
        if name.endswith("QueryStage"):
            return walk(node.plan())
        own = node.metrics().apply("dataSize").value() if name == "Exchange" else 0
        return own + sum(walk(node.children().apply(i)) for i in range(node.children().size()))

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan())


def test_whole_lines_are_shuffled_once(spark):
    lines = [f"{T0:%Y-%m-%d %H:%M:%S},1 [1] - INFO [m:a@1] - {i}" + "\n\tat x.Y" * 1000 for i in range(300)]
    rows = record_rows([envelope(text) for line in lines for text in (line, "more")])
    stitched = stitched_service_logs(decode_envelopes(records(spark, rows)))
    assert sum(map(len, lines)) < shuffled_bytes(stitched) < 1.5 * sum(map(len, lines))
    assert {r["records"] for r in stitched.collect()} == {2}
