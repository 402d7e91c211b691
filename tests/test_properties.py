"""Laws between queries, approximate answers within their bounds, and plan shape."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.operators import audit as A
from logweave.operators import audit_analysis as AA
from logweave.operators import metric_analysis as MA
from logweave.operators.envelopes import check_envelopes
from logweave.plans import audit as audit_q
from logweave.plans import metrics as metric_q
from logweave.plans import records as record_q
from logweave.plans import service as service_q
from logweave.plans.tables import audit_events_of, flush_rows_of


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def test_counts_agree(spark, base):
    events = audit_events_of(spark, base).cache()
    actions = A.action_count(events).collect()[0][0]
    allowed = A.success_count(events).collect()[0][0]
    per_cmd = sum(r["n"] for r in A.command_counts(events).collect())
    hourly = sum(r["n"] for r in A.windowed_command_counts(events, "1 hour").collect())
    windows = A.windowed_action_counts(events).agg(F.sum("actions"), F.sum("allowed_actions")).collect()[0]
    assert allowed <= actions
    assert per_cmd == allowed == hourly == windows[1]
    assert windows[0] == actions
    assert all(r["window_start_ms"] % 3_600_000 == 0 for r in A.windowed_command_counts(events, "1 hour").collect())
    events.unpersist()


def test_distinct_users_estimate_within_bounds(spark, base):
    events = audit_events_of(spark, base)
    exact = {r[0]: r[1] for r in events.groupBy((F.col("time") - F.col("time") % 3_600_000).alias("h"))
             .agg(F.count_distinct("ugi")).collect()}
    got = AA.distinct_users_per_hour_approx(events).collect()
    assert len(got) == len(exact)
    within = sum(abs(r["users"] - exact[r["hour_start_ms"]]) <= 0.05 * exact[r["hour_start_ms"]] for r in got)
    assert within >= 0.95 * len(got) and all(r["users"] >= 1 for r in got)


def test_distinct_paths_estimate_within_bounds(spark, base):
    events = audit_events_of(spark, base)
    exact = {r[0]: r[1] for r in events.groupBy("ugi").agg(F.count_distinct("src")).collect()}
    got = AA.distinct_paths_per_user_approx(events).collect()
    assert all(r["paths"] == exact[r["ugi"]] for r in got if exact[r["ugi"]] < 10)
    within = sum(abs(r["paths"] - exact[r["ugi"]]) <= 0.05 * exact[r["ugi"]] for r in got)
    assert within >= 0.95 * len(got)


def test_percentiles_are_input_values_near_exact_rank(spark, base):
    flush = flush_rows_of(spark, base)
    values = defaultdict(list)
    for r in flush.where(F.col("has_flush_nanos_avg_time")).collect():
        if not math.isnan(r["flush_nanos_avg_time"]):
            values[r["hostname"]].append(r["flush_nanos_avg_time"])
    for r in MA.flush_time_percentiles_approx(flush).collect():
        vs = sorted(values[r["hostname"]])
        assert r["samples"] == len(vs)
        for p, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            exact = next(v for v in vs if sum(x <= v for x in vs) >= p * len(vs))
            assert got in vs
            assert abs(vs.index(got) - vs.index(exact)) <= max(1, 0.01 * len(vs))
            assert abs(got - exact) <= 0.05 * abs(exact)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [audit_q.audit_events, audit_q.hourly_allowed_command_counts,
                                   metric_q.datanode_flush, record_q.validate_records])
def test_plans_stay_in_the_jvm_and_parse_once(spark, base, query):
    plan = _plan(query(spark, base))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    tables = plan.count("Scan parquet")
    assert plan.count("parseJson") == tables
    assert plan.count("regexp_extract(message") <= tables


def test_fields_that_nothing_reads_are_not_made(spark, base):
    # Aliases of derived fields in the plan.
    assert " AS src#" in _plan(audit_q.audit_events(spark, base))
    counted = _plan(audit_q.action_count(spark, base))
    assert not any(f" AS {name}#" in counted for name in ("src", "ugi", "event_time"))
    assert " AS extra_information#" in _plan(service_q.service_logs(spark, base))
    levels = _plan(service_q.service_log_level_counts(spark, base))
    assert not any(f" AS {name}#" in levels for name in ("extra_information", "information", "class_name"))
    for plan in (counted, levels):
        assert plan.count("parseJson") == 1 and plan.count("regexp_extract(message") == 1


def test_record_level_jobs_shuffle_only_for_grouping(spark, base):
    plan = _plan(record_q.only_audit_file(spark, base))
    assert "Exchange" not in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, base):
    plan = _plan(audit_q.top_users_per_command(spark, base))
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_the_session_time_zone(spark, base):
    from logweave.plans import service as service_q
    queries = [service_q.host_log_volume, audit_q.hourly_allowed_command_counts, service_q.error_bursts,
               audit_q.audit_events]

    def snapshot():
        return [sorted(str(tuple(c.isoformat() if hasattr(c, "isoformat") else c for c in r))
                       for r in q(spark, base).select(
                           *[F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c)
                             for c, t in q(spark, base).dtypes]).collect()) for q in queries]

    before = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert snapshot() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
