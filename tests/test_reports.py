"""Report semantics on small inputs: zeros, ties, cutoffs, minutes, and the one-scan reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casewise.operators import log_reports as lrep
from casewise.operators import ticket_reports as trep
from casewise.schemas import SUPPORT_LOGS, SUPPORT_TICKETS

D = dt.datetime


def logs(spark, rows):
    base = dict(timestamp=D(2025, 6, 10, 8), log_level="INFO", component="c", ticket_id="T1", session_id="s",
                ip="", response_time=100, cpu=50.0, event_type="e", error=False, user_agent="ua",
                message=" m", debug="d")
    return spark.createDataFrame([tuple({**base, **r}[f] for f in SUPPORT_LOGS.fieldNames()) for r in rows],
                                 SUPPORT_LOGS)


def tickets(spark, rows):
    base = dict(ticket_id="T1", created_at=D(2025, 6, 1, 10, 0), resolved_at=None, agent="Ann",
                priority="High", num_interactions=2, issue_category="Bug", channel="Chat", status="Open")
    return spark.createDataFrame([tuple({**base, **r}[f] for f in SUPPORT_TICKETS.fieldNames()) for r in rows],
                                 SUPPORT_TICKETS)


AS_OF = dt.date(2025, 7, 1)


def test_kpis_of_empty_input_are_zero(spark):
    empty = logs(spark, [])
    k = lrep.log_kpis(lrep.lookback_filter(empty, 30, AS_OF)).collect()
    assert [tuple(r) for r in k] == [(0, 0, 0, 0.0, 0.0)]
    t = trep.ticket_kpis(tickets(spark, [])).collect()
    assert [tuple(r) for r in t] == [(0, 0, 0, 0, 0.0)]
    report = {(r.section, r.metric): r.value for r in lrep.log_report(empty, 30, AS_OF).collect()}
    assert report[("log_kpis", "total_logs")] == 0.0 and report[("log_kpis", "avg_cpu")] == 0.0


def test_lookback_keeps_cutoff_and_future_rows_and_validates_days(spark):
    df = logs(spark, [{"timestamp": D(2025, 6, 1)}, {"timestamp": D(2025, 5, 31, 23, 59, 59)},
                      {"timestamp": D(2025, 8, 1)}, {"timestamp": None}])
    assert lrep.lookback_filter(df, 30, AS_OF).count() == 2
    for bad in (0, 91):
        with pytest.raises(ValueError):
            lrep.lookback_filter(df, bad, AS_OF)


def test_levels_count_text_exactly_and_buckets_take_1500_and_null(spark):
    df = logs(spark, [{"log_level": "ERROR", "response_time": -3}, {"log_level": "Error", "response_time": 499},
                      {"log_level": "WARNING", "response_time": 500}, {"response_time": 1500},
                      {"response_time": None}])
    k = lrep.log_kpis(df).collect()[0]
    assert (k.error_logs, k.warning_logs) == (1, 1)
    buckets = {r.response_time_range: r["count"] for r in lrep.response_distribution(df).collect()}
    assert buckets == {"0-500ms": 2, "500-1000ms": 1, ">1500ms": 2}


def test_top_k_ties_break_on_lowest_key_with_null_last(spark):
    df = logs(spark, [{"user_agent": u} for u in ["b", "a", None, "c", "c"]])
    top = [(r.user_agent, r["count"]) for r in lrep.top_user_agents(df, 3).collect()]
    assert top == [("c", 2), ("a", 1), ("b", 1)]


def test_busy_ticket_does_not_change_other_counts(spark):
    rows = [{"ticket_id": "HOT"}] * 300 + [{"ticket_id": "T2", "log_level": "ERROR"}, {"ticket_id": "T2"}]
    top = {r.ticket_id: (r.log_count, r.error_count) for r in lrep.logs_by_ticket(logs(spark, rows)).collect()}
    assert top == {"HOT": (300, 0), "T2": (2, 1)}


def test_minutes_count_boundaries_and_escalated_only_in_agent_mean(spark):
    df = tickets(spark, [
        {"created_at": D(2025, 6, 1, 10, 0, 59), "resolved_at": D(2025, 6, 1, 10, 1, 0), "status": "Resolved"},
        {"created_at": D(2025, 6, 1, 10, 0), "resolved_at": D(2025, 6, 1, 11, 0), "status": "Escalated"},
    ])
    by_cat = {r.category: r.avg_time for r in trep.resolution_by_category(df).collect()}
    assert by_cat == {"Bug": 1.0}
    perf = trep.agent_performance(df).collect()[0]
    assert perf.avg_resolution_minutes == pytest.approx(30.5)
    assert perf.resolved_count == 1


def test_duplicates_count_and_interaction_mean(spark):
    df = tickets(spark, [{"num_interactions": 1}, {"num_interactions": 2}, {"num_interactions": 2}])
    k = trep.ticket_kpis(df).collect()[0]
    assert k.total_tickets == 3 and k.avg_interactions == pytest.approx(1.67)


def test_recent_tickets_order_and_text_times(spark):
    df = tickets(spark, [{"ticket_id": "B"}, {"ticket_id": "A"}, {"created_at": None, "ticket_id": "Z"},
                         {"ticket_id": "C", "created_at": D(2025, 6, 2, 9, 5),
                          "resolved_at": D(2025, 6, 2, 10, 0), "status": "Resolved"}])
    rows = trep.recent_tickets(df, 3).collect()
    assert [r.ticket_id for r in rows] == ["C", "A", "B"]
    assert rows[0].created_at == "2025-06-02 09:05:00" and rows[0].resolution_minutes == 55
    assert rows[1].resolved_at is None and rows[1].resolution_minutes is None


def test_report_sections_agree_with_single_queries(spark):
    df = tickets(spark, [{"agent": a, "status": s, "resolved_at": r}
                         for a, s, r in [("Ann", "Resolved", D(2025, 6, 1, 12)), ("Bob", "Open", None),
                                         (None, "Escalated", D(2025, 6, 2)), ("", "Resolved", None)]])
    sections = trep.ticket_report(df).sections.collect()
    got = {(r.section, r.item, r.metric): r.value for r in sections}
    for r in trep.agent_performance(df).collect():
        assert got[("agent_performance", r.agent, "tickets_handled")] == r.tickets_handled
        assert got[("agent_performance", r.agent, "avg_resolution_minutes")] == pytest.approx(
            r.avg_resolution_minutes)
    assert got[("ticket_kpis", None, "active_agents")] == 3.0
    chart = {(r.chart, r.label): r.value for r in trep.ticket_chart_series(df).collect()}
    assert chart[("tickets_by_agent", "Unknown")] == 1
    display = [r.agent for r in trep.agent_performance_display(df).collect()]
    assert display.count("N/A") == 2


def test_whole_minute_display_rounds_halves_up(spark):
    df = tickets(spark, [{"resolved_at": D(2025, 6, 1, 10, 1), "status": "Resolved"},
                         {"resolved_at": D(2025, 6, 1, 10, 2), "status": "Resolved"}])
    row = trep.agent_performance_display(df).collect()[0]
    assert row.avg_resolution_minutes == 2


def test_preview_is_a_sub_multiset_of_the_table(spark):
    from collections import Counter
    df = logs(spark, [{"response_time": i % 3} for i in range(25)])
    rows = [tuple(r) for r in lrep.preview(df, 10).collect()]
    assert len(rows) == 10 and not (Counter(rows) - Counter(tuple(r) for r in df.collect()))
    assert lrep.preview(logs(spark, [{}]), 10).count() == 1


def test_absurd_values_do_not_break_the_reports(spark):
    # One mistyped log line must not stop a report: made-up CPU and response times far out of range.
    rows = spark.createDataFrame(
        [("2025-06-30 10:00:00", "INFO", "a", "TCK1", 9 * 10**18, 1e15),
         ("2025-06-30 11:00:00", "INFO", "a", "TCK1", 9 * 10**18, 1e15)],
        "ts string, log_level string, user_agent string, ticket_id string, response_time long, cpu double",
    ).selectExpr("cast(ts as timestamp_ntz) timestamp", "log_level", "user_agent", "ticket_id", "response_time", "cpu")
    kpis = lrep.log_kpis(rows).first()
    assert kpis.avg_cpu == 1e15 and kpis.avg_response_time == 9e18
    assert lrep.response_trend(rows).first().avg_response == 9e18
    assert lrep.cpu_trend(rows.withColumn("cpu", F.lit(0.0000004))).first().avg_cpu == 0.0000004
    assert {1e15, 9e18} <= {r.value for r in lrep.log_report(rows, as_of="2025-06-30").collect()}
