"""Audits against brute-force answers computed in Python from small built rows."""

from __future__ import annotations

import datetime as dt
import math
import random

from casewise.operators import audits as au
from casewise.schemas import SUPPORT_LOGS, SUPPORT_TICKETS

D = dt.datetime


def test_percentiles_within_rank_tolerance(spark):
    rng = random.Random(7)
    rows = []
    for day in (1, 2):
        for _ in range(3000):
            rows.append((D(2025, 6, day, rng.randrange(24)), rng.choice([5, 5, 5, 40, 700, 1500, 99999])
                         if day == 1 else rng.randrange(-50, 5000)))
    rows += [(None, 10), (D(2025, 6, 1), None)]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, response_time bigint")
    got = {r.day: r for r in au.response_time_percentiles(df).collect()}
    for day in (1, 2):
        values = sorted(v for t, v in rows if t is not None and v is not None and t.day == day)
        n = len(values)
        r = got[dt.date(2025, 6, day)]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_distinct_sessions_within_five_percent(spark):
    rows = [(D(2025, 6, 1), f"s{i % 2500}", f"T{i % 900}") for i in range(20000)]
    rows += [(D(2025, 6, 2), None, None), (None, "x", "y")]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, session_id string, ticket_id string")
    got = {r.day: (r.sessions, r.tickets) for r in au.approx_distinct_sessions(df).collect()}
    s, t = got[dt.date(2025, 6, 1)]
    assert abs(s - 2500) <= 0.05 * 2500 and abs(t - 900) <= 0.05 * 900
    assert got[dt.date(2025, 6, 2)] == (0, 0)


def _tickets(spark, rows):
    return spark.createDataFrame(
        [(t, c, r, "a", "High", 1, "Bug", "Chat", "Open") for t, c, r in rows], SUPPORT_TICKETS)


def test_backlog_matches_brute_force_with_a_hot_ticket_and_reopened_versions(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        created = D(2025, 3, 20) + dt.timedelta(hours=rng.randrange(24 * 110))
        resolved = None if rng.random() < 0.3 else created + dt.timedelta(hours=rng.randrange(24 * 20))
        rows.append((f"T{i % 150}", created, resolved))
    rows += [("HOT", D(2025, 4, 1) + dt.timedelta(days=d), D(2025, 4, 1) + dt.timedelta(days=d, hours=5))
             for d in range(0, 90, 3)] * 20
    rows += [(None, D(2025, 4, 2), None), ("N", None, None)]
    got = {r.day: r.backlog for r in au.ticket_backlog_by_day(_tickets(spark, rows)).collect()}
    day = dt.date(2025, 4, 1)
    while day <= dt.date(2025, 6, 30):
        end = D(day.year, day.month, day.day) + dt.timedelta(days=1)
        expect = len({t for t, c, r in rows if t is not None and c is not None and c < end
                      and (r is None or r >= end)})
        assert got[day] == expect, day
        day += dt.timedelta(days=1)


def test_missing_days_per_host(spark):
    keys = ["support-logs/raw/h1/support_logs_2025-06-01.log", "support-logs/raw/h1/support_logs_2025-06-03.log",
            "support-logs/raw/h2/support_logs_2025-05-30.log", "support-logs/raw/h1/support_logs_2025-06-03 (1).log"]
    df = spark.createDataFrame([(k,) for k in keys], "object_key string")
    got = [(r.host, r.day) for r in au.missing_log_days(df, dt.date(2025, 6, 1), dt.date(2025, 6, 4)).collect()]
    assert got == [("h1", dt.date(2025, 6, 2)), ("h1", dt.date(2025, 6, 4))] + [
        ("h2", dt.date(2025, 6, d)) for d in range(1, 5)]


def test_late_uploads(spark):
    df = spark.createDataFrame([
        (1, "support-logs/raw/h/support_logs_2025-06-01.log", D(2025, 6, 2, 23)),
        (2, "support-logs/raw/h/support_logs_2025-06-01.log", D(2025, 6, 3, 0, 5)),
    ], "file_id bigint, object_key string, uploaded_at timestamp_ntz")
    assert [(r.file_id, r.days_late) for r in au.late_log_uploads(df).collect()] == [(2, 1)]


def test_copies_and_versions(spark):
    base = (D(2025, 6, 1), "INFO", "c", "T", "s", "", 1, 1.0, "e", None, "u", "m", "d")
    logs = spark.createDataFrame([base, base, base, base[:1] + ("info",) + base[2:]], SUPPORT_LOGS)
    tickets = _tickets(spark, [("T1", D(2025, 6, 1), None), ("T1", D(2025, 6, 1), None),
                               ("T1", D(2025, 6, 2), None), ("T2", D(2025, 6, 1), None)])
    rows = {(r.table_name, r.day): (r.rows, r.distinct_rows, r.extra_copies)
            for r in au.duplicate_rows_by_day(logs, tickets).collect()}
    assert rows[("support_logs", dt.date(2025, 6, 1))] == (4, 2, 2)
    assert rows[("support_tickets", dt.date(2025, 6, 1))] == (3, 2, 1)
    rep = {r.ticket_id: (r.rows, r.versions) for r in au.repeated_ticket_ids(tickets).collect()}
    assert rep == {"T1": (3, 2)}


def test_ticket_log_join_with_hot_ticket(spark):
    tickets = _tickets(spark, [("HOT", D(2025, 6, 1), None), ("HOT", D(2025, 6, 1), None),
                               ("QUIET", D(2025, 6, 1), None), (None, D(2025, 6, 1), None)])
    base = (D(2025, 6, 1), "INFO", "c", "HOT", "s", "", 100, 1.0, "e", False, "u", "m", "d")
    logs = spark.createDataFrame([base] * 500 + [base[:1] + ("ERROR", "c", "ORPHAN") + base[4:]], SUPPORT_LOGS)
    got = {r.ticket_id: (r.log_rows, r.error_rows, r.avg_response_time)
           for r in au.tickets_with_log_activity(tickets, logs).collect()}
    assert got == {"HOT": (500, 0, 100.0), "QUIET": (0, 0, None)}


def test_resolution_percentiles_within_rank_tolerance(spark):
    rng = random.Random(11)
    rows = []
    for i in range(4000):
        created = D(2025, 6, 1) + dt.timedelta(minutes=rng.randrange(100000))
        resolved = created + dt.timedelta(minutes=rng.choice([1, 5, 5, 60, 600, rng.randrange(5000)]))
        status = rng.choice(["Resolved", "Resolved", "Escalated", "Open"])
        rows.append((f"T{i}", created, resolved if status != "Open" else None, "a",
                     rng.choice(["High", "Low"]), 1, rng.choice(["Bug", None]), "Chat", status))
    got = {(r.issue_category, r.priority): r for r in
           au.resolution_time_percentiles(spark.createDataFrame(rows, SUPPORT_TICKETS)).collect()}
    for key, r in got.items():
        values = sorted(int((res.replace(second=0) - c.replace(second=0)).total_seconds() // 60)
                        for _, c, res, _, p, _, cat, _, s in rows
                        if s == "Resolved" and res is not None and (cat, p) == key)
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_ticket_log_latency_against_brute_force(spark):
    rng = random.Random(21)
    res_a, res_b = D(2025, 6, 5, 12, 0), D(2025, 6, 5, 18, 30)
    tickets = spark.createDataFrame(
        [("HOT", D(2025, 6, 1), res_a, "a", "High", 1, "Bug", "Chat", "Resolved")] * 3
        + [("HOT", D(2025, 6, 1), res_b, "a", "High", 1, "Bug", "Chat", "Resolved"),
           ("HOT", D(2025, 6, 1), D(2025, 6, 9), "a", "High", 1, "Bug", "Chat", "Escalated"),
           ("Q", D(2025, 6, 1), D(2025, 6, 2), "a", "High", 1, "Bug", "Chat", "Resolved")], SUPPORT_TICKETS)
    logs = []
    for _ in range(3000):
        t = D(2025, 6, 1) + dt.timedelta(seconds=rng.randrange(9 * 86400))
        logs.append((t, "INFO", "c", "HOT", "s", "", rng.choice([None, rng.randrange(2000)]), 1.0, "e", False,
                     "u", "m", "d"))
    logs.append((res_a, "INFO", "c", "HOT", "s", "", 5, 1.0, "e", False, "u", "m", "d"))
    df = spark.createDataFrame(logs, SUPPORT_LOGS)
    got = {(r.ticket_id, r.resolved_at): (r.log_rows_before, r.avg_response_before)
           for r in au.ticket_log_latency(tickets, df).collect()}
    assert set(got) == {("HOT", res_a), ("HOT", res_b), ("Q", D(2025, 6, 2))}
    for res in (res_a, res_b):
        before = [row[6] for row in logs if row[0] < res]
        values = [v for v in before if v is not None]
        n, avg = got[("HOT", res)]
        assert n == len(before) and abs(avg - sum(values) / len(values)) < 1e-9
    assert got[("Q", D(2025, 6, 2))] == (0, None)


def test_component_latency_within_rank_tolerance(spark):
    rng = random.Random(17)
    rows = [(D(2025, 6, 1 + rng.randrange(2), rng.randrange(24)), rng.choice(["api", "web", None]),
             rng.choice([None, rng.randrange(-10, 3000)])) for _ in range(5000)]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, component string, response_time bigint")
    for r in au.component_latency_trend(df).collect():
        values = sorted(v for t, c, v in rows if v is not None and t.date() == r.day and c == r.component)
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - math.ceil(q * n)) for p in positions) <= 0.01 * n


def test_undated_files_and_rows_are_reconciled_together(spark):
    uploads = spark.createDataFrame([("support-logs/raw/h/odd.log", "x\n---\n")], "object_key string, content string")
    cleaned = spark.createDataFrame([("support-logs/raw/h/odd.log",)], "source_file string")
    loaded = spark.createDataFrame([(None,), (None,)], "timestamp timestamp_ntz")
    rows = au.log_day_reconciliation(uploads, cleaned, loaded).collect()
    assert [(r.day, r.files, r.cleaned_rows, r.warehouse_rows) for r in rows] == [(None, 1, 1, 2)]
