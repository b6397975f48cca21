"""Sinks, warehouse loads, landing with the cursor, the replace-by-file log table and streams.

Log text and ticket rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import uuid

import pytest

from casewise.plans import log_table
from casewise.plans.log_cleaning import clean_log_files, write_cleaned_logs
from casewise.schemas import LOG_UPLOADS, RAW_TICKETS, SUPPORT_TICKETS
from casewise.streaming import log_stream, report_stream, ticket_stream

D = dt.datetime


def rec(rt, ts="2025-07-03 08:30:12", trace="t"):
    return (f"{ts} [INFO] app.Service - TicketID=TCK1 SessionID=sess_TCK1\n"
            f"IP=10.0.0.1 | ResponseTime={rt}ms | CPU=10.5% | EventType=view | Error=false\n"
            f'UserAgent="ua"\nMessage=" m"\nDebug="d"\nTraceID={trace}')


KEY_A = "support-logs/raw/h 1/support_logs_2025-07-03 (1)+x.log"
KEY_B = "support-logs/raw/h2/support_logs_2025-07-04.log"


def uploads(spark, rows):
    return spark.createDataFrame(rows, LOG_UPLOADS)


def test_log_table_replaces_by_file_in_any_order_and_clears_empty_uploads(spark, scratch):
    ups = [(1, KEY_A, D(2025, 7, 4), rec(1)), (2, KEY_B, D(2025, 7, 5), rec(2)),
           (3, KEY_A, D(2025, 7, 9), rec(5) + "\n---\n" + rec(6)), (4, KEY_B, D(2025, 7, 9), "")]
    forward, backward = f"{scratch}/f", f"{scratch}/b"
    for row in ups:
        log_table.apply_log_uploads(spark, uploads(spark, [row]), forward)
    for row in reversed(ups):
        log_table.apply_log_uploads(spark, uploads(spark, [row]), backward)
    log_table.apply_log_uploads(spark, uploads(spark, ups), backward)
    expect = sorted((r.source_file, r.response_time) for r in clean_log_files(uploads(spark, ups)).collect())
    for table in (forward, backward):
        got = sorted((r.source_file, r.response_time) for r in log_table.read_log_table(spark, table).collect())
        assert got == expect == [(KEY_A, 5), (KEY_A, 6)]


def test_stream_equals_batch_and_restart_adds_nothing(spark, scratch):
    ups = [(1, KEY_A, D(2025, 7, 4), rec(1)), (2, KEY_B, D(2025, 7, 5), rec(2) + "\n---\n" + rec(2, trace="z")),
           (3, KEY_A, D(2025, 7, 9), rec(7))]
    for i, row in enumerate(ups):
        uploads(spark, [row]).coalesce(1).write.parquet(f"{scratch}/in/{i}")
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    for _ in range(2):
        log_stream.stream_clean_log_files(log_stream.upload_batches(spark, f"{scratch}/in"), table, ckpt) \
            .awaitTermination()
    got = sorted((r.source_file, r.response_time) for r in log_table.read_log_table(spark, table).collect())
    assert got == sorted((r.source_file, r.response_time) for r in clean_log_files(uploads(spark, ups)).collect())


def test_raw_log_file_stream_reads_whole_files(spark, scratch):
    os.makedirs(f"{scratch}/raw/support-logs/raw/h1")
    with open(f"{scratch}/raw/support-logs/raw/h1/support_logs_2025-07-03.log", "w", encoding="utf-8") as f:
        f.write(rec(4) + "\n---\n" + rec(5) + "\n---\n")
    q = log_stream.stream_clean_log_files(log_stream.raw_log_files(spark, f"{scratch}/raw"),
                                          f"{scratch}/table", f"{scratch}/ckpt")
    q.awaitTermination()
    rows = log_table.read_log_table(spark, f"{scratch}/table").collect()
    assert sorted(r.response_time for r in rows) == [4, 5]
    assert {r.source_file for r in rows} == {"support-logs/raw/h1/support_logs_2025-07-03.log"}


def test_ticket_stream_one_output_per_file_and_quality(spark, scratch):
    rows = [("T1", "2025-07-01 10:00", None, "a", "Lw", "1", "Bug", "Chat", "Open", None),
            ("T2", "2025-07-02 10:00", None, "a", "Low", "-999999", "Bug", "Chat", "Open", None)]
    for i, r in enumerate(rows):
        (spark.createDataFrame([r], RAW_TICKETS).coalesce(1).write.option("header", True)
         .csv(f"{scratch}/raw/day={i}"))
    for _ in range(2):
        ticket_stream.stream_clean_ticket_files(ticket_stream.raw_ticket_files(spark, f"{scratch}/raw"),
                                                f"{scratch}/out", f"{scratch}/q", f"{scratch}/ckpt").awaitTermination()
    out = ticket_stream.read_cleaned_ticket_files(spark, f"{scratch}/out").collect()
    assert [(r.ticket_id, r.priority) for r in out] == [("T1", "Low")]
    assert len(out[0]) == 9
    quality = spark.read.parquet(f"{scratch}/q").where("rule = 'RowCount'").collect()
    assert sorted(r.observed for r in quality) == [0, 1]


def test_report_refresh_equals_batch_report(spark, scratch):
    from casewise.operators import ticket_reports as trep
    rows = [(f"T{i}", D(2025, 6, 1 + i % 5, 10), None if i % 3 else D(2025, 6, 9), f"a{i % 3}", "High", i % 4,
             "Bug", "Chat", "Resolved" if i % 3 == 0 else "Open") for i in range(40)]
    df = spark.createDataFrame(rows, SUPPORT_TICKETS)
    df.repartition(3).write.parquet(f"{scratch}/in/t")
    spark.createDataFrame([], "timestamp timestamp_ntz, log_level string, component string, ticket_id string, "
                          "session_id string, ip string, response_time bigint, cpu double, event_type string, "
                          "error boolean, user_agent string, message string, debug string") \
        .write.parquet(f"{scratch}/in/l")
    from casewise.schemas import SUPPORT_LOGS
    qs = report_stream.refresh_reports(report_stream.warehouse_rows(spark, f"{scratch}/in/t", SUPPORT_TICKETS),
                                       report_stream.warehouse_rows(spark, f"{scratch}/in/l", SUPPORT_LOGS),
                                       f"{scratch}/rep", f"{scratch}/ckpt", dt.date(2025, 7, 1),
                                       available_now=True)
    for q in qs:
        q.awaitTermination()
    got = sorted((r.section, r.item or "", r.metric, round(r.value, 9))
                 for r in report_stream.read_reports(spark, f"{scratch}/rep").where("report = 'tickets'").collect())
    expect = sorted((r.section, r.item or "", r.metric, round(r.value, 9))
                    for r in trep.ticket_report(df).sections.collect())
    assert got == expect


def test_uploads_that_arrive_in_one_split_are_cleaned_by_several_tasks(spark, scratch):
    # Made-up uploads without any record: each still gets a file of its own, named after its task.
    rows = [(i, f"raw/{i}.log", dt.datetime(2025, 6, 1), "nothing") for i in range(40)]
    spark.createDataFrame(rows, LOG_UPLOADS).coalesce(1).write.parquet(f"{scratch}/in")
    log_table.apply_log_uploads(spark, spark.read.parquet(f"{scratch}/in"), f"{scratch}/table")
    names = [name for _, _, files in os.walk(f"{scratch}/table/rows") for name in files if name.startswith("part-")]
    assert len(names) == 40 and len({name[:10] for name in names}) > 1
