"""Merged log rows under re-uploads, empty files and a merge that stops."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from casewise.plans import compact_logs
from casewise.schemas import LOG_UPLOADS
from casewise.session import work_dir


def text(*tickets):
    """Made-up log text with one record for each ticket."""
    return "\n---\n".join(f"2025-06-01 08:00:00 [INFO] app - TicketID={t} SessionID=s\nIP=1.1.1.1 | ResponseTime=5ms | CPU=1.5% | "
                          f'EventType=x | Error=false\nUserAgent="u"\nMessage="m"\nDebug="d"\nTraceID=None' for t in tickets)


def test_one_source_file_is_replaced_among_many(spark, monkeypatch):
    db = f"compact_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{work_dir(spark, 'compact')}'")
    compact_logs.create_compact_logs(spark, db)
    ids = iter(range(100))

    def add(**contents):
        rows = [(i := next(ids), f"raw/{name}.log", dt.datetime(2025, 6, 3) + dt.timedelta(hours=i), c) for name, c in contents.items()]
        compact_logs.add_uploads(spark, db, spark.createDataFrame(rows, LOG_UPLOADS))

    def seen():
        rows = sorted((r.source_file[4:-4], r.ticket_id) for r in compact_logs.read_merged_logs(spark, db).collect())
        days = {str(r.file_day): (r.source_files, r.rows, r.data_files) for r in compact_logs.merged_days(spark, db).collect()}
        return rows, days

    a, b, c, d = "a 2025-06-01", "b 2025-06-01", "c 2025-06-02", "d"
    add(**{a: text("A1", "A2", "A2"), b: text("B1"), c: text("C1"), d: text("D1")})
    assert seen() == ([(a, "A1"), (a, "A2"), (b, "B1"), (c, "C1"), (d, "D1")],
                      {"2025-06-01": (2, 3, 1), "2025-06-02": (1, 1, 1), "None": (1, 1, 1)})
    add(**{a: text("A3")})
    assert seen()[0] == [(a, "A3"), (b, "B1"), (c, "C1"), (d, "D1")]
    add(**{c: ""})  # its day is left without rows
    after = [(a, "A3"), (b, "B1"), (d, "D1")], {"2025-06-01": (2, 2, 1), "None": (1, 1, 1)}
    assert seen() == after
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        def stop(*_, **__):
            raise KeyboardInterrupt
        patch.setattr(compact_logs, "publish_report", stop)
        add(**{b: text("B2", "B3")})
    assert seen() == after  # readers see nothing of a merge that stopped
    add(**{b: text("B2", "B3")})
    assert seen()[0] == [(a, "A3"), (b, "B2"), (b, "B3"), (d, "D1")]
    assert spark.table(f"{db}.log_outputs").count() == 0
    assert spark.table(f"{db}.merged_logs").count() == 4  # replaced generations are gone
