"""Edge cases of raw ticket cleaning, CSV reading and the quality rules."""

from __future__ import annotations

import os

from pyspark.sql import types as T
from casewise.plans.ticket_cleaning import clean_ticket_files
from casewise.schemas import RAW_TICKETS


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_TICKETS)


ROW = ("TCK1", "2025-07-01 10:00", "2025-07-01 10:30", "Ann", "Hgh", "3", "Bug", "Chat", "Resolved", "")


def with_(**changes):
    names = RAW_TICKETS.fieldNames()
    values = dict(zip(names, ROW))
    values.update(changes)
    return tuple(values[n] for n in names)


def test_mixed_case_header_and_quoted_commas(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/support_tickets_2025-07-01.csv", "w", encoding="utf-8") as f:
        f.write("ticket_id,created_at,resolved_at,agent,priority,num_interactions,IssUeCat,channel,status,"
                "agent_feedback\n")
        f.write('TCK9,2025-07-01 09:00,,"Doe, ""J""",Medum,2,"Bug, UI",Email,Open,\n')
    results = clean_ticket_files(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/quality")
    row = spark.read.parquet(f"{scratch}/out").collect()[0]
    assert row.agent == 'Doe, "J"' and row.issue_category == "Bug, UI" and row.priority == "Medium"
    assert row.resolved_at is None
    assert {r.rule: r.observed for r in results.collect()}["RowCount"] == 1
    assert len([f for f in os.listdir(f"{scratch}/out") if f.endswith(".parquet")]) == 1
