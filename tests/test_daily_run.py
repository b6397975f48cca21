"""The daily run when it stops between its steps, ticket merges, report versions, incidents and quarantine."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

import helpers as H
from casewise.operators.incidents import ERROR_INCIDENTS_SQL, error_incidents
from casewise.plans import audits, daily_run, quarantine
from casewise.plans import log_cleaning, ticket_cleaning
from casewise.schemas import SUPPORT_LOGS
from casewise.sources.tables import read_table

THROUGH = dt.date(2025, 7, 31)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("runner,sql", [
    (daily_run.run_load_pending_days, daily_run.LOAD_PENDING_DAYS_SQL),
    (audits.run_error_incidents, ERROR_INCIDENTS_SQL),
    (quarantine.run_quarantine_rejected_records, quarantine.QUARANTINE_REJECTED_RECORDS_SQL),
], ids=["load_pending_days", "error_incidents", "quarantine"])
def test_matches_reference_sql(spark, folder, runner, sql):
    d = H.tables_dir(folder)
    H.assert_same_multiset(H.rows_of_spark(runner(spark, d)), H.rows_of_duck(H.duck(d), sql))


class Stopped(BaseException):
    """The process ends here."""


def test_incidents_match_a_plain_walk(spark):
    draw = np.random.default_rng(5)
    start, rows = dt.datetime(2025, 6, 1, 22, 50), []
    for component in ["api", "api ", None]:
        at = start
        for _ in range(300):  # made-up pauses, many exactly at the limit
            at += dt.timedelta(seconds=int(draw.choice([0, 1, 299, 300, 301, 4000])))
            rows.append((at, component, str(draw.choice(["T1", "T2", "T3"])) if draw.random() < 0.8 else None, bool(draw.random() < 0.9)))
    rows += [(None, "api", "T9", True), (start, "quiet", "T1", None)]
    logs = spark.createDataFrame(rows, "timestamp timestamp_ntz, component string, ticket_id string, error boolean")
    expected, of = [], defaultdict(list)
    for at, component, ticket, error in rows:
        if error and at:
            of[component].append((at, ticket))
    for component, errors in of.items():
        errors.sort(key=lambda e: e[0])
        groups = [[errors[0]]]
        for e in errors[1:]:
            groups.append([e]) if e[0] - groups[-1][-1][0] > dt.timedelta(minutes=5) else groups[-1].append(e)
        expected += [(component, g[0][0], g[-1][0], len(g), len({t for _, t in g if t})) for g in groups]
    assert sorted(map(tuple, error_incidents(logs).collect()), key=str) == sorted(expected, key=str)
    assert error_incidents(spark.createDataFrame([], SUPPORT_LOGS)).count() == 0


def test_quarantine_and_cleaning_add_up(spark):
    d = H.tables_dir("odd")
    found = quarantine.run_quarantine_rejected_records(spark, d)
    rejected = {r.source_file: r["count"] for r in found.groupBy("source_file").count().collect()}
    audit = log_cleaning.run_log_cleaning_audit(spark, d).collect()
    assert {r.source_file: r.malformed + r.negative for r in audit if r.malformed + r.negative} == {
        k: n for k, n in rejected.items() if k is not None}
    assert rejected[None] + ticket_cleaning.run_clean_ticket_rows(spark, d).count() == read_table(spark, d, "ticket_rows").count()
