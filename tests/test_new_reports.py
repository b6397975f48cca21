"""Archives read in splits, column profiles, day-by-day reports, cubes, patterns and processing delays."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import helpers as H
from casewise.operators import cubes, daily_reports, log_reports
from casewise.plans import load_profiles, log_archive
from casewise.plans.log_cleaning import run_clean_log_files
from casewise.schemas import LOG_COLUMNS, SUPPORT_LOGS, SUPPORT_TICKETS
from casewise.sources.tables import read_table
from casewise.streaming import daily_report_stream, report_stream


def test_an_empty_table_has_a_grand_total(spark):
    row, = cubes.ticket_report_cube(spark.createDataFrame([], SUPPORT_TICKETS)).collect()
    assert tuple(row) == ("", None, None, None, None, None, 0, 0, 0, 0, 0.0)


def shuffled_rows(plan):
    written, below = plan.metrics().get("shuffleRecordsWritten"), plan.children()
    return (written.get().value() if written.isDefined() else 0) + sum(shuffled_rows(below.apply(i)) for i in range(below.size()))


def test_tickets_with_several_rows_count_once_in_each_group(spark):
    day = dt.datetime(2024, 5, 17)
    ids = [None, None, "", "copied", "copied", "moved", "moved", "moved", *map(str, range(500))]
    rows = [(t, day if t != "" else None, None, "Ann", ["High", None, "Low"][i % 3] if t != "copied" else "Low", 1, None, "Chat", "Open")
            for i, t in enumerate(ids)]
    tickets = spark.createDataFrame(rows, SUPPORT_TICKETS)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        cube = cubes.ticket_report_cube(tickets)
        found = {tuple(r[:6]): (r.tickets, r.distinct_tickets) for r in cube.collect()}
        assert shuffled_rows(cube._jdf.queryExecution().executedPlan()) < 4 * len(rows)  # not one for each ticket and subset
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    expected = {}
    for t, created, _, agent, priority, _, category, channel, _ in rows:
        values = dict(zip(cubes.DIMENSIONS, (created and dt.date(2024, 5, 1), agent, category, channel, priority)))
        for bits in range(32):
            inside = [d for i, d in enumerate(cubes.DIMENSIONS) if bits >> i & 1]
            group = (",".join(inside), *(values[d] if d in inside else None for d in cubes.DIMENSIONS))
            expected.setdefault(group, []).append(t)
    assert found == {g: (len(ts), len({*ts} - {None})) for g, ts in expected.items()}


def test_files_read_in_splits_clean_alike(spark, scratch):
    d = H.tables_dir("sf0.01")
    uploads = read_table(spark, d, "log_files")
    expected = {tuple(r) for r in run_clean_log_files(spark, d).select(*LOG_COLUMNS).collect()}
    uploads.select("content").coalesce(1).write.option("lineSep", "\n---\n").text(f"{scratch}/archive")
    sizes = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        for size in ("10007b", "64k"):  # most records then lie near a border, many across one
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "1b")
            assert log_archive.log_piece_scan(spark, f"{scratch}/archive").rdd.getNumPartitions() > 4
            log_archive.import_log_archive(spark, f"{scratch}/archive", f"{scratch}/rows-{size}")
            found = [tuple(r) for r in log_archive.read_log_archive(spark, f"{scratch}/rows-{size}").collect()]
            assert len(found) == len(set(found)) and set(found) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", sizes[0])
        spark.conf.set("spark.sql.files.openCostInBytes", sizes[1])


def test_profiles_match_plain_counts_and_judge_by_stored_days(spark, scratch):
    d = H.tables_dir("odd")
    con, found = H.duck(d), load_profiles.run_profile_daily_loads(spark, d).collect()
    by_key = {(r.table_name, r.day, r.column_name): r for r in found}
    assert len(by_key) == len(found)
    for table, time in load_profiles.DAY_OF.items():
        schema = SUPPORT_LOGS if table == "support_logs" else SUPPORT_TICKETS
        for f in schema.fields:
            filled = f'"{f.name}"' if f.dataType.typeName() != "string" else f"CASE WHEN trim(\"{f.name}\") <> '' THEN \"{f.name}\" END"
            for day, rows, n, distinct in con.execute(
                    f'SELECT CAST("{time}" AS DATE), count(*), count({filled}), count(DISTINCT {filled}) FROM {table} '
                    f'WHERE "{time}" IS NOT NULL GROUP BY 1').fetchall():
                r = by_key.pop((table, day, f.name))
                assert (r.rows, r.filled) == (rows, n) and abs(r.distinct_values - distinct) <= 0.05 * distinct
    assert not by_key
    days = [dt.date(2025, 6, i) for i in (1, 2, 4, 12, 13)]
    filled = [100, 100, 49, 100, 151]
    one = spark.createDataFrame([("t", day, "c", 100, n, n) for day, n in zip(days, filled)], load_profiles.PROFILE)
    for day in days:  # day by day, or all at once
        load_profiles.store_profiles(one.where(F.col("day") == F.lit(day)), f"{scratch}/profiles")
        last = load_profiles.check_days(spark, f"{scratch}/profiles", first=day, last=day).collect()
        assert [(r.day, r.passed) for r in last] == [(day, {1: None, 2: True, 4: False, 12: None, 13: False}[day.day])]
    verdicts = {r.day.day: (r.usual_filled, r.passed) for r in load_profiles.check_days(spark, f"{scratch}/profiles").collect()}
    assert verdicts == {1: (None, None), 2: (100, True), 4: (100, False), 12: (None, None), 13: (100, False)}


def test_late_rows_correct_every_day_whose_window_holds_them(spark, scratch):
    day = lambda n: dt.datetime(2025, 6, n, 12)

    def arrive(name, *rows):
        """Made-up log rows of (time, ticket), the stream run to their end, and all stored reports."""
        frame = spark.createDataFrame([(t, "INFO", i, 100) for t, i in rows], "timestamp timestamp_ntz, log_level string, ticket_id string, response_time long")
        for f in SUPPORT_LOGS.fields:
            if f.name not in frame.columns:
                frame = frame.withColumn(f.name, F.lit(None).cast(f.dataType))
        frame.select(*LOG_COLUMNS).coalesce(1).write.parquet(f"{scratch}/in/{name}")
        seen.append(frame)
        for _ in range(2):  # the second start finds nothing new
            daily_report_stream.stream_daily_log_reports(
                report_stream.warehouse_rows(spark, f"{scratch}/in", SUPPORT_LOGS), f"{scratch}/state", f"{scratch}/ckpt",
                dt.date(2025, 6, 1), dt.date(2025, 6, 12), days=3, available_now=True, snapshot_every=2).awaitTermination()
        return daily_report_stream.read_daily_reports(spark, f"{scratch}/state")

    seen = []
    arrive("a", (day(5), "A"), (day(5), "A"), (None, "lost"), (day(9), "B"))
    arrive("b", (day(4), "C"), (day(5), "A"))
    reports = arrive("c", (day(1), "D"), (day(13), "E"))
    rows = seen[0].unionByName(seen[1]).unionByName(seen[2])
    for n in range(1, 13):
        known = rows.where(F.to_date("timestamp") <= F.lit(dt.date(2025, 6, n)))
        expected = H.rows_of_spark(log_reports.log_report(known, 3, dt.date(2025, 6, n)))
        H.assert_same_multiset(H.rows_of_spark(reports.where(F.col("report_day") == F.lit(dt.date(2025, 6, n))).drop("report_day")), expected)


def test_leading_keys_are_those_of_plain_counts(spark):
    first, batch = dt.date(2025, 6, 1), "spark.sql.execution.arrow.maxRecordsPerBatch"
    # Made-up sums; many keys are equally frequent, and some sums of a day come in two parts.
    rows = [(first + dt.timedelta(days=i * i % 17), "ticket_id", None if i % 23 == 0 else f"T{i * 7 % 29}", i % 3 + 1, i % 2, 1)
            for i in range(300)]
    sums = spark.createDataFrame(rows, "date date, grouping string, key string, n long, n_error long, n_warning long")
    reports, expected = [first + dt.timedelta(days=i) for i in (2, 3, 9, 25)], []
    for day in reports:
        counts = {}
        for date, _, key, *found in rows:
            if day - dt.timedelta(days=5) <= date <= day:
                counts[key] = [a + b for a, b in zip(counts.get(key, [0, 0, 0]), found)]
        best = sorted(counts.items(), key=lambda c: (-c[1][0], c[0] is None, c[0] or ""))[:4]
        expected += [(day, key, *found) for key, found in best]
    usual = spark.conf.get(batch)
    try:
        for size in ("7", usual):
            spark.conf.set(batch, size)
            found = daily_reports.leading_keys(sums, "ticket_id", reports, 5, 4).collect()
            assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    finally:
        spark.conf.set(batch, usual)
