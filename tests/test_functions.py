"""Column functions on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casewise import functions as cf

D = dt.datetime


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first().out


def test_strip_and_blank_use_unicode_whitespace(spark):
    assert one(spark, cf.strip_ws("v"), "　\t a b \r\n ") == "a b"
    assert one(spark, cf.is_blank("v"), "  \n") is True
    assert one(spark, cf.is_blank("v"), None) is True
    assert one(spark, cf.is_blank("v"), " x ") is False


def test_bool_and_time_parsing(spark):
    assert [one(spark, cf.parse_bool("v"), t) for t in ("TRUE", "false", "yes", "1", None)] == [
        True, False, None, None, None]
    assert one(spark, cf.parse_log_timestamp("v"), "2025-02-30 10:00:00") is None
    assert one(spark, cf.parse_ticket_time("v"), "2025-07-01 10:00") == D(2025, 7, 1, 10, 0)
    assert one(spark, cf.parse_ticket_time("v"), "2025-07-01 10:00:07") == D(2025, 7, 1, 10, 0, 7)
    assert one(spark, cf.parse_ticket_time("v"), "2025-07-01") is None
    assert [one(spark, cf.parse_int("v"), t) for t in ("-999999", "007", "1.0", "99999999999", "n/a")] == [
        -999999, 7, None, None, None]


def test_minutes_between_counts_boundaries_across_days(spark):
    df = spark.createDataFrame([(D(2025, 6, 30, 23, 59, 59), D(2025, 7, 1, 0, 0, 0)),
                                (D(2025, 6, 1, 10, 0), D(2025, 6, 3, 9, 30)),
                                (D(2025, 6, 1, 10, 0), None)], "a timestamp_ntz, b timestamp_ntz")
    assert [r.m for r in df.select(cf.minutes_between("a", "b").alias("m")).collect()] == [1, 2850, None]


def test_rounding_and_labels(spark):
    df = spark.createDataFrame([(0.125,), (2.5,), (-2.5,), (None,)], "x double")
    rows = df.select(cf.round_half_away("x", 2).alias("r"), cf.round_half_up_whole("x").alias("w")).collect()
    assert [(r.r, r.w) for r in rows] == [(0.13, 0), (2.5, 3), (-2.5, -2), (None, None)]
    assert [one(spark, cf.label_or("v", "Unknown"), t) for t in (None, "", " ", "Ann")] == [
        "Unknown", "Unknown", " ", "Ann"]


def test_object_keys(spark):
    assert one(spark, cf.decode_object_key("v"), "a+b%2Bc%20d%C3%A9") == "a b+c dé"
    assert one(spark, cf.decode_object_key("v"), "bad%zz") is None
    assert one(spark, cf.file_name("v"), "x/y/z.log") == "z.log"
    assert one(spark, cf.file_day("v"), "raw/h/support_logs_2025-07-03 (1).log") == dt.date(2025, 7, 3)
    assert one(spark, cf.file_day("v"), "raw/2025-07-03/support_logs_2025-02-30.log") is None
    assert one(spark, cf.processed_log_key("v"), "support-logs/raw/h/support_logs_2025-07-03.log") == \
        "support-logs/processed/support_logs_2025-07-03.parquet"
    assert one(spark, cf.processed_log_key("v"), "support-logs/raw/h/notes.txt") is None


def test_calendar_day_and_lookback_cutoff(spark):
    df = spark.createDataFrame([(D(2025, 7, 1, 23, 59),)], "t timestamp_ntz")
    row = df.select(cf.calendar_day("t").alias("d"), cf.calendar_day("t", 1).alias("n")).first()
    assert (row.d, row.n) == (dt.date(2025, 7, 1), dt.date(2025, 7, 2))
    assert cf.lookback_cutoff("2025-07-01", 30) == D(2025, 6, 1)
    assert cf.lookback_cutoff(dt.date(2025, 3, 1), 1) == D(2025, 2, 28)
    for bad in (0, 91, True, 1.5):
        with pytest.raises(ValueError):
            cf.lookback_cutoff("2025-07-01", bad)


def test_fill_defaults_leaves_other_columns(spark):
    df = spark.createDataFrame([(None, None, "x")], "n bigint, label string, other string")
    row = cf.fill_defaults(df, {"n": 0, "label": "N/A"}).select(F.struct("*").alias("s")).first().s
    assert tuple(row) == (0, "N/A", "x")
