"""Batch log cleaning: raw log uploads -> per-source-file Parquet -> KPIs.

The runners (``run_*``) take a session and a tables folder holding the input
tables as ``<name>.parquet``; they return DataFrames and never collect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators import log_records as lr
from casewise.operators import log_reports as rep
from casewise.schemas import CLEANED_LOGS, LOG_COLUMNS
from casewise.session import work_dir
from casewise.sources.sinks import parquet_source_sink, read_cleaned_logs
from casewise.sources.tables import read_table


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log_files table, spread over the cores when it is stored in fewer splits."""
    return lr.spread_uploads(read_table(spark, tables_dir, "log_files"))


def clean_log_files(uploads: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Cleaned rows of the latest upload of every object key, with ``source_file``.

    ``keep_empty`` adds a row for each file without cleaned rows (see :func:`casewise.operators.log_records.clean_logs`).
    """
    return lr.clean_logs(lr.latest_uploads(uploads), keep_empty).select(*CLEANED_LOGS.fieldNames())


def write_cleaned_logs(uploads: DataFrame, out_path: str) -> None:
    """Clean the uploads into one Parquet output per source file.

    A rerun replaces those files' outputs, also of a file that has become
    empty: its output is then one NULL row, which :func:`read_cleaned_logs` leaves out.
    """
    parquet_source_sink(clean_log_files(uploads, keep_empty=True), out_path, "source_file")


def run_clean_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every raw log file, write per-file Parquet, and read the result back."""
    out = work_dir(spark, "clean-log-files")
    write_cleaned_logs(read_uploads(spark, tables_dir), out)
    return read_cleaned_logs(spark, out)


def run_split_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record pieces of every upload: file_id, object_key, piece_no, record."""
    uploads = read_uploads(spark, tables_dir)
    return lr.split_records(uploads, keep=["file_id", "object_key"])


def parsed_pieces(uploads: DataFrame) -> DataFrame:
    pieces = lr.split_records(uploads, keep=["file_id"])
    return lr.parse_log_records(pieces, keep=["file_id", "piece_no"])


def run_parse_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14 captured text fields of every matching piece of every upload."""
    return parsed_pieces(read_uploads(spark, tables_dir))


def run_fix_log_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each raw level spelling among matching records is repaired, with counts."""
    uploads = read_uploads(spark, tables_dir)
    pieces = uploads.select(F.explode(lr.record_pieces(F.col("content"))).alias("record"))
    levels = pieces.where(lr.matches_record()).select(
        F.regexp_extract("record", lr.LOG_RECORD_PATTERN, 2).alias("log_level"))
    return lr.level_repair_counts(levels)


def run_log_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file of the latest uploads: malformed, negative, duplicate and kept records."""
    uploads = lr.latest_uploads(read_uploads(spark, tables_dir))
    return lr.log_cleaning_audit(uploads)


def raw_logs_to_kpis(uploads: DataFrame, days: int = 30, as_of: dt.date | str | None = None) -> DataFrame:
    """Clean raw uploads, apply the lookback and compute the log KPIs, as one plan."""
    cleaned = clean_log_files(uploads).select(*LOG_COLUMNS)
    return rep.log_kpis(rep.lookback_filter(cleaned, days, as_of))


def run_raw_logs_to_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log KPIs straight from the raw files, lookback 30 days before 2025-08-01."""
    return raw_logs_to_kpis(read_uploads(spark, tables_dir), 30, dt.date(2025, 8, 1))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# DuckDB's regular expressions are RE2: '\s' and '\d' are ASCII there and '.'
# stops at '\n', which agrees with the Spark grammar on ASCII structure.

_WS = ("chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)"
       "||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)"
       "||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)")

_PATTERN = (
    r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) \[([A-Za-z0-9_]+)\] "
    r"(\S+) - TicketID=(\S+) SessionID=(\S+)\s*"
    r"IP=(.*?) \| ResponseTime=(-?\d+)ms \| CPU=([\d.]+)% \| "
    r"EventType=(.*?) \| Error=(\w+)\s*"
    r'UserAgent="(.*?)"\s*Message="(.*?)"\s*Debug="(.*?)"\s*TraceID=(.*)'
)

_FIELDS = ("['timestamp', 'log_level', 'component', 'ticket_id', 'session_id', 'ip', 'response_time', "
           "'cpu', 'event_type', 'error', 'user_agent', 'message', 'debug', 'trace_id']")

_PIECES = f"""
SELECT file_id, object_key, CAST(row_number() OVER (PARTITION BY file_id ORDER BY pos) AS INTEGER) AS piece_no,
       record
FROM (SELECT file_id, object_key, pos, trim(p, {_WS}) AS record
      FROM log_files, unnest(string_split(content, '---')) WITH ORDINALITY AS u(p, pos))
WHERE record <> ''
"""

SPLIT_LOG_RECORDS_SQL = f"SELECT * FROM ({_PIECES})"

PARSE_LOG_RECORDS_SQL = f"""
SELECT file_id, piece_no, f.*
FROM (SELECT file_id, piece_no, regexp_extract(record, '{_PATTERN}', {_FIELDS}) AS f
      FROM ({_PIECES}) WHERE regexp_matches(record, '{_PATTERN}'))
"""

_LEVEL_FIX = """CASE log_level WHEN 'INF0' THEN 'INFO' WHEN 'DEBG' THEN 'DEBUG'
     WHEN 'warnING' THEN 'WARNING' WHEN 'EROR' THEN 'ERROR' ELSE log_level END"""

FIX_LOG_LEVELS_SQL = f"""
SELECT f.log_level AS raw_level,
       CASE f.log_level WHEN 'INF0' THEN 'INFO' WHEN 'DEBG' THEN 'DEBUG'
            WHEN 'warnING' THEN 'WARNING' WHEN 'EROR' THEN 'ERROR' ELSE f.log_level END AS log_level,
       CAST(count(*) AS BIGINT) AS records
FROM ({PARSE_LOG_RECORDS_SQL}) AS f GROUP BY 1
"""

_LATEST = """(SELECT * FROM log_files
  QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, file_id DESC) = 1)"""

_TYPED = f"""
SELECT object_key AS source_file,
       TRY_CAST(f."timestamp" AS TIMESTAMP) AS "timestamp", f.log_level, f.component, f.ticket_id,
       f.session_id, f.ip, TRY_CAST(f.response_time AS BIGINT) AS response_time,
       TRY_CAST(f.cpu AS DOUBLE) AS cpu, f.event_type,
       CASE lower(f.error) WHEN 'true' THEN true WHEN 'false' THEN false END AS error,
       f.user_agent, f.message, f.debug
FROM (SELECT p.object_key, regexp_extract(p.record, '{_PATTERN}', {_FIELDS}) AS f
      FROM (SELECT l.object_key, trim(u.p, {_WS}) AS record
            FROM {_LATEST} AS l, unnest(string_split(l.content, '---')) AS u(p)) AS p
      WHERE p.record <> '' AND regexp_matches(p.record, '{_PATTERN}'))
"""

CLEAN_LOG_FILES_SQL = f"""
SELECT DISTINCT source_file, "timestamp", {_LEVEL_FIX} AS log_level, component, ticket_id, session_id,
       ip, response_time, cpu, event_type, error, user_agent, message, debug
FROM ({_TYPED}) WHERE cpu IS NOT NULL AND response_time >= 0
"""

RAW_LOGS_TO_KPIS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_logs,
       CAST(count(*) FILTER (WHERE log_level = 'ERROR') AS BIGINT) AS error_logs,
       CAST(count(*) FILTER (WHERE log_level = 'WARNING') AS BIGINT) AS warning_logs,
       round(coalesce(avg(cpu), 0), 2) AS avg_cpu,
       round(coalesce(avg(response_time), 0), 2) AS avg_response_time
FROM ({CLEAN_LOG_FILES_SQL}) WHERE "timestamp" >= TIMESTAMP '2025-07-02 00:00:00'
"""

_FILE_DAY = ("TRY_CAST(nullif(regexp_extract(regexp_extract(object_key, '[^/]*$'), "
             "'\\d{4}-\\d{2}-\\d{2}'), '') AS DATE)")

SOURCE_DAY_SQL = _FILE_DAY.replace("object_key", "source_file")

LAND_LOG_DAYS_SQL = f"""
SELECT day, object_key AS source_file, record FROM (
  SELECT {_FILE_DAY} AS day, l.object_key, trim(u.p, {_WS}) AS record
  FROM {_LATEST} AS l, unnest(string_split(l.content, '---')) AS u(p))
WHERE record <> ''
  AND day > (SELECT last_day FROM ingest_cursor WHERE dataset = 'support-logs')
  AND day <= DATE '2025-07-31'
"""

APPEND_CLEANED_LOGS_SQL = f"""
SELECT * FROM support_logs
UNION ALL
SELECT "timestamp", log_level, component, ticket_id, session_id, ip, response_time, cpu, event_type, error,
       user_agent, message, debug
FROM ({CLEAN_LOG_FILES_SQL})
"""

_ROW = ("row(TRY_CAST(g.\"timestamp\" AS TIMESTAMP), " + _LEVEL_FIX.replace("log_level", "g.log_level")
        + ", g.component, g.ticket_id, g.session_id, g.ip, rt, cpu, g.event_type, "
          "CASE lower(g.error) WHEN 'true' THEN true WHEN 'false' THEN false END, g.user_agent, g.message, g.debug)")

LATEST_PIECES_SQL = f"""
SELECT source_file, record FROM (
  SELECT l.object_key AS source_file, trim(u.p, {_WS}) AS record
  FROM {_LATEST} AS l, unnest(string_split(l.content, '---')) AS u(p)) WHERE record <> ''
"""

# Needs a column ``record``.
_CAPTURED = f"regexp_extract(record, '{_PATTERN}', {_FIELDS})"
RECORD_OUTCOME_SQL = f"""CASE WHEN NOT regexp_matches(record, '{_PATTERN}') THEN 'malformed'
  WHEN TRY_CAST({_CAPTURED}.cpu AS DOUBLE) IS NULL OR TRY_CAST({_CAPTURED}.response_time AS BIGINT) IS NULL THEN 'malformed'
  WHEN TRY_CAST({_CAPTURED}.response_time AS BIGINT) < 0 THEN 'negative' ELSE 'valid' END"""

LOG_CLEANING_AUDIT_SQL = f"""
WITH latest AS {_LATEST},
pieces AS (
  SELECT l.object_key AS source_file, trim(u.p, {_WS}) AS record
  FROM latest AS l, unnest(string_split(l.content, '---')) AS u(p)),
parsed AS (
  SELECT source_file, regexp_matches(record, '{_PATTERN}') AS m,
         regexp_extract(record, '{_PATTERN}', {_FIELDS}) AS g
  FROM pieces WHERE record <> ''),
typed AS (
  SELECT source_file, g, TRY_CAST(g.response_time AS BIGINT) AS rt, TRY_CAST(g.cpu AS DOUBLE) AS cpu, m
  FROM parsed),
classified AS (
  SELECT *, CASE WHEN NOT m OR cpu IS NULL OR rt IS NULL THEN 'malformed'
                 WHEN rt < 0 THEN 'negative' ELSE 'valid' END AS outcome
  FROM typed)
SELECT k.object_key AS source_file,
       CAST(count(c.outcome) AS BIGINT) AS raw_records,
       CAST(count(*) FILTER (WHERE c.outcome = 'malformed') AS BIGINT) AS malformed,
       CAST(count(*) FILTER (WHERE c.outcome = 'negative') AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE c.outcome = 'valid')
            - count(DISTINCT CASE WHEN c.outcome = 'valid' THEN {_ROW} END) AS BIGINT) AS duplicates,
       CAST(count(DISTINCT CASE WHEN c.outcome = 'valid' THEN {_ROW} END) AS BIGINT) AS kept
FROM latest AS k LEFT JOIN classified AS c ON c.source_file = k.object_key
GROUP BY k.object_key
"""

LOG_DAY_RECONCILIATION_SQL = f"""
WITH latest AS {_LATEST},
files AS (
  SELECT {_FILE_DAY} AS day, count(*) AS files,
         sum(len(list_filter(list_transform(string_split(content, '---'), lambda x: trim(x, {_WS})), lambda x: x <> '')))
           AS raw_records
  FROM latest GROUP BY 1),
clean AS (
  SELECT TRY_CAST(nullif(regexp_extract(regexp_extract(source_file, '[^/]*$'), '\\d{{4}}-\\d{{2}}-\\d{{2}}'), '')
                  AS DATE) AS day, count(*) AS cleaned_rows
  FROM ({CLEAN_LOG_FILES_SQL}) GROUP BY 1),
loaded AS (SELECT CAST("timestamp" AS DATE) AS day, count(*) AS warehouse_rows FROM support_logs GROUP BY 1)
SELECT coalesce(f.day, c.day, l.day) AS day, CAST(coalesce(f.files, 0) AS BIGINT) AS files,
       CAST(coalesce(f.raw_records, 0) AS BIGINT) AS raw_records,
       CAST(coalesce(c.cleaned_rows, 0) AS BIGINT) AS cleaned_rows,
       CAST(coalesce(l.warehouse_rows, 0) AS BIGINT) AS warehouse_rows
FROM files AS f FULL OUTER JOIN clean AS c ON f.day IS NOT DISTINCT FROM c.day
FULL OUTER JOIN loaded AS l ON coalesce(f.day, c.day) IS NOT DISTINCT FROM l.day
"""
