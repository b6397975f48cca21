"""Audit and event-routing runners over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewise.operators.cubes import log_message_patterns, ticket_report_cube
from casewise.operators.incidents import error_incidents
from casewise.operators import audits as au
from casewise.operators.log_records import clean_logs, latest_uploads, spread_uploads
from casewise.operators import routing as ro
from casewise.sources.tables import read_table


def run_daily_ticket_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.daily_ticket_volume(read_table(spark, tables_dir, "support_tickets"))


def run_ticket_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open backlog at the end of each day of the loaded history (2025-04-01 to 2025-06-30)."""
    return au.ticket_backlog_by_day(read_table(spark, tables_dir, "support_tickets"))


def run_duplicate_rows_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.duplicate_rows_by_day(read_table(spark, tables_dir, "support_logs"),
                                    read_table(spark, tables_dir, "support_tickets"))


def run_late_log_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    uploads = read_table(spark, tables_dir, "log_files", ["file_id", "object_key", "uploaded_at"])
    return au.late_log_uploads(uploads)


def run_missing_log_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host days of the raw period (2025-06-01 to 2025-07-31) without any upload."""
    return au.missing_log_days(read_table(spark, tables_dir, "log_files", ["object_key"]))


def run_repeated_ticket_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.repeated_ticket_ids(read_table(spark, tables_dir, "support_tickets"))


def run_tickets_with_log_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.tickets_with_log_activity(read_table(spark, tables_dir, "support_tickets"),
                                        read_table(spark, tables_dir, "support_logs"))


def run_response_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.response_time_percentiles(read_table(spark, tables_dir, "support_logs"))


def run_approx_distinct_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.approx_distinct_sessions(read_table(spark, tables_dir, "support_logs"))


def run_decode_object_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ro.decode_object_keys(read_table(spark, tables_dir, "object_events"))


def run_route_events_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ro.route_events(read_table(spark, tables_dir, "object_events"),
                           read_table(spark, tables_dir, "load_routes"))


def run_error_rate_by_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.error_rate_by_component(read_table(spark, tables_dir, "support_logs"))


def run_resolution_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.resolution_time_percentiles(read_table(spark, tables_dir, "support_tickets"))


def run_session_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.session_activity(read_table(spark, tables_dir, "support_logs"))


def run_log_day_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw uploads vs cleaned rows vs warehouse rows, per day of the log files."""
    uploads = latest_uploads(spread_uploads(read_table(spark, tables_dir, "log_files")))
    return au.log_day_reconciliation(uploads, clean_logs(uploads),
                                     read_table(spark, tables_dir, "support_logs", ["timestamp"]))


def run_slow_ticket_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose 95th percentile response time exceeds 1500 ms."""
    return au.slow_ticket_requests(read_table(spark, tables_dir, "support_logs", ["ticket_id", "response_time"]))


def run_ticket_log_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.ticket_log_latency(read_table(spark, tables_dir, "support_tickets"),
                                 read_table(spark, tables_dir, "support_logs"))


def run_agent_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent, open backlog at the end of each day of the loaded history."""
    return au.agent_backlog_by_day(read_table(spark, tables_dir, "support_tickets"))


def run_component_latency_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return au.component_latency_trend(read_table(spark, tables_dir, "support_logs"))


def run_error_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents of every component: error rows at most five minutes apart."""
    return error_incidents(read_table(spark, tables_dir, "support_logs"))


def run_log_processing_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ro.log_processing_delays(read_table(spark, tables_dir, "object_events"))


def run_ticket_report_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticket_report_cube(read_table(spark, tables_dir, "support_tickets"))


def run_log_message_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_message_patterns(read_table(spark, tables_dir, "support_logs"))
