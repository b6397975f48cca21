"""Report runners over the warehouse tables of a tables folder.

Each ``run_*`` reads only the columns its report needs (Spark prunes the
Parquet scan to them) and returns a DataFrame. The log reports use the
lookback of the report page: 30 days before 2025-07-01, i.e. rows from
2025-06-01 00:00:00 on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casewise.operators import log_reports as lrep
from casewise.operators import ticket_reports as trep
from casewise.sources.tables import read_table

REPORT_AS_OF = dt.date(2025, 7, 1)
REPORT_DAYS = 30


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "support_logs")


def _tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "support_tickets")


def _recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lrep.lookback_filter(_logs(spark, tables_dir), REPORT_DAYS, REPORT_AS_OF)


# ---------------------------------------------------------------- ad-hoc checks

def run_total_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lrep.total_records(support_logs=_logs(spark, tables_dir),
                              support_tickets=_tickets(spark, tables_dir))


def run_avg_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lrep.avg_response_time(_logs(spark, tables_dir))


def run_records_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lrep.records_by_level(_logs(spark, tables_dir))


def run_slowest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lrep.slowest_requests(_logs(spark, tables_dir), 10)


def run_preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lrep.preview(_logs(spark, tables_dir), 10)


def run_error_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lrep.error_records(_logs(spark, tables_dir))


# ---------------------------------------------------------------- log report

def run_lookback_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recent(spark, tables_dir)


def run_log_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lrep.log_kpis(_recent(spark, tables_dir))


def run_cpu_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lrep.cpu_trend(_recent(spark, tables_dir))


def run_response_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lrep.response_trend(_recent(spark, tables_dir))


def run_log_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lrep.log_levels(_recent(spark, tables_dir))


def run_response_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lrep.response_distribution(_recent(spark, tables_dir))


def run_top_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lrep.top_user_agents(_recent(spark, tables_dir), 10)


def run_logs_by_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lrep.logs_by_ticket(_recent(spark, tables_dir), 20)


def run_hourly_log_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lrep.hourly_log_volume(_recent(spark, tables_dir))


def run_ip_error_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lrep.ip_error_hotspots(_recent(spark, tables_dir))


def run_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lrep.log_report(_logs(spark, tables_dir), REPORT_DAYS, REPORT_AS_OF)


# ---------------------------------------------------------------- ticket report

def run_ticket_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trep.ticket_kpis(_tickets(spark, tables_dir))


def run_tickets_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trep.tickets_by_agent(_tickets(spark, tables_dir))


def run_tickets_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trep.tickets_by_channel(_tickets(spark, tables_dir))


def run_tickets_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trep.tickets_by_priority(_tickets(spark, tables_dir))


def run_tickets_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trep.tickets_by_status(_tickets(spark, tables_dir))


def run_resolution_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trep.resolution_by_category(_tickets(spark, tables_dir))


def run_agent_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trep.agent_performance(_tickets(spark, tables_dir))


def run_recent_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trep.recent_tickets(_tickets(spark, tables_dir), 100)


def run_ticket_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flattened report sections (the newest-ticket list is ``ticket_report(...).recent``)."""
    return trep.ticket_report(_tickets(spark, tables_dir)).sections


def run_ticket_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trep.ticket_chart_series(_tickets(spark, tables_dir))


def run_agent_workload_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trep.agent_workload_by_day(_tickets(spark, tables_dir))


def run_agent_performance_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trep.agent_performance_display(_tickets(spark, tables_dir))
