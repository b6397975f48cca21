"""The daily run: land what is pending, clean it, load the warehouse, refresh the reports.

Each dataset goes through three steps: its pending days land in the raw zone, their
cleaned rows are written as Parquet, and the warehouse table takes them in. Only then
does the dataset's cursor move. A load is one partition of the table, named after
the first day it holds, and that day follows from the cursor. So a run that
stopped anywhere is simply started again: it replaces what the stopped run had
loaded, and nothing is counted twice or left out.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import file_day
from casewise.operators import log_reports, ticket_reports
from casewise.operators.ticket_reports import TICKET_REPORT_SQL
from casewise.operators.tickets import CLEAN_TICKET_ROWS_SQL, clean_tickets
from casewise.plans import ingest
from casewise.plans.log_cleaning import CLEAN_LOG_FILES_SQL, SOURCE_DAY_SQL, read_uploads, write_cleaned_logs
from casewise.plans.report_versions import create_report_table, publish_report, read_current
from casewise.schemas import LOG_COLUMNS, TICKET_COLUMNS
from casewise.session import work_dir
from casewise.sources.sinks import read_cleaned_logs
from casewise.sources.tables import read_table
from casewise.sources.warehouse import (
    WAREHOUSE_TABLES,
    LoadResult,
    conform,
    create_partitioned_table,
    replace_partitions,
)

PARTITION = "load_id"
REPORT_COLUMNS = "report STRING, section STRING, item STRING, metric STRING, value DOUBLE"


class DailyRunFailed(RuntimeError):
    """A dataset could not be landed, cleaned or loaded; its table and cursor are as before."""


@dataclass
class Warehouse:
    """Where the daily run keeps its data."""
    database: str
    zone: str  # folder of the raw and cleaned files
    cursor: str  # folder of the cursor table

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def create_warehouse(spark: SparkSession, folder: str, cursor_table: DataFrame,
                     earlier: dict[str, DataFrame]) -> Warehouse:
    """Create the two warehouse tables with their ``earlier`` rows, the report table and the cursors."""
    house = Warehouse(f"daily_{uuid.uuid4().hex[:10]}", f"{folder}/zone", f"{folder}/cursor")
    spark.sql(f"CREATE DATABASE {house.database} LOCATION '{folder}/warehouse'")
    for name, rows in earlier.items():
        create_partitioned_table(spark, house.table(name), name, {}, PARTITION)
        (conform(rows, *WAREHOUSE_TABLES[name]).withColumn(PARTITION, F.lit(None).cast("string"))
         .write.insertInto(house.table(name)))
    create_report_table(spark, house.table("reports"), REPORT_COLUMNS)
    ingest.init_cursor(spark, cursor_table, house.cursor)
    return house


def _load(rows: DataFrame, table: str, first: dt.date) -> None:
    name = table.split(".")[-1]
    loaded = conform(rows, *WAREHOUSE_TABLES[name]).withColumn(PARTITION, F.lit(first.isoformat()))
    replace_partitions(loaded, table)


def _clear(spark: SparkSession, table: str, first: dt.date) -> None:
    """Take back what a stopped run has loaded, when nothing is left to load."""
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({PARTITION} = '{first}')")


def load_tickets(spark: SparkSession, source: DataFrame, house: Warehouse, first: dt.date, last: dt.date) -> None:
    """Land, clean and load the tickets created from ``first`` to ``last``; days without any are passed over."""
    if not ingest.land_ticket_rows(spark, ingest.ticket_day_extract(source, first, last), f"{house.zone}/raw/tickets"):
        _clear(spark, house.table("support_tickets"), first)
        return
    landed = (ingest.read_landed_tickets(spark, f"{house.zone}/raw/tickets")
              .where(F.col("day").between(F.lit(first), F.lit(last))).drop("day"))
    out = f"{house.zone}/processed/tickets/load={first}"
    clean_tickets(landed, fixed_schema=True).write.mode("overwrite").parquet(out)
    _load(spark.read.parquet(out).select(*TICKET_COLUMNS), house.table("support_tickets"), first)


def load_logs(spark: SparkSession, uploads: DataFrame, house: Warehouse, first: dt.date, last: dt.date) -> None:
    """Land, clean and load the log files dated ``first`` to ``last``; days without any are passed over."""
    pending = uploads.where(file_day(F.col("object_key")).between(F.lit(first), F.lit(last)))
    if pending.isEmpty():
        _clear(spark, house.table("support_logs"), first)
        return
    ingest.land_log_records(ingest.log_records_for_days(pending, first, last), f"{house.zone}/raw/logs")
    out = f"{house.zone}/processed/logs/load={first}"
    write_cleaned_logs(pending, out)
    _load(read_cleaned_logs(spark, out).select(*LOG_COLUMNS), house.table("support_logs"), first)


def load_pending_days(spark: SparkSession, tickets: DataFrame, uploads: DataFrame, house: Warehouse,
                      through: dt.date) -> list[LoadResult]:
    """Bring both warehouse tables up to ``through``; one result for each dataset that had pending days.

    A dataset that fails keeps its table and cursor, and does not hold up the other.
    """
    results = []
    steps: list[tuple[str, str, Callable, DataFrame]] = [
        (ingest.TICKETS, "support_tickets", load_tickets, tickets), (ingest.LOGS, "support_logs", load_logs, uploads)]
    for dataset, name, load, source in steps:
        first = ingest.read_cursor(spark, house.cursor, dataset) + dt.timedelta(days=1)
        if first > through:
            continue
        table = house.table(name)
        try:
            load(spark, source, house, first, through)
            ingest.write_cursor(spark, house.cursor, dataset, through)
            rows = spark.table(table).where(F.col(PARTITION) == first.isoformat()).count()
            results.append(LoadResult(table, True, rows))
        except Exception as exc:  # reported, so that the other dataset is still loaded
            results.append(LoadResult(table, False, 0, str(exc)))
    return results


def refresh_reports(spark: SparkSession, house: Warehouse, as_of: dt.date, days: int = 30) -> None:
    """Publish both reports over the present tables as one new version."""
    tickets = ticket_reports.ticket_report(spark.table(house.table("support_tickets"))).sections
    logs = log_reports.log_report(spark.table(house.table("support_logs")), days, as_of)
    both = (tickets.withColumn("report", F.lit("tickets")).unionByName(logs.withColumn("report", F.lit("logs"))))
    publish_report(spark, house.table("reports"), both)


def run_day(spark: SparkSession, tickets: DataFrame, uploads: DataFrame, house: Warehouse, through: dt.date,
            days: int = 30) -> list[LoadResult]:
    """The whole run: load what is pending up to ``through`` and refresh the reports as of the next day.

    Raises :class:`DailyRunFailed` if a dataset failed; the reports then stay as they were.
    """
    results = load_pending_days(spark, tickets, uploads, house, through)
    failed = [f"{r.table}: {r.error}" for r in results if not r.succeeded]
    if failed:
        raise DailyRunFailed("; ".join(failed))
    refresh_reports(spark, house, through + dt.timedelta(days=1), days)
    return results


def run_load_pending_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the days through 2025-07-31 over the given tables; both refreshed reports."""
    house = create_warehouse(spark, work_dir(spark, "daily-run"), read_table(spark, tables_dir, "ingest_cursor"),
                             {name: read_table(spark, tables_dir, name) for name in WAREHOUSE_TABLES})
    run_day(spark, read_table(spark, tables_dir, "ticket_rows"), read_uploads(spark, tables_dir), house,
            dt.date(2025, 7, 31))
    return read_current(spark, house.table("reports"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PENDING_LOGS = CLEAN_LOG_FILES_SQL.replace("SELECT DISTINCT source_file,", f"SELECT DISTINCT {SOURCE_DAY_SQL} AS day, source_file,", 1)

LOAD_PENDING_DAYS_SQL = f"""
WITH landed AS ({ingest.LAND_TICKET_DAYS_THROUGH_SQL}),
new_tickets AS (WITH ticket_rows AS (SELECT * EXCLUDE (day) FROM landed) SELECT * FROM ({CLEAN_TICKET_ROWS_SQL})),
new_logs AS (SELECT * EXCLUDE (day, source_file) FROM ({_PENDING_LOGS})
             WHERE day > (SELECT last_day FROM ingest_cursor WHERE dataset = 'support-logs') AND day <= DATE '2025-07-31'),
support_tickets AS (SELECT * FROM main.support_tickets UNION ALL SELECT * FROM new_tickets),
support_logs AS (SELECT * FROM main.support_logs UNION ALL SELECT * FROM new_logs)
SELECT 'tickets' AS report, * FROM ({TICKET_REPORT_SQL})
UNION ALL
SELECT 'logs', * FROM ({log_reports.LOG_REPORT_SQL.replace("2025-06-01", "2025-07-02")})
"""
